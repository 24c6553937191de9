"""Incident analytics on Apache Spark.

``beatledger.jobs`` lists the built-in jobs, which take a Spark session and a data directory.
They are built from the DataFrame operators in ``beatledger.operators`` and the column
expressions in ``beatledger.functions``.
"""

__version__ = "0.2.0"
