"""Batch jobs. Each takes a SparkSession and a source, and returns its result as a DataFrame.

Jobs that write also take an ``output`` folder and write to their own subfolder of it.
If it is omitted, they write to a new folder under the cluster's shared folder.

Unless a job documents otherwise, rows are not deduplicated, strings are compared exactly, and
rows without a valid event time are excluded from any calculation that depends on it.
"""
