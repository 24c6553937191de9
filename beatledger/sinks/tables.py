"""Write Parquet tables for downstream jobs."""

from pyspark.sql import DataFrame

from beatledger.schema import TYPED_COLUMNS
from beatledger.versions import publish


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish a new version of the Parquet table in ``folder`` and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, folder, df.write.parquet)
    )


def write_incident_table(incidents: DataFrame, path: str) -> None:
    """Write typed incidents partitioned by ``year``, including a partition for null years.

    Rebalancing coalesces a small year into one file and splits a large one across tasks.
    """
    df = incidents.select(*TYPED_COLUMNS, "year_text").hint("rebalance", "year")
    df.write.partitionBy("year").parquet(path)
