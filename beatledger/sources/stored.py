"""Readers for the incident tables maintained by this library's jobs.

Each table is stored in a folder with a fixed name under a job's output. Downstream jobs
can use that folder as their source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.schema import ANALYSIS_SCHEMA, STORED_TABLE_SCHEMA
from beatledger.sinks.keyed import KeyedTable, id_range_partition
from beatledger.versions import get_current_path, iter_finished_versions

LOADED_TABLE = "incident_table"
MERGED_TABLE = "merged_incidents"
REPAIRED_TABLE = "repaired_incidents"
STREAMED_TABLE = "streamed_incidents"

_MERGED_SCHEMA = (
    f"incident_id BIGINT, revision_id BIGINT, withdrawn BOOLEAN, {ANALYSIS_SCHEMA}"
)


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.col("ts").cast("date"))


def read_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed incidents last written by ``load_incident_table``."""
    return _with_event_date(
        spark.read.schema(STORED_TABLE_SCHEMA).parquet(get_current_path(spark, folder))
    )


def read_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw incidents last written by ``repair_incidents``."""
    return spark.read.parquet(get_current_path(spark, folder))


def _read_streamed_lines(
    spark: SparkSession, folder: str, outcome: str, schema: str
) -> DataFrame:
    """Read lines with the given ``outcome`` from all committed batches (one version per batch)."""
    batch_paths = [
        version.path for version in iter_finished_versions(spark, f"{folder}/lines")
    ]
    reader = spark.read.schema(f"line_id BIGINT, outcome STRING, {schema}")
    lines = reader.option("ignoreInvalidPartitionPaths", True).parquet(*batch_paths)
    return lines.where(F.col("outcome") == outcome).drop("outcome")


def read_streamed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed incidents committed so far by ``stream_load_export``."""
    return _with_event_date(
        _read_streamed_lines(spark, folder, "loaded", STORED_TABLE_SCHEMA)
    )


def read_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined so far by ``stream_load_export``."""
    schema = "file_name STRING, line_number BIGINT, reason STRING, line_text STRING"
    return _read_streamed_lines(spark, folder, "quarantine", schema).drop("year")


def get_merged_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``merge_revisions`` table, in which withdrawn incidents are soft-deleted."""
    partition_expr = id_range_partition(F.col("incident_id"))
    return KeyedTable(spark, folder, _MERGED_SCHEMA, ["incident_id"], partition_expr)


def read_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw incidents with all merged revisions applied, excluding withdrawn ones."""
    table = get_merged_table(spark, folder)
    if not table.exists():
        raise FileNotFoundError(f"Nothing has been merged into {folder}")
    return table.read().where(~F.col("withdrawn")).drop("withdrawn")


READERS = {
    LOADED_TABLE: read_loaded,
    MERGED_TABLE: read_merged,
    REPAIRED_TABLE: read_repaired,
    STREAMED_TABLE: read_streamed,
}
