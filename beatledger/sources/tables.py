"""Resolve and read a job's input.

Every job takes a ``source``, which is one of:

* a data folder containing tables named ``incidents.parquet``, ``beats.parquet`` and so on;
* the path of the job's main Parquet table;
* a file, folder or glob pattern of CSV exports;
* the folder of a table in ``beatledger.sources.stored``, for jobs on typed incidents.
"""

from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from beatledger import files
from beatledger.functions.stats import random_fraction
from beatledger.operators.incidents import with_typed_columns
from beatledger.operators.records import (
    prefilter_lines_by_years,
    parse_records,
    with_numeric_id,
)
from beatledger.schema import INCIDENT_FIELDS
from beatledger.sources import stored
from beatledger.sources.exports import (
    read_export_fields,
    read_numbered_lines,
    scan_lines,
)


def _get_stored_table_reader(
    source: str,
) -> Callable[[SparkSession, str], DataFrame] | None:
    return stored.READERS.get(PurePosixPath(source).name)


def find_table(spark: SparkSession, source: str, name: str) -> str | None:
    """Return the path of the Parquet table ``name``, or None if ``source`` holds export files."""
    source = source.rstrip("/")
    if files.exists(spark, f"{source}/{name}.parquet"):
        return f"{source}/{name}.parquet"
    if source.endswith(".parquet") or files.exists(
        spark, f"{source}/{{part-*,*=*/*}}.parquet"
    ):
        return source
    other_tables = ",".join(["*.parquet", *stored.READERS])
    if _get_stored_table_reader(source) or files.exists(
        spark, f"{source}/{{{other_tables}}}"
    ):
        raise FileNotFoundError(f"{source} holds other tables, but not {name}.parquet")
    return None


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a lookup table or feed from a data folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, source: str, unique_ids: bool = False) -> DataFrame:
    """Read export lines as ``line_id, file_name, line_text``.

    Numbering restarts at 1 per file or, with ``unique_ids``, continues across files in name order.
    """
    table_path = find_table(spark, source, "incident_lines")
    return (
        spark.read.parquet(table_path)
        if table_path
        else read_numbered_lines(spark, source, unique_ids)
    )


def read_line_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read only the ``line_text`` of export lines, avoiding the line-numbering pass over files."""
    table_path = find_table(spark, source, "incident_lines")
    lines = spark.read.parquet(table_path) if table_path else scan_lines(spark, source)
    return lines.select("line_text")


def _read_fields(
    spark: SparkSession,
    source: str,
    fields: Sequence[str],
    years: Sequence[int] | None = None,
) -> DataFrame:
    if not find_table(spark, source, "incident_lines"):
        return read_export_fields(spark, source, fields, years)
    lines = read_line_texts(spark, source)
    return parse_records(
        prefilter_lines_by_years(lines, years) if years else lines, fields
    ).select(*fields)


def read_records(
    spark: SparkSession,
    source: str,
    fields: Sequence[str],
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Read the given fields from export records and add their typed columns.

    ``years`` prefilters on the stored year, so most lines from other years are not parsed.
    The prefilter is approximate, so the caller must still filter the records.
    """
    return with_typed_columns(_read_fields(spark, source, fields, years))


def read_raw_incidents(
    spark: SparkSession, source: str, fields: Sequence[str] = INCIDENT_FIELDS
) -> DataFrame:
    """Read incidents as a numeric id and string columns. For exports, parse only ``fields``."""
    if table_path := find_table(spark, source, "incidents"):
        return spark.read.parquet(table_path)
    return with_numeric_id(_read_fields(spark, source, fields))


def scan_incidents(
    spark: SparkSession, source: str, fields: Sequence[str] = INCIDENT_FIELDS
) -> DataFrame:
    """Read incidents in the source's own schema, which may be raw or typed."""
    reader = _get_stored_table_reader(source)
    return (
        reader(spark, source) if reader else read_raw_incidents(spark, source, fields)
    )


def read_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Read typed incidents from any supported source."""
    return with_typed_columns(scan_incidents(spark, source))


def sample_incidents(
    spark: SparkSession, source: str, fraction: float, seed: int
) -> DataFrame:
    """Return a Bernoulli sample of typed incidents, taken before timestamps are parsed.

    For plain Parquet tables, sampling depends on each row's position in its file, so duplicates
    are sampled independently and the result is reproducible on any cluster. Other sources have
    no row index, so a seed reproduces its sample only if the partitioning is unchanged.
    """
    incidents = scan_incidents(spark, source)
    reader = _get_stored_table_reader(source)
    if reader is stored.read_merged or not (
        reader or find_table(spark, source, "incidents")
    ):
        return with_typed_columns(incidents.sample(float(fraction), seed))
    random_value = random_fraction(
        seed, "incident_id", "_metadata.file_name", "_metadata.row_index"
    )
    return with_typed_columns(incidents.where(random_value < fraction))
