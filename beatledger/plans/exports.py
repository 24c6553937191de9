"""Read and validate raw export files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from beatledger.functions.fields import empty_as_null, is_blank
from beatledger.layouts import STANDARD_HEADER, Layout
from beatledger.operators import records
from beatledger.operators.columns import (
    with_column_evaluated_once,
    build_cartesian_product,
)
from beatledger.operators.ranking import count_by
from beatledger.runtime import get_job_folder, materialize, observed
from beatledger.schema import EXPORT_FIELDS, BadInputError
from beatledger.sinks.exports import write_export_files
from beatledger.sinks.tables import publish_table
from beatledger.sources.exports import read_export_folder, read_titled_lines
from beatledger.sources.tables import find_table, read_line_texts, read_lines
from beatledger.versions import publish

# Fields that legacy reports extracted by position after splitting each line on commas.
POSITIONAL_FIELDS = ("date_text", "block", "beat", "ward", "year_text")
STANDARD_POSITIONS = {name: EXPORT_FIELDS.index(name) for name in POSITIONAL_FIELDS}


def export_files(spark: SparkSession, source: str, output: str | None = None) -> str:
    """Return the path to the export files, restoring them first if they are stored as a table."""
    table_path = find_table(spark, source, "incident_lines")
    if table_path is None:
        return source
    folder = get_job_folder(spark, output, "export_files")
    return publish(
        spark,
        folder,
        lambda path: write_export_files(spark.read.parquet(table_path), path),
    )


def scan_export_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read CSV exports with headers into the 19 declared string columns, preserving raw values.

    Header rows, including repeated ones, and lines that are not valid records are dropped.
    """
    return read_export_folder(spark, export_files(spark, source, output))


def scan_titled_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read CSV files with any number of columns as strings, taking column names from the headers.

    Header rows, including repeated ones, and lines that do not match their file's header are dropped.
    """
    lines, record = read_titled_lines(spark, export_files(spark, source, output))
    return lines.where("reason is null").select(record).select("record.*")


def _publish_quarantine(lines: DataFrame, folder: str, *columns: str) -> None:
    invalid_lines = lines.where(F.isnotnull("reason") & ~is_blank(F.col("line_text")))
    quarantine = invalid_lines.select("file_name", *columns, "reason", "line_text")
    publish_table(quarantine, f"{folder}/quarantine")


def load_mixed_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge exports with different schemas into one table of strings, then publish and return it.

    Columns are matched by name and are null for files that lack them. The columns of the
    widest header come first. Lines that are malformed or do not match their header's field count
    go to a sibling quarantine table. Only files with such lines are reparsed to build it.
    """
    lines, record = read_titled_lines(spark, export_files(spark, source, output))
    folder = get_job_folder(spark, output, "mixed_exports")
    observation = Observation()
    file_name = F.col("file_name")
    files_with_errors = F.collect_set(F.when(F.isnotnull("reason"), file_name)).alias(
        "files"
    )
    # Observing the lines is much cheaper before the wide record structs are built.
    observed_lines = observed(lines.drop("line_text"), observation, files_with_errors)
    valid_records = (
        observed_lines.where("reason is null").select(record).select("record.*")
    )

    def write_with_quarantine(path: str) -> None:
        valid_records.write.parquet(path)
        # Publish the quarantine before the new table version becomes current.
        _publish_quarantine(
            lines.where(file_name.isin(observation.get["files"])), folder
        )

    return spark.read.schema(valid_records.schema).parquet(
        publish(spark, f"{folder}/records", write_with_quarantine)
    )


def extract_export_fields(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    positions: Mapping[str, int] = STANDARD_POSITIONS,
) -> DataFrame:
    """Extract named fields by zero-based position from export lines with any number of fields.

    Returns ``line_id``, ``n_fields`` and the named fields. Lines that are malformed or have too
    few fields are quarantined, except for headers and blank lines.
    """
    data_lines = records.drop_headers(read_lines(spark, source, unique_ids=True))
    lines = records.with_positional_fields(data_lines, positions)
    _publish_quarantine(
        lines, get_job_folder(spark, output, "extracted_fields"), "line_id"
    )
    return lines.where("reason is null").select("line_id", "n_fields", "fields.*")


def validate_export_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    strict: bool = False,
    header: str = STANDARD_HEADER,
) -> DataFrame:
    """Count each file's lines by validation status, and quarantine the invalid ones.

    ``header`` defines the expected layout. With ``strict``, ``BadInputError`` is raised for
    the first invalid line after the quarantine is published.
    """
    lines = records.with_header_flag(read_lines(spark, source))
    validated = with_column_evaluated_once(
        records.with_fields(lines, ["incident_id", "date_text"], Layout.of(header)),
        "status",
        records.line_status(F.col("is_header")),
    )
    # Each invalid line forms its own group, so one pass yields both the counts and the quarantine.
    error_detail = F.when(
        F.col("status").isin(*records.ERROR_STATUSES), F.struct("line_id", "line_text")
    )
    status_counts = materialize(
        validated.groupBy("file_name", "status", error_detail.alias("fault")).agg(
            F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
        )
    )
    invalid_lines = status_counts.where(F.col("fault").isNotNull()).select(
        "file_name", "fault.line_id", F.col("status").alias("reason"), "fault.line_text"
    )
    quarantine = publish_table(
        invalid_lines, get_job_folder(spark, output, "quarantine")
    )
    first_error = quarantine.orderBy("file_name", "line_id").first() if strict else None
    if first_error:
        raise BadInputError(
            f"Line {first_error.line_id} of {first_error.file_name} is faulty: {first_error.reason}"
        )
    return status_counts.groupBy("file_name", "status").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_line_id").alias("first_line_id")
    )


def comma_split_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count mismatches per field between naive comma splitting and CSV parsing.

    A quoted comma shifts all later fields, so reports based on splitting differ from parsed ones.
    """
    lines = read_line_texts(spark, source)
    parsed = records.with_fields(lines, ["incident_id", *POSITIONAL_FIELDS])
    data_lines = parsed.where(
        F.col("is_record") & ~F.col("incident_id").eqNullSafe("ID")
    )
    comparison_structs = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("csv"),
            empty_as_null(F.get("pieces", EXPORT_FIELDS.index(name))).alias("plain"),
        )
        for name in POSITIONAL_FIELDS
    ]
    comparisons = data_lines.withColumn("pieces", F.split("line_text", ",")).select(
        F.inline(F.array(comparison_structs))
    )
    is_mismatch = ~F.col("csv").eqNullSafe(F.col("plain"))
    audit = (
        count_by(comparisons, "field", "csv", "plain")
        .groupBy("field")
        .agg(
            F.sum("n").alias("n_records"),
            F.sum(F.when(is_mismatch, F.col("n"))).alias("n_differ"),
            F.count_distinct("csv").alias("distinct_csv"),
            F.count_distinct("plain").alias("distinct_plain"),
        )
    )
    fields = build_cartesian_product(spark, field=POSITIONAL_FIELDS)
    return fields.join(F.broadcast(audit), "field", "left").fillna(0)
