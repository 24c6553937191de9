"""Streaming ingestion of export files and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions.times import week_start
from beatledger.layouts import STANDARD_HEADER, Layout
from beatledger.operators import records
from beatledger.operators.columns import with_column_evaluated_once
from beatledger.operators.incidents import filter_valid_dates, with_typed_columns
from beatledger.operators.revisions import (
    get_latest_revisions,
    filter_unapplied_revisions,
)
from beatledger.runtime import get_job_folder
from beatledger.schema import INCIDENT_FIELDS, TYPED_COLUMNS
from beatledger.sinks.keyed import KeyedTable, id_range_partition
from beatledger.sources import stored
from beatledger.sources.exports import with_line_numbers
from beatledger.streaming.repeats import deduplicate_across_batches
from beatledger.streaming.runner import TriggerConfig, for_each_batch, read_input_stream
from beatledger.versions import publish_if_changed

_LINE_IDS_PER_BATCH = 10**11
_LATEST_SCHEMA = (
    "incident_id BIGINT, revision_id BIGINT, withdrawn BOOLEAN, ts TIMESTAMP_NTZ, block STRING, "
    "iucr STRING, arrest BOOLEAN, beat STRING, ward STRING"
)
_TIMELINESS_SCHEMA = (
    "week_start DATE, n_on_time BIGINT, n_late BIGINT, last_received TIMESTAMP_NTZ"
)


def _route_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into typed columns with an ``outcome``, dropping headers and blank lines."""
    status, text = F.col("status"), F.col("line_text")
    validated = with_column_evaluated_once(
        records.with_fields(lines, INCIDENT_FIELDS, layout),
        "status",
        records.line_status(layout.is_header(text), check_time=False),
    )
    is_valid = status == "ok"
    data_lines = validated.where(~status.isin("header", "blank"))
    return with_typed_columns(records.with_numeric_id(data_lines)).select(
        "file_name",
        "line_id",
        "line_number",
        *TYPED_COLUMNS,
        "year_text",
        F.when(is_valid, "loaded").otherwise("quarantine").alias("outcome"),
        F.when(~is_valid, status).alias("reason"),
        F.when(~is_valid, text).alias("line_text"),
    )


def _with_line_ids(lines: DataFrame, batch_id: int) -> DataFrame:
    """Add ``line_id`` and ``line_number``. Lines that already have ids get a null line number.

    A replayed batch contains the same files, so the ids are stable across replays.
    """
    if "line_id" in lines.columns:
        return lines.withColumn("line_number", F.lit(None).cast("long"))
    numbered = with_line_numbers(lines, line_id=[], line_number=["file_name"])
    return numbered.withColumn(
        "line_id", F.col("line_id") + batch_id * _LINE_IDS_PER_BATCH
    )


def stream_load_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    header: str = STANDARD_HEADER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream export lines into a typed table and quarantine invalid lines.

    Records that match the ``header`` layout and have a valid id are loaded, partitioned by year;
    invalid timestamps become null. Other lines, except full headers and blanks, are quarantined
    with their text and reason. One write commits both outputs, so each line is parsed once and
    lands in exactly one of them. Downstream jobs can use the table's folder as their source.
    """
    folder = get_job_folder(spark, output, stored.STREAMED_TABLE)

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        routed = _route_lines(_with_line_ids(lines, batch_id), Layout.of(header))
        write = routed.write.partitionBy("outcome", "year").parquet
        publish_if_changed(spark, f"{folder}/lines", write, f"batch-{batch_id}")

    input_stream = read_input_stream(spark, source, "incident_lines", pace, header)
    for_each_batch(input_stream, append_batch, folder, pace)
    return stored.read_streamed(spark, folder).select("line_id", *TYPED_COLUMNS)


def stream_latest_revisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest revision of each incident, handling out-of-order and duplicate input."""
    folder = get_job_folder(spark, output, "stream_latest_revisions")
    partition_expr = id_range_partition(F.col("incident_id"))
    table = KeyedTable(
        spark, f"{folder}/latest", _LATEST_SCHEMA, ["incident_id"], partition_expr
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        existing = table.read_matching(batch)
        table.upsert(
            with_typed_columns(
                filter_unapplied_revisions(get_latest_revisions(batch), existing)
            ),
            batch_id,
        )

    for_each_batch(
        read_input_stream(spark, source, "incident_revisions", pace),
        upsert_batch,
        folder,
        pace,
    )
    return table.read()


def stream_late_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    closing_days: int = 14,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count on-time and late incident additions per event week, and store the late ones.

    A week's cutoff is ``closing_days`` after its start. Lateness compares the revision's
    ``received_at`` with that cutoff, so it does not depend on processing time.
    """
    revisions = read_input_stream(spark, source, "incident_revisions", pace)
    week = week_start(F.col("event_date"))
    is_late = F.col("received_at").cast("date") >= week + closing_days
    additions = (
        filter_valid_dates(
            with_typed_columns(revisions.where(F.col("change_kind") == "add"))
        )
        .withColumns({"week_start": week, "is_late": is_late})
        .select(
            "revision_id",
            "incident_id",
            "received_at",
            "event_date",
            "week_start",
            "is_late",
        )
    )
    folder = get_job_folder(spark, output, "stream_late_reports")
    late_schema = additions.drop("is_late").schema
    partition_expr = id_range_partition(F.col("revision_id"))
    late_table = KeyedTable(
        spark, f"{folder}/late", late_schema, ["revision_id"], partition_expr
    )
    weekly_table = KeyedTable(
        spark, f"{folder}/weeks", _TIMELINESS_SCHEMA, ["week_start"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        late_table.upsert(batch.where("is_late"), batch_id)
        increments = batch.select(
            "week_start",
            (~F.col("is_late")).cast("long").alias("n_on_time"),
            F.col("is_late").cast("long").alias("n_late"),
            F.col("received_at").alias("last_received"),
        )
        partial_counts = increments.unionByName(weekly_table.read())
        totals = partial_counts.groupBy("week_start").agg(
            F.sum("n_on_time").alias("n_on_time"),
            F.sum("n_late").alias("n_late"),
            F.max("last_received").alias("last_received"),
        )
        weekly_table.replace(totals, batch_id)

    for_each_batch(
        additions,
        deduplicate_across_batches(spark, process_batch, "revision_id", folder),
        folder,
        pace,
    )
    return weekly_table.read()
