"""Build and maintain the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger import files
from beatledger.defaults import VIOLENT_CODES
from beatledger.operators import repairs, revisions
from beatledger.operators.incidents import with_typed_columns
from beatledger.operators.ranking import count_by
from beatledger.operators.weekly import WEEK_KEYS, WEEKLY_SCHEMA, with_week_keys
from beatledger.runtime import get_job_folder, materialize
from beatledger.schema import (
    ANALYSIS_FIELDS,
    EXPORT_FIELDS,
    INCIDENT_FIELDS,
    TYPED_COLUMNS,
    BadInputError,
    require_columns,
)
from beatledger.sinks.keyed import TOMBSTONE_COLUMN, KeyedTable
from beatledger.sinks.tables import publish_table, write_incident_table
from beatledger.sources import stored
from beatledger.sources.tables import (
    find_table,
    read_incidents,
    read_raw_incidents,
    read_table,
)
from beatledger.versions import compute_version_label, publish


def load_incident_table(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Parse raw incidents, write them partitioned by year and return the stored table.

    Downstream jobs can use the table's folder as their source to skip parsing. Invalid values
    become null and no rows are dropped. With ``strict``, an invalid timestamp raises an error.
    """
    raw_df = read_raw_incidents(spark, source)
    require_columns(raw_df, INCIDENT_FIELDS)
    typed_df = with_typed_columns(raw_df)
    if strict and (invalid_row := typed_df.where(F.col("event_date").isNull()).first()):
        raise BadInputError(
            f"Incident {invalid_row.incident_id} has no valid time: {invalid_row.date_text!r}"
        )
    folder = get_job_folder(spark, output, stored.LOADED_TABLE)
    publish(spark, folder, lambda path: write_incident_table(typed_df, path))
    return stored.read_loaded(spark, folder).select(*TYPED_COLUMNS)


def _read_full_records(spark: SparkSession, source: str) -> DataFrame:
    """Read all export fields for jobs keyed on ``incident_id``, dropping rows with a null ID."""
    raw_df = read_raw_incidents(spark, source, EXPORT_FIELDS)
    require_columns(raw_df, EXPORT_FIELDS)
    return raw_df.select(*EXPORT_FIELDS).where(F.isnotnull("incident_id"))


def repair_incidents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Correct misspelt blocks, codes and beats, impute wards, and publish with an audit log.

    Returns one row per incident with its repaired fields and, if the ward was imputed, the
    ``donor_id``. Downstream jobs can use the table's folder as their source. The ``repair_log``
    table records the incident, field, old value and new value for every change.
    """
    codes_df, beats_df = (
        read_table(spark, source, name) for name in ("offence_codes", "beats")
    )
    repaired_df = repairs.apply_repairs(
        _read_full_records(spark, source), codes_df, beats_df
    )
    published_df = publish_table(
        repaired_df, get_job_folder(spark, output, stored.REPAIRED_TABLE)
    )
    repair_log_df = published_df.select("incident_id", F.inline("repairs"))
    publish_table(repair_log_df, get_job_folder(spark, output, "repair_log"))
    return published_df.select("incident_id", *repairs.REPAIRED_FIELDS, "donor_id")


def compare_snapshots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    previous: str | None = None,
) -> DataFrame:
    """Publish the incidents that were added, amended or withdrawn since the ``previous`` source.

    Provides change data capture when only full exports are available. The published table
    contains all fields of each new record. Without a previous snapshot, every row is an addition.
    """
    current_df = _read_full_records(spark, source)
    previous_df = (
        _read_full_records(spark, previous) if previous else current_df.limit(0)
    )
    folder = get_job_folder(spark, output, "snapshot_changes")
    changes_df = publish_table(
        revisions.diff_snapshots(previous_df, current_df), folder
    )
    return changes_df.select(
        "incident_id", "change", "changed_fields", *ANALYSIS_FIELDS
    )


def _fingerprint_snapshot(spark: SparkSession, source: str) -> str:
    return compute_version_label(
        files.fingerprint_path(spark, find_table(spark, source, "incidents") or source)
    )


def merge_revisions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the revision feed into a stored copy of the incidents and return the active rows.

    The first run stores the snapshot. Later runs read and write only revised records, and
    tolerate out-of-order or replayed feeds. The table is rebuilt if the snapshot's content
    changes; the content hash is only recomputed when the file fingerprint changes. Downstream
    jobs can use the table's folder as their source.
    """
    folder = get_job_folder(spark, output, stored.MERGED_TABLE)
    table = stored.get_merged_table(spark, folder)
    latest_df = revisions.get_latest_revisions(
        read_table(spark, source, "incident_revisions")
    )
    snapshot_df = read_raw_incidents(spark, source).select(*INCIDENT_FIELDS)
    stored_fingerprint, _, stored_hash = (table.origin() or "").partition(" ")
    fingerprint = _fingerprint_snapshot(spark, source)
    content_hash = (
        stored_hash
        if fingerprint == stored_fingerprint
        else revisions.compute_content_hash(snapshot_df)
    )
    origin = f"{fingerprint} {content_hash}"
    if content_hash == stored_hash:
        latest_df = revisions.filter_unapplied_revisions(
            latest_df, table.read_matching(latest_df)
        )
    else:
        revision_defaults = {
            "revision_id": F.lit(None).cast("long"),
            "withdrawn": F.lit(False),
        }
        table.replace(
            snapshot_df.distinct().withColumns(revision_defaults), origin=origin
        )
    table.upsert(latest_df, origin=origin)
    return stored.read_merged(spark, folder)


def refresh_weekly_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
) -> DataFrame:
    """Apply all revisions to the stored weekly counts and return the counts they change.

    The first run stores deduplicated counts from the snapshot as a baseline. Deltas are always
    applied to the baseline, never to a previous result, so the job is idempotent and safe to
    rerun after the feed grows. The baseline is rebuilt when the snapshot files or ``codes``
    change.
    """
    incidents_df = read_incidents(spark, source)
    folder = get_job_folder(spark, output, "weekly_counts")
    baseline_table, current_table = (
        KeyedTable(
            spark, f"{folder}/{name}", WEEKLY_SCHEMA, WEEK_KEYS, F.year("week_start")
        )
        for name in ("baseline", "current")
    )
    origin = compute_version_label(
        _fingerprint_snapshot(spark, source), sorted(set(codes))
    )
    if baseline_table.origin() != origin:
        deduplicated_df = (
            with_week_keys(incidents_df, codes)
            .select("incident_id", *WEEK_KEYS)
            .distinct()
        )
        baseline_table.replace(count_by(deduplicated_df, *WEEK_KEYS), origin=origin)
    if not current_table.exists():
        current_table.replace(baseline_table.read())

    revisions_df = read_table(spark, source, "incident_revisions")
    counts_df = materialize(
        revisions.compute_weekly_deltas(incidents_df, revisions_df, codes)
        .join(
            baseline_table.read().withColumnRenamed("n", "n_old"),
            list(WEEK_KEYS),
            "full",
        )
        .join(
            current_table.read().withColumnRenamed("n", "n_stored"),
            list(WEEK_KEYS),
            "full",
        )
        .fillna(0, ["change", "n_old", "n_stored"])
        .withColumn("n", F.col("n_old") + F.col("change"))
    )
    n = F.col("n")
    current_table.upsert(
        counts_df.where(n != F.col("n_stored")).withColumn(TOMBSTONE_COLUMN, n == 0)
    )
    return counts_df.where(F.col("change") != 0).select(
        *WEEK_KEYS, "n_old", n.alias("n_new")
    )
