"""Apply a change feed of additions, amendments and withdrawals to incidents.

Each revision contains the full record after the change. The revision with the highest
``revision_id`` wins for each incident, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.defaults import VIOLENT_CODES
from beatledger.operators.incidents import with_typed_columns
from beatledger.operators.joins import lookup_side
from beatledger.operators.ranking import latest_per_key
from beatledger.operators.weekly import WEEK_KEYS, with_week_keys


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the latest revision per incident, with a ``withdrawn`` flag marking deletes."""
    latest = latest_per_key(feed, ["incident_id"], "revision_id")
    return latest.withColumn("withdrawn", F.col("change_kind") == "withdraw")


def filter_unapplied_revisions(revisions: DataFrame, target: DataFrame) -> DataFrame:
    """Return the revisions that are newer than their incident's row in ``target``.

    ``target`` must keep tombstones for withdrawn incidents, or a stale revision would restore them.
    """
    applied = target.where(F.col("revision_id").isNotNull()).select(
        F.col("incident_id").alias("applied_to"),
        F.col("revision_id").alias("applied_id"),
    )
    stale_condition = [
        F.col("incident_id") == F.col("applied_to"),
        F.col("revision_id") <= F.col("applied_id"),
    ]
    return revisions.join(applied, stale_condition, "left_anti")


def compute_weekly_deltas(
    incidents: DataFrame, feed: DataFrame, violent_codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Return the feed's net change to each weekly count as ``violent, beat, week_start, change``.

    Only revised incidents are parsed and counted, since the others cannot affect the deltas.
    """
    revised_ids = lookup_side(feed.select("incident_id").distinct())
    before = with_week_keys(incidents.join(revised_ids, "incident_id"), violent_codes)
    after = with_week_keys(
        with_typed_columns(get_latest_revisions(feed).where(~F.col("withdrawn"))),
        violent_codes,
    )
    decrements = before.select(
        "incident_id", *WEEK_KEYS, F.lit(-1).alias("change")
    ).distinct()
    increments = after.select("incident_id", *WEEK_KEYS, F.lit(1).alias("change"))
    return (
        decrements.unionByName(increments)
        .groupBy(*WEEK_KEYS)
        .agg(F.sum("change").alias("change"))
    )


def _row_hash(col_names: Sequence[str]) -> Column:
    """Hash the given columns. Spark's hash skips nulls, so null indicators are hashed too."""
    return F.xxhash64(*col_names, *map(F.isnull, col_names))


def compute_content_hash(df: DataFrame) -> str:
    """Return a checksum of the rows that is independent of row order and file layout."""
    row_hash = _row_hash(df.columns).cast("decimal(20, 0)")
    return str(df.agg(F.sum(row_hash)).first()[0])


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per changed incident: ``change``, ``changed_fields`` and the new record.

    The change is ``add``, ``amend`` or ``withdraw``. Field comparison is exact and null-safe.
    Most incidents do not change, so the snapshots are first compared by id and row hash,
    and only the changed records are shuffled in full.
    """
    fields = [name for name in new_df.columns if name != "incident_id"]

    def find_mismatches(value: Column, snapshots: Sequence[DataFrame]) -> DataFrame:
        before, after = (
            df.select("incident_id", value.alias(name)).distinct()
            for df, name in zip(snapshots, ["old", "new"])
        )
        return before.join(after, "incident_id", "full").where("not old <=> new")

    changed_ids = lookup_side(
        find_mismatches(_row_hash(fields), [old_df, new_df]).select("incident_id")
    )
    changed_dfs = [
        df.join(changed_ids, "incident_id", "left_semi") for df in (old_df, new_df)
    ]
    change_type = (
        F.when(F.isnull("old"), "add")
        .when(F.isnull("new"), "withdraw")
        .otherwise("amend")
    )
    changed_fields = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in fields
    ]
    return find_mismatches(F.struct(fields), changed_dfs).select(
        "incident_id",
        change_type.alias("change"),
        F.when(change_type == "amend", F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        "new.*",
    )
