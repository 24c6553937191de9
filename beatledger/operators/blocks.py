"""Per-block incident counts, recent history and sessionisation into episodes.

One block may hold a third of all incidents, so no window here spans a skewed block's rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.defaults import HOTSPOT_YEARS
from beatledger.functions.times import (
    SECONDS_PER_DAY,
    from_local_epoch_seconds,
    to_local_epoch_seconds,
)
from beatledger.operators.incidents import (
    filter_by_years,
    filter_known_location,
    filter_valid_times,
)
from beatledger.operators.joins import (
    lookup_side,
    replicate_per_salt,
    salt,
    salt_bitmask,
)
from beatledger.operators.ranking import order_by_count_desc, count_by, top_k
from beatledger.runtime import materialize

SKEWED_BLOCK_ROWS = 10_000
SLICE_SECONDS = 56 * SECONDS_PER_DAY


def busiest_blocks(
    incidents: DataFrame, years: Sequence[int] = HOTSPOT_YEARS, k: int = 10
) -> DataFrame:
    """Return ``position, block, n`` for the top ``k`` blocks by count in the given stored years."""
    return top_k(
        count_by(filter_by_years(incidents, years), "block"),
        order_by_count_desc("block"),
        k,
    )


def _event_seconds() -> Column:
    return to_local_epoch_seconds(F.col("event_date"), F.col("clock"))


def _with_history(
    counts: DataFrame, partition_cols: Sequence[str], window_seconds: int
) -> DataFrame:
    """Add ``gap_seconds`` and ``recent`` to ``second, n`` rows, computed per window partition.

    Spark recomputes a sliding frame for each row but updates an expanding one incrementally,
    so the recent count is calculated as all earlier events minus the expired ones.
    """
    time_window = Window.partitionBy(*partition_cols).orderBy("second")
    earlier_frame = time_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = time_window.rangeBetween(
        Window.unboundedPreceding, -window_seconds - 1
    )
    n_earlier, n_expired = (
        F.nvl(F.sum("n").over(frame), F.lit(0))
        for frame in (earlier_frame, expired_frame)
    )
    gap = F.col("second") - F.max("second").over(earlier_frame)
    return counts.withColumns({"gap_seconds": gap, "recent": n_earlier - n_expired})


def _compute_history_by_slice(
    events: DataFrame, window_seconds: int, slice_seconds: int
) -> DataFrame:
    """Compute event history for skewed blocks that are too large for one task.

    Events are counted per block and second and partitioned into time slices, so a window
    partition has at most one row per second of a slice. It also includes the lookback period
    before the slice, and the block's last earlier event time regardless of age. The final
    join is salted because a single second, such as midnight, may hold very many events.
    """
    second = F.col("second")
    slice_id = F.floor(second / slice_seconds)
    target_slices = F.sequence(
        slice_id, F.floor((second + window_seconds) / slice_seconds)
    )
    salted = events.select("*", salt("incident_id"))
    counts = salted.groupBy("block", "second").agg(
        F.count("*").alias("n"), salt_bitmask(F.col("salt"))
    )
    sliced_counts = counts.withColumn("slice", F.explode(target_slices))
    previous_second = F.lag("last").over(Window.partitionBy("block").orderBy("slice"))
    boundary_rows = (
        events.groupBy("block", slice_id.alias("slice"))
        .agg(F.max(second).alias("last"))
        .select("block", previous_second.alias("second"), F.lit(0).alias("n"), "slice")
        .where(second.isNotNull())
    )
    timeline = sliced_counts.unionByName(boundary_rows, allowMissingColumns=True)
    history = _with_history(timeline, ["block", "slice"], window_seconds)
    salted_history = replicate_per_salt(
        history.where(F.col("slice") == slice_id).drop("slice")
    )
    return salted.join(salted_history.hint("merge"), ["block", "second", "salt"]).drop(
        "salt"
    )


def compute_block_history(
    incidents: DataFrame,
    window_seconds: int,
    skew_threshold: int = SKEWED_BLOCK_ROWS,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return ``incident_id, block, ts, gap_seconds, recent`` per incident with a block and time.

    ``gap_seconds`` is the time since the last strictly earlier incident on the block, and
    ``recent`` counts those at most ``window_seconds`` earlier. A first pass over the block
    column finds blocks with more than ``skew_threshold`` rows, which are split into time
    slices. All other blocks need only one shuffle.
    """
    located_incidents = filter_known_location(incidents, "block")
    skewed_blocks = lookup_side(
        count_by(located_incidents, "block")
        .where(F.col("n") > skew_threshold)
        .select("block")
    )

    def select_events(how: str) -> DataFrame:
        filtered = filter_valid_times(
            located_incidents.join(skewed_blocks, "block", how)
        )
        return filtered.select("incident_id", "block", _event_seconds().alias("second"))

    unskewed_events = (
        select_events("left_anti")
        .repartition("block")
        .distinct()
        .withColumn("n", F.lit(1))
    )
    skewed_events = materialize(select_events("left_semi").distinct())
    history = _with_history(unskewed_events, ["block"], window_seconds).unionByName(
        _compute_history_by_slice(skewed_events, window_seconds, slice_seconds)
    )
    ts = from_local_epoch_seconds(F.col("second")).alias("ts")
    return history.select("incident_id", "block", ts, "gap_seconds", "recent")


def aggregate_event_spans(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate timed events to ``block, first_ts, last_ts, n`` per block and time bucket.

    A bucket is as long as the gap that ends an episode, so its events share one episode.
    """
    time_bucket = F.floor(_event_seconds() / gap_seconds).alias("stretch")
    spans = events.groupBy("block", time_bucket).agg(
        from_local_epoch_seconds(F.min(_event_seconds())).alias("first_ts"),
        from_local_epoch_seconds(F.max(_event_seconds())).alias("last_ts"),
        F.count("*").alias("n"),
    )
    return spans.drop("stretch")


def compute_episode_changes(
    existing_episodes: DataFrame, new_spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge new spans into each block's existing episodes and return the changed rows.

    Both inputs are ``block, first_ts, last_ts, n``. The result has a row for each new or
    updated episode, and one marked ``absorbed`` for each existing interval that is superseded.
    """
    intervals = existing_episodes.withColumn("is_new", F.lit(False)).unionByName(
        new_spans.withColumn("is_new", F.lit(True))
    )
    first_ts = F.col("first_ts")
    last_ts = F.col("last_ts")
    time_window = Window.partitionBy("block").orderBy(first_ts, "is_new")
    previous_end = F.max(last_ts).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = first_ts <= previous_end + F.lit(gap_seconds).cast(
        "interval second"
    )
    running_frame = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = F.col("start")
    is_existing = ~F.col("is_new")
    is_inner = F.col("is_inner")
    # An existing episode merged into an earlier one counts towards it and gets an absorbed row.
    inner_flags = F.when(
        is_existing & (first_ts != start), F.lit([False, True])
    ).otherwise(F.lit([False]))
    episodes = (
        intervals.withColumn("opens", F.when(is_within_gap, None).otherwise(first_ts))
        .withColumn("start", F.max("opens").over(running_frame))
        .withColumn("is_inner", F.explode(inner_flags))
        .groupBy(
            "block",
            F.when(is_inner, first_ts).otherwise(start).alias("first_ts"),
            is_inner,
        )
        .agg(
            F.max(last_ts).alias("end"),
            F.max(F.when(is_existing & (first_ts == start), last_ts)).alias(
                "former_end"
            ),
            F.sum("n").alias("n"),
            F.bool_or("is_new").alias("has_grown"),
        )
    )
    end = F.col("end")
    end_times = F.when(
        F.col("former_end") != end, F.array(end, "former_end")
    ).otherwise(F.array(end))
    changed = episodes.where(F.col("has_grown") | is_inner).withColumn(
        "last_ts", F.explode(end_times)
    )
    return changed.select(
        "block", first_ts, last_ts, "n", (is_inner | (last_ts != end)).alias("absorbed")
    )
