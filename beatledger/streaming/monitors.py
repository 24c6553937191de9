"""Streaming jobs that incrementally update incident counts, rankings and episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.defaults import VIOLENT_CODES
from beatledger.functions import times
from beatledger.layouts import STANDARD_HEADER
from beatledger.operators.blocks import compute_episode_changes, aggregate_event_spans
from beatledger.operators.incidents import (
    filter_arrests,
    filter_known_location,
    filter_valid_times,
    filter_valid_stored_year,
    with_typed_columns,
)
from beatledger.operators.joins import lookup_side
from beatledger.operators.profiles import average_per_unit
from beatledger.operators.ranking import order_by_count_desc, count_by, top_k_per_group
from beatledger.operators.weekly import WEEK_KEYS, WEEKLY_SCHEMA, with_week_keys
from beatledger.runtime import get_job_folder, materialize
from beatledger.sinks.keyed import TOMBSTONE_COLUMN, KeyedTable
from beatledger.streaming.repeats import deduplicate_across_batches
from beatledger.streaming.runner import TriggerConfig, for_each_batch, read_input_stream

_RANKING_SCHEMA = "year INT, position INT, block STRING, n BIGINT"
_PROFILE_SCHEMA = (
    "profile STRING, bucket INT, arrests BIGINT, units BIGINT, avg_arrests DOUBLE"
)
_EPISODE_SCHEMA = (
    "block STRING, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, n BIGINT"
)
_CROSS_YEAR_PARTITION = 0


def _read_incident_stream(
    spark: SparkSession, source: str, pace: TriggerConfig, header: str
) -> DataFrame:
    return with_typed_columns(
        read_input_stream(spark, source, "incidents", pace, header)
    )


def stream_weekly_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    header: str = STANDARD_HEADER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain weekly counts per class and beat, deduplicating incidents by ID."""
    keyed_incidents = with_week_keys(
        _read_incident_stream(spark, source, pace, header), codes
    )
    folder = get_job_folder(spark, output, "stream_weekly_counts")
    table = KeyedTable(
        spark, f"{folder}/counts", WEEKLY_SCHEMA, WEEK_KEYS, F.year("week_start")
    )

    def upsert_counts(incidents: DataFrame, batch_id: int) -> None:
        counts = count_by(incidents, *WEEK_KEYS)
        stored_counts = table.read_matching(counts).withColumnRenamed("n", "so_far")
        joined_counts = counts.join(stored_counts, table.keys, "left").fillna(0)
        table.upsert(
            joined_counts.withColumn("n", F.col("so_far") + F.col("n")), batch_id
        )

    deduplicate_and_upsert = deduplicate_across_batches(
        spark, upsert_counts, "incident_id", folder
    )
    for_each_batch(
        keyed_incidents.select("incident_id", *WEEK_KEYS),
        deduplicate_and_upsert,
        folder,
        pace,
    )
    return table.read()


def stream_top_blocks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    k: int = 10,
    header: str = STANDARD_HEADER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the top ``k`` blocks by incident count for each stored year.

    Counts only increase, so a top-k block was either already ranked or updated in this batch.
    Only those blocks are reranked, while the streaming state holds exact counts for all blocks.
    """
    incidents = _read_incident_stream(spark, source, pace, header)
    counts = count_by(filter_valid_stored_year(incidents), "year", "block")
    folder = get_job_folder(spark, output, "stream_top_blocks")
    ranking = KeyedTable(
        spark, f"{folder}/ranking", _RANKING_SCHEMA, ["year", "position"]
    )

    def get_top_blocks(df: DataFrame) -> DataFrame:
        return top_k_per_group(df, ["year"], order_by_count_desc("block"), k)

    def update_ranking(updated_counts: DataFrame, _: int) -> None:
        candidates = get_top_blocks(updated_counts).unionByName(ranking.read())
        ranking.replace(
            get_top_blocks(
                candidates.groupBy("year", "block").agg(F.max("n").alias("n"))
            )
        )

    for_each_batch(counts, update_ranking, folder, pace)
    return ranking.read()


def _profile_key(profile: str, bucket: Column, unit: Column) -> Column:
    return F.struct(
        F.lit(profile).alias("profile"), bucket.alias("bucket"), unit.alias("unit")
    )


def stream_arrest_profiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    header: str = STANDARD_HEADER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain average arrests by month, weekday and hour from a single stream.

    All three profiles are derived from one count per date, hour and stored year, so state
    size grows with the date range rather than the number of incidents.
    """
    arrests = filter_valid_times(
        filter_arrests(_read_incident_stream(spark, source, pace, header))
    )
    counts = count_by(arrests, "event_date", "hour", "year_text")
    folder = get_job_folder(spark, output, "stream_arrest_profiles")
    table = KeyedTable(
        spark, f"{folder}/profiles", _PROFILE_SCHEMA, ["profile", "bucket"]
    )
    event_date = F.col("event_date")
    profile_keys = F.array(
        _profile_key("month", F.month(event_date), F.col("year_text")),
        _profile_key(
            "weekday", times.iso_weekday(event_date), event_date.cast("string")
        ),
        _profile_key("hour", F.col("hour"), event_date.cast("string")),
    )

    def publish_profiles(state: DataFrame, _: int) -> None:
        exploded_counts = state.select(F.inline(profile_keys), "n")
        unit_counts = exploded_counts.groupBy("profile", "bucket", "unit").agg(
            F.sum("n").alias("n")
        )
        table.replace(
            average_per_unit(
                unit_counts, table.keys, ("arrests", "units", "avg_arrests")
            )
        )

    for_each_batch(counts, publish_profiles, folder, pace, mode="complete")
    return table.read()


def _get_episode_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the time-ordered episode table, partitioned by year with one cross-year partition."""
    year = F.year("first_ts")
    partition = F.when(year == F.year("last_ts"), year).otherwise(_CROSS_YEAR_PARTITION)
    return KeyedTable(
        spark, folder, _EPISODE_SCHEMA, ["first_ts", "last_ts", "block"], partition
    )


def _read_episodes_within_gap(
    table: KeyedTable, spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Read stored episodes within ``gap_seconds`` of the time range of their block's new spans."""
    if not table.exists():
        return table.read()
    gap = F.lit(gap_seconds).cast("interval second")
    since = F.col("first_ts") - gap
    until = F.col("last_ts") + gap
    bound_exprs = F.min(since).alias("since"), F.max(until).alias("until")
    block_bounds = lookup_side(spans.groupBy("block").agg(*bound_exprs))
    spans_by_year = spans.withColumn(
        "year", F.explode(F.sequence(F.year(since), F.year(until)))
    )
    epoch_days = [F.unix_date(bound.cast("date")) for bound in bound_exprs]
    years, *day_bounds = spans_by_year.agg(
        F.collect_set("year"), epoch_days[0], epoch_days[1] + 1
    ).first()
    start, end = (
        F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz") for day in day_bounds
    )

    def filter_within_gap(episodes: DataFrame) -> DataFrame:
        first_ts = F.col("first_ts")
        last_ts = F.col("last_ts")
        candidates = episodes.where((last_ts >= start) & (first_ts < end)).join(
            block_bounds, "block"
        )
        return candidates.where(
            (last_ts >= F.col("since")) & (first_ts <= F.col("until"))
        )

    return table.read({_CROSS_YEAR_PARTITION, *years}, filter_within_gap)


def stream_block_episodes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    gap_hours: int = 24,
    min_incidents: int = 3,
    header: str = STANDARD_HEADER,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each block's incidents into episodes with gaps of at most ``gap_hours``.

    A late incident can extend an episode or merge two, so the table stores all episodes,
    including those below ``min_incidents``. A session window would instead shuffle every row
    of a high-volume block to one task, and drop late rows at its watermark.
    """
    incidents = filter_valid_times(
        filter_known_location(
            _read_incident_stream(spark, source, pace, header), "block"
        )
    )
    folder = get_job_folder(spark, output, "stream_block_episodes")
    table = _get_episode_table(spark, f"{folder}/episodes")
    gap_seconds = gap_hours * times.SECONDS_PER_HOUR

    def upsert_episodes(batch_df: DataFrame, batch_id: int) -> None:
        spans = materialize(aggregate_event_spans(batch_df, gap_seconds))
        changes = compute_episode_changes(
            _read_episodes_within_gap(table, spans, gap_seconds), spans, gap_seconds
        )
        table.upsert(changes.withColumnRenamed("absorbed", TOMBSTONE_COLUMN), batch_id)

    for_each_batch(
        incidents.select("block", "event_date", "clock"), upsert_episodes, folder, pace
    )
    return table.read().where(F.col("n") >= min_incidents)
