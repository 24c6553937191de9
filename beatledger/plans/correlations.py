"""Correlations between the incident count time series of different locations.

Only beats with all-digit IDs are included, and leading zeros are significant. Yearly series
use the stored year. Years or weeks in which a location has no incidents are zero-filled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.defaults import TREND_YEARS
from beatledger.functions.fields import extract_street
from beatledger.functions.times import week_index
from beatledger.operators import correlation
from beatledger.operators.correlation import as_beat_pairs, build_yearly_beat_series
from beatledger.operators.incidents import (
    filter_valid_dates,
    filter_known_location,
    filter_numeric_beats,
)
from beatledger.operators.ranking import with_row_number
from beatledger.operators.series import (
    Series,
    build_calendar_series,
    build_yearly_series,
)
from beatledger.runtime import get_job_folder
from beatledger.sinks.reports import publish_csv
from beatledger.sources.tables import read_incidents, read_records, read_table


def _build_weekly_beat_series(spark: SparkSession, source: str) -> Series:
    incidents = filter_valid_dates(filter_numeric_beats(read_incidents(spark, source)))
    return build_calendar_series(incidents, ["beat"], week_index(F.col("event_date")))


def beat_correlations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Sequence[int] = TREND_YEARS,
    k: int = 300,
) -> DataFrame:
    """Read export lines and publish the top ``k`` beat pairs by correlation of yearly counts."""
    records = read_records(spark, source, ["beat", "year_text"], years)
    ranking = correlation.most_correlated_beats(records, years, k)
    return publish_csv(ranking, get_job_folder(spark, output, "beat_correlations"))


def beat_correlation_matrix(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Return the correlation of yearly counts per beat pair, null if either series is constant."""
    series = build_yearly_beat_series(read_incidents(spark, source), years)
    return as_beat_pairs(correlation.compute_correlation_matrix(series))


def adjacent_beat_correlations(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Rank pairs of adjacent beats by the correlation of their yearly counts."""
    series = build_yearly_beat_series(read_incidents(spark, source), years)
    neighbour_pairs = correlation.build_neighbour_pairs(
        read_table(spark, source, "beat_borders")
    )
    pairs = correlation.correlate_pairs(
        series, neighbour_pairs.where(F.col("key_a") < F.col("key_b"))
    )
    ranking = with_row_number(pairs, correlation.order_by_corr_desc())
    return as_beat_pairs(ranking.withColumn("position", F.col("position").cast("int")))


def beat_trend_groups(
    spark: SparkSession,
    source: str,
    *,
    years: Sequence[int] = TREND_YEARS,
    threshold: float = 0.95,
) -> DataFrame:
    """Group beats into connected components linked by strongly correlated yearly counts."""
    series = build_yearly_beat_series(read_incidents(spark, source), years)
    return correlation.find_correlated_groups(series, threshold).withColumnRenamed(
        "key", "beat"
    )


def weekly_beat_partners(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Return the ``k`` most correlated beats for each beat, using weekly counts over all years."""
    partners = correlation.find_top_k_partners(
        _build_weekly_beat_series(spark, source), k
    )
    return partners.select(
        F.col("key_a").alias("beat"),
        "position",
        F.col("key_b").alias("partner"),
        "corr",
    )


def lagged_beat_correlations(
    spark: SparkSession, source: str, *, max_weeks: int = 5
) -> DataFrame:
    """Compute the lagged cross-correlation of weekly counts between each beat and its neighbours."""
    neighbour_pairs = correlation.build_neighbour_pairs(
        read_table(spark, source, "beat_borders")
    )
    lagged_corrs = correlation.correlate_with_delay(
        _build_weekly_beat_series(spark, source), neighbour_pairs, max_weeks
    )
    return lagged_corrs.toDF("leader", "follower", "lag_weeks", "n_weeks", "corr")


def street_block_correlations(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Compute the correlation of yearly counts between blocks on the same street.

    Blocks on a street differ only in three digits, so a street has at most 1,000 blocks.
    """
    incidents = read_incidents(spark, source).where(
        extract_street(F.col("block")).isNotNull()
    )
    series = build_yearly_series(incidents, "block", years)
    pairs = correlation.correlate_within(series, extract_street(F.col("key")))
    return pairs.toDF("street", "block_a", "block_b", "n_a", "n_b", "corr")


def approx_similar_blocks(
    spark: SparkSession,
    source: str,
    *,
    years: Sequence[int] = TREND_YEARS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Find each block's approximate nearest neighbour citywide by correlation of yearly counts.

    The reported correlation is exact, and at most ``tolerance`` below the true maximum.
    """
    series = build_yearly_series(
        filter_known_location(read_incidents(spark, source), "block"), "block", years
    )
    return correlation.find_similar_series(series, tolerance).withColumnRenamed(
        "key", "block"
    )
