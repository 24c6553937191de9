"""Trends in incident counts over time for beats and blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatledger.defaults import TREND_YEARS, VIOLENT_CODES
from beatledger.functions import times
from beatledger.operators import weekly
from beatledger.operators.incidents import (
    filter_valid_dates,
    filter_known_location,
    filter_valid_stored_year,
)
from beatledger.operators.ranking import count_by
from beatledger.operators.segments import segment_series
from beatledger.operators.series import build_calendar_series, build_yearly_series
from beatledger.runtime import get_job_folder, materialize
from beatledger.sinks.tables import publish_table
from beatledger.sources.tables import read_incidents, read_table


def beat_year_trends(spark: SparkSession, source: str) -> DataFrame:
    """Compute incident counts, year-over-year changes and rates per 1,000 residents.

    Returns one row per stored year for each beat in the lookup table.
    """
    beats_df = read_table(spark, source, "beats")
    observed_df = count_by(
        filter_valid_stored_year(read_incidents(spark, source)), "beat", "year"
    )
    counts_df = materialize(observed_df.join(beats_df.select("beat"), "beat"))
    years = F.lit(counts_df.agg(F.collect_set("year")).first()[0]).cast("array<int>")
    beat_years_df = beats_df.withColumn("year", F.explode(years)).join(
        counts_df, ["beat", "year"], "left"
    )
    n, residents = F.col("n"), F.col("residents")
    prev_year_count = F.first(n).over(
        Window.partitionBy("beat").orderBy("year").rangeBetween(-1, -1)
    )
    return beat_years_df.fillna({"n": 0}).select(
        "beat",
        "year",
        "n",
        (n - prev_year_count).alias("change"),
        F.try_divide(n - prev_year_count, prev_year_count).alias("change_rate"),
        F.when(residents > 0, F.try_divide(1000 * n, residents)).alias("per_1000"),
    )


def block_year_series(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Sequence[int] = TREND_YEARS,
) -> DataFrame:
    """Count incidents per block and year, zero-filling missing years.

    Also publishes the series as a table with one row per block and an array of its counts.
    """
    series = build_yearly_series(
        filter_known_location(read_incidents(spark, source), "block"), "block", years
    )
    series_df = series.rows.withColumn(
        "years", F.lit(series.periods).cast("array<int>")
    )
    publish_table(series_df, get_job_folder(spark, output, "block_year_series"))
    return series.cells().withColumnRenamed("period", "year")


def beat_change_points(
    spark: SparkSession, source: str, *, min_months: int = 12, min_t: float = 5.0
) -> DataFrame:
    """Split each beat's monthly counts at change points into segments with a stable mean.

    Uses binary segmentation instead of a fixed cutoff: the two-sample t-test is evaluated at
    every month, then applied recursively on both sides of each accepted split.
    """
    incidents_df = filter_valid_dates(
        filter_known_location(read_incidents(spark, source), "beat")
    )
    series = build_calendar_series(
        incidents_df, ["beat"], times.month_index(F.col("event_date"))
    )
    return segment_series(series, min_months, min_t).select(
        "beat",
        times.month_index_to_date(F.col("first_period")).alias("first_month"),
        F.col("length").alias("n_months"),
        F.col("mean").alias("mean_count"),
    )


def weekly_spikes(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    baseline_weeks: int = 26,
    deviations: float = 3.0,
    min_count: int = 3,
) -> DataFrame:
    """Detect weeks in which a beat's count is far above its trailing baseline."""
    counts_df, calendar = weekly.count_by_week_number(
        read_incidents(spark, source), codes
    )
    return weekly.detect_spikes(
        counts_df, calendar, baseline_weeks, deviations, min_count
    )
