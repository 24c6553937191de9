"""Average activity by month, weekday and hour.

Each average divides by the number of years or days in which the bucket has records, so
years missing from the data do not lower a monthly average.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions import times
from beatledger.operators.incidents import (
    filter_arrests,
    filter_valid_dates,
    filter_valid_times,
)
from beatledger.operators.ranking import count_by


def average_per_unit(
    counts: DataFrame, bucket_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Aggregate counts ``n`` per bucket and time unit to a total, a unit count and an average.

    ``metric_cols`` names those three output columns.
    """
    total_col, units_col, average_col = metric_cols
    return counts.groupBy(*bucket_cols).agg(
        F.sum("n").alias(total_col),
        F.count("*").alias(units_col),
        (F.sum("n") / F.count("*")).alias(average_col),
    )


def _compute_sorted_averages(
    counts: DataFrame, bucket_col: str, metric_cols: Sequence[str]
) -> DataFrame:
    """Return averages sorted by bucket. With at most 24 rows, no distributed sort is needed."""
    return (
        average_per_unit(counts, [bucket_col], metric_cols)
        .coalesce(1)
        .sortWithinPartitions(bucket_col)
    )


def incidents_per_month(incidents: DataFrame) -> DataFrame:
    """Return ``month, month_label, n, years, avg_incidents``, averaged over event years."""
    counts = count_by(
        filter_valid_dates(incidents),
        F.month("event_date").alias("month"),
        F.year("event_date"),
    )
    label = F.monthname(F.make_date(F.lit(2000), "month", F.lit(1)))
    metric_cols = ("n", "years", "avg_incidents")
    return _compute_sorted_averages(counts, "month", metric_cols).select(
        "month", label.alias("month_label"), *metric_cols
    )


def arrests_per_month(incidents: DataFrame) -> DataFrame:
    """Return ``month, arrests, years, avg_arrests``, averaged over raw ``year_text`` values."""
    month = F.month("event_date").alias("month")
    counts = count_by(filter_valid_dates(filter_arrests(incidents)), month, "year_text")
    return _compute_sorted_averages(
        counts, "month", ("arrests", "years", "avg_arrests")
    )


def arrests_per_weekday(incidents: DataFrame) -> DataFrame:
    """Return ``weekday, arrests, days, avg_arrests``, averaged over dates."""
    counts = count_by(filter_valid_dates(filter_arrests(incidents)), "event_date")
    by_weekday = counts.withColumn("weekday", times.iso_weekday(F.col("event_date")))
    return _compute_sorted_averages(
        by_weekday, "weekday", ("arrests", "days", "avg_arrests")
    )


def arrests_per_hour(incidents: DataFrame) -> DataFrame:
    """Return ``hour, hour_label, arrests, days, avg_arrests``, averaged over dates."""
    counts = count_by(
        filter_valid_times(filter_arrests(incidents)), "hour", "event_date"
    )
    label = times.hour_label(F.col("hour"))
    metric_cols = ("arrests", "days", "avg_arrests")
    return _compute_sorted_averages(counts, "hour", metric_cols).select(
        "hour", label.alias("hour_label"), *metric_cols
    )
