"""Row counts by calendar period and by component of the raw date string.

Use these to check for coverage gaps, spikes at default times and inconsistent date formats
before relying on an average.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions import times
from beatledger.functions.fields import split_part
from beatledger.operators.incidents import (
    filter_arrests,
    filter_valid_dates,
    filter_valid_times,
)
from beatledger.operators.profiles import average_per_unit
from beatledger.operators.ranking import count_by
from beatledger.sources.tables import read_incidents, read_raw_incidents


def _raw_date_part(index: int) -> Column:
    return split_part(split_part(F.col("date_text"), " ", 0), "/", index)


def raw_month_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows by the raw month and year in ``date_text``, including invalid values."""
    month = _raw_date_part(0).alias("month_part")
    year = _raw_date_part(2).alias("year_part")
    return count_by(read_raw_incidents(spark, source), month, year)


def raw_am_pm_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows by the last two characters of ``date_text``, expected to be AM or PM."""
    am_pm_marker = F.right("date_text", F.lit(2)).alias("marker")
    return count_by(read_raw_incidents(spark, source), am_pm_marker)


def raw_hour_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows by the raw hour in ``date_text`` to detect times in 24-hour format."""
    hour = split_part(split_part(F.col("date_text"), " ", 1), ":", 0).try_cast("int")
    return count_by(read_raw_incidents(spark, source), hour.alias("written_hour"))


def daily_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count rows per date, including those whose time of day is missing or unparseable."""
    event_date = times.parse_leading_date(F.col("date_text")).alias("event_date")
    return count_by(read_raw_incidents(spark, source), event_date)


def monthly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count incidents per year and month."""
    year = F.year("event_date").alias("year")
    month = F.month("event_date").alias("month")
    return count_by(filter_valid_dates(read_incidents(spark, source)), year, month)


def month_name_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count incidents per month name across all years."""
    month_name = F.monthname("event_date").alias("month_label")
    return count_by(filter_valid_dates(read_incidents(spark, source)), month_name)


def week_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count incidents per ISO week number across all years."""
    week = F.weekofyear("event_date").alias("iso_week")
    return count_by(filter_valid_dates(read_incidents(spark, source)), week)


def weekday_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count incidents per ISO weekday (Monday is 1)."""
    weekday = times.iso_weekday(F.col("event_date")).alias("weekday")
    return count_by(filter_valid_dates(read_incidents(spark, source)), weekday)


def hour_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count incidents per hour of the day and add the hour label used in charts."""
    counts_df = count_by(filter_valid_times(read_incidents(spark, source)), "hour")
    return counts_df.select(
        "hour", times.hour_label(F.col("hour")).alias("hour_label"), "n"
    )


def ward_yearly_average(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ward's average incidents per event year, excluding years with none."""
    counts_df = count_by(
        filter_valid_dates(read_incidents(spark, source)), "ward", F.year("event_date")
    )
    return average_per_unit(counts_df, ["ward"], ("n", "years", "avg_incidents"))


def beat_daily_arrests(spark: SparkSession, source: str) -> DataFrame:
    """Compute each beat's average arrests per day, excluding days with none."""
    counts_df = count_by(
        filter_valid_dates(filter_arrests(read_incidents(spark, source))),
        "beat",
        "event_date",
    )
    return average_per_unit(counts_df, ["beat"], ("arrests", "days", "avg_arrests"))
