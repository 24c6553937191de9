"""Incident and arrest aggregations by month, weekday, hour and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatledger.defaults import VIOLENT_CODES
from beatledger.functions import times
from beatledger.operators import profiles
from beatledger.operators.columns import build_cartesian_product
from beatledger.operators.incidents import (
    filter_valid_dates,
    filter_valid_times,
    with_violent_flag,
)
from beatledger.operators.ranking import count_by
from beatledger.runtime import get_job_folder
from beatledger.sinks.reports import publish_csv
from beatledger.sources.tables import read_incidents, read_table


def monthly_average(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the average number of incidents in each calendar month to show seasonality."""
    averages_df = profiles.incidents_per_month(read_incidents(spark, source))
    return publish_csv(averages_df, get_job_folder(spark, output, "monthly_average"))


def arrests_by_month(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the average number of arrests in each calendar month."""
    averages_df = profiles.arrests_per_month(read_incidents(spark, source))
    return publish_csv(averages_df, get_job_folder(spark, output, "arrests_by_month"))


def arrests_by_weekday(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the average number of arrests on each day of the week."""
    averages_df = profiles.arrests_per_weekday(read_incidents(spark, source))
    return publish_csv(averages_df, get_job_folder(spark, output, "arrests_by_weekday"))


def arrests_by_hour(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the average number of arrests in each hour of the day."""
    averages_df = profiles.arrests_per_hour(read_incidents(spark, source))
    return publish_csv(averages_df, get_job_folder(spark, output, "arrests_by_hour"))


def seasonal_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly averages per offence category, normalised so that their mean is 1.

    Categories come from the offence code lookup table because their spelling in incident
    records is inconsistent. Null and unmatched codes are grouped under a null category.
    """
    month = F.month("event_date").alias("month")
    year = F.year("event_date").alias("year")
    code_counts_df = count_by(
        filter_valid_dates(read_incidents(spark, source)), "iucr", month, year
    )
    category_counts_df = (
        code_counts_df.join(read_table(spark, source, "offence_codes"), "iucr", "left")
        .groupBy(F.col("primary_type").alias("category"), "month", "year")
        .agg(F.sum("n").alias("n"))
    )
    output_columns = ("n", "years", "avg_incidents")
    averages_df = profiles.average_per_unit(
        category_counts_df, ["category", "month"], output_columns
    ).drop("years")
    category_mean = F.avg("avg_incidents").over(Window.partitionBy("category"))
    return averages_df.withColumn(
        "seasonal_index", F.col("avg_incidents") / category_mean
    )


def weekday_hour_arrests(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate arrests for each of the 168 hours of the week, for shift planning.

    Averages cover every occurrence of the weekday in the data's date range, including days
    with no incidents.
    """
    weekday = times.iso_weekday(F.col("event_date"))
    observed_df = (
        filter_valid_times(read_incidents(spark, source))
        .groupBy(weekday.alias("weekday"), "hour")
        .agg(
            F.count("*").alias("n"),
            F.count_if("arrest").alias("arrests"),
            F.min("event_date").alias("first"),
            F.max("event_date").alias("last"),
        )
    )
    grid_df = build_cartesian_product(spark, weekday=range(1, 8), hour=range(24))
    filled_df = grid_df.join(
        F.broadcast(observed_df), ["weekday", "hour"], "left"
    ).fillna(0)
    global_window = Window.partitionBy()
    min_date = F.min("first").over(global_window)
    max_date = F.max("last").over(global_window)
    n_days = F.nvl(
        times.count_weekday_occurrences(F.col("weekday"), min_date, max_date), F.lit(0)
    )
    return filled_df.select(
        "weekday", "hour", "n", "arrests", n_days.alias("days")
    ).withColumns(
        {
            "avg_arrests": F.try_divide("arrests", "days"),
            "arrest_share": F.try_divide("arrests", "n"),
        }
    )


def arrest_rate_rollup(
    spark: SparkSession, source: str, *, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Roll up yearly incidents, violent incidents and arrest rates by beat, district and city.

    Districts come from the beat lookup table. The rate excludes incidents with a null arrest
    flag. Incidents are pre-aggregated per beat, so the rollup only processes those counts.
    """
    beat_counts_df = (
        with_violent_flag(filter_valid_dates(read_incidents(spark, source)), codes)
        .groupBy(F.year("event_date").alias("year"), "beat")
        .agg(
            F.count("*").alias("n"),
            F.sum("violent").alias("n_violent"),
            F.count_if("arrest").alias("arrests"),
            F.count("arrest").alias("decided"),
        )
    )
    level = (
        F.when(F.grouping("district") == 1, "city")
        .when(F.grouping("beat") == 1, "district")
        .otherwise("beat")
    )
    count_columns = ("n", "n_violent", "arrests")
    return (
        beat_counts_df.join(read_table(spark, source, "beats"), "beat", "left")
        .rollup("year", "district", "beat")
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.try_divide(F.sum("arrests"), F.sum("decided")).alias("arrest_rate"),
        )
        .where(F.col("year").isNotNull())
        .select("level", "year", "district", "beat", *count_columns, "arrest_rate")
    )
