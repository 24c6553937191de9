"""Approximate aggregations with known error, computed from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatledger.defaults import SEED
from beatledger.operators import sketches
from beatledger.operators.columns import build_cartesian_product
from beatledger.operators.incidents import (
    filter_arrests,
    filter_valid_dates,
    filter_known_location,
    filter_valid_times,
    filter_valid_stored_year,
)
from beatledger.operators.ranking import count_by
from beatledger.runtime import get_job_folder
from beatledger.sinks.tables import publish_table
from beatledger.sources.tables import read_incidents, sample_incidents


def approx_heavy_blocks(
    spark: SparkSession,
    source: str,
    *,
    min_share: float = 0.002,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find the heavy-hitter blocks by share of all incidents, without counting every block."""
    incidents = filter_known_location(read_incidents(spark, source), "block")
    return sketches.find_frequent_values(incidents, "block", min_share, max_error)


def distinct_blocks_by_level(block_sketches: DataFrame) -> DataFrame:
    """Compute all four grouping levels of ``approx_distinct_blocks`` from its stored sketches."""
    level = F.lit(["ward_year", "ward", "year", "all"])[F.grouping_id().cast("int")]
    estimates = block_sketches.cube("ward", "year").agg(
        level.alias("level"),
        F.sum("n").alias("n"),
        sketches.estimate_distinct_count(F.col("summary")).alias("approx_blocks"),
    )
    return estimates.select("level", "ward", "year", "n", "approx_blocks")


def approx_distinct_blocks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct blocks with incidents per ward and stored year, including totals.

    Publishes one theta sketch per ward and year. Distinct counts are not additive, but
    sketches are mergeable, so coarser levels do not need to rescan the incidents.
    """
    incidents = filter_valid_stored_year(
        filter_known_location(read_incidents(spark, source), "block")
    )
    block_sketches = sketches.build_theta_sketches(incidents, ["ward", "year"], "block")
    published = publish_table(
        block_sketches, get_job_folder(spark, output, "block_summaries")
    )
    return distinct_blocks_by_level(published)


def approx_arrest_time_quantiles(
    spark: SparkSession, source: str, *, accuracy: int = 400
) -> DataFrame:
    """Estimate the quartiles of arrest time for each beat, in seconds after midnight.

    Each value is an observed arrest time with a relative rank error of at most ``1 / accuracy``.
    """
    arrests = filter_valid_times(
        filter_arrests(filter_known_location(read_incidents(spark, source), "beat"))
    )
    percentiles = (25, 50, 75)
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = arrests.groupBy("beat").agg(
        F.count("*").alias("arrests"),
        F.percentile_approx("clock", probabilities, accuracy).alias("points"),
    )
    quantile_columns = [
        F.col("points")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return summary.select("beat", "arrests", *quantile_columns)


def sampled_monthly_shares(
    spark: SparkSession, source: str, *, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Estimate each month's share of incidents from a sample, with its standard error."""
    sample = filter_valid_dates(sample_incidents(spark, source, fraction, seed))
    counts = count_by(sample, F.month("event_date").alias("month"))
    months = build_cartesian_product(spark, month=range(1, 13))
    filled_counts = months.join(F.broadcast(counts), "month", "left").fillna(0)
    total = F.sum("n").over(Window.partitionBy())
    share = F.try_divide("n", total)
    return filled_counts.select(
        "month",
        F.col("n").alias("sample_n"),
        share.alias("share"),
        F.sqrt(F.try_divide(share * (1 - share), total)).alias("std_error"),
    )
