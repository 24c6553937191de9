"""Hotspot rankings of blocks and areas. Years refer to the stored year, not the event year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatledger.defaults import HOTSPOT_YEARS
from beatledger.functions.times import SECONDS_PER_DAY
from beatledger.operators.areas import find_hotspot_areas
from beatledger.operators.blocks import compute_block_history, busiest_blocks
from beatledger.operators.incidents import (
    filter_by_years,
    filter_known_location,
    filter_valid_stored_year,
    with_typed_columns,
)
from beatledger.operators.joins import join_null_safe
from beatledger.operators.ranking import (
    order_by_count_desc,
    count_by,
    with_row_number,
    top_k,
    top_k_per_group,
    with_shares,
)
from beatledger.runtime import get_job_folder, materialize
from beatledger.schema import require_columns
from beatledger.sinks.reports import publish_csv
from beatledger.sinks.tables import publish_table
from beatledger.sources.tables import read_incidents, read_records, scan_incidents


def top_blocks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Sequence[int] = HOTSPOT_YEARS,
    k: int = 10,
) -> DataFrame:
    """Read export lines and publish the top ``k`` blocks by incident count in the given years."""
    ranking = busiest_blocks(
        read_records(spark, source, ["block", "year_text"], years), years, k
    )
    return publish_csv(ranking, get_job_folder(spark, output, "top_blocks"))


def block_ranking(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all blocks ranked by incident count, with a cumulative share to show concentration."""
    counts = count_by(read_incidents(spark, source), "block")
    ranking = with_shares(with_row_number(counts, order_by_count_desc("block")))
    return publish_csv(ranking, get_job_folder(spark, output, "block_ranking"))


def top_blocks_per_ward(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` blocks per ward and year, with their share of the ward's incidents."""
    incidents = filter_valid_stored_year(
        filter_known_location(read_incidents(spark, source), "block")
    )
    group_keys = ["ward", "year"]
    counts = count_by(incidents, *group_keys, "block")
    totals = counts.groupBy(group_keys).agg(F.sum("n").alias("total"))
    ranking = top_k_per_group(counts, group_keys, order_by_count_desc("block"), k)
    share = (F.col("n") / F.col("total")).alias("share")
    return join_null_safe(ranking, totals, group_keys).select(
        *group_keys, "position", "block", "n", share
    )


def rolling_top_blocks(
    spark: SparkSession, source: str, *, span: int = 3, k: int = 10
) -> DataFrame:
    """Return the top ``k`` blocks per rolling ``span``-year window, with their rank a year earlier.

    A window is included only if each of its years has incidents. ``previous_position`` is null
    for a block that was not in the previous window's top ``k``.
    """
    counts = materialize(
        count_by(
            filter_valid_stored_year(read_incidents(spark, source)), "year", "block"
        )
    )
    years = set(counts.agg(F.collect_set("year")).first()[0])
    valid_end_years = [
        end for end in years if years.issuperset(range(end - span + 1, end))
    ]
    rolling_counts = (
        counts.withColumn(
            "end_year", F.explode(F.sequence("year", F.col("year") + span - 1))
        )
        .where(F.col("end_year").isin(valid_end_years))
        .groupBy("end_year", "block")
        .agg(F.sum("n").alias("n"))
    )
    previous_year_window = (
        Window.partitionBy("block").orderBy("end_year").rangeBetween(-1, -1)
    )
    previous_position = (
        F.first("position").over(previous_year_window).alias("previous_position")
    )
    ranking = top_k_per_group(
        rolling_counts, ["end_year"], order_by_count_desc("block"), k
    )
    return ranking.select("end_year", "position", "block", "n", previous_position)


def rising_blocks(
    spark: SparkSession,
    source: str,
    *,
    earlier: Sequence[int] = (2014, 2015, 2016),
    recent: Sequence[int] = HOTSPOT_YEARS,
    k: int = 100,
) -> DataFrame:
    """Return the top ``k`` blocks by increase in incidents from the earlier to the recent years."""
    year = F.col("year")
    counts = (
        filter_by_years(
            filter_known_location(read_incidents(spark, source), "block"),
            [*earlier, *recent],
        )
        .groupBy("block")
        .agg(
            F.count_if(year.isin(*earlier)).alias("n_earlier"),
            F.count_if(year.isin(*recent)).alias("n_recent"),
        )
    )
    growth = counts.withColumns(
        {
            "rise": F.col("n_recent") - F.col("n_earlier"),
            "ratio": F.try_divide("n_recent", "n_earlier"),
        }
    )
    return top_k(growth.where(F.col("rise") > 0), [F.desc("rise"), "block"], k)


def repeat_incidents(spark: SparkSession, source: str, *, days: int = 7) -> DataFrame:
    """For each incident, compute its block's time since the last incident and trailing count.

    The lookback window is ``days`` days. Duplicate rows of an incident are counted once, and
    incidents with the same timestamp do not count as prior to each other.
    """
    history = compute_block_history(
        read_incidents(spark, source), days * SECONDS_PER_DAY
    )
    return history.withColumnRenamed("recent", f"prior_{days}d")


def hotspot_areas(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Sequence[int] = HOTSPOT_YEARS,
    cell_feet: int = 1_000,
    factor: float = 2.0,
) -> DataFrame:
    """Rank contiguous areas of high incident density, regardless of block and beat boundaries.

    An area is identified by its minimum grid cell, and ``share`` is its fraction of all incidents
    with coordinates. Hotspot cells are published with their area's rank for mapping.
    """
    fields = ["block", "year_text", "x_coordinate", "y_coordinate"]
    incidents = scan_incidents(spark, source, fields)
    require_columns(incidents, fields)
    areas, cells = find_hotspot_areas(
        filter_by_years(with_typed_columns(incidents), years), cell_feet, factor
    )
    publish_table(cells, get_job_folder(spark, output, "hotspot_cells"))
    return areas
