"""Pearson correlations between count series. Correlation is undefined for a constant series."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.defaults import TREND_YEARS
from beatledger.functions.stats import sum_columns, round_for_comparison
from beatledger.operators import tiles
from beatledger.operators.components import connected_components
from beatledger.operators.incidents import filter_numeric_beats
from beatledger.operators.joins import join_lookup
from beatledger.operators.ranking import Order, top_k, top_k_per_group
from beatledger.operators.series import Series, build_yearly_series
from beatledger.operators.tiles import (
    to_count_matrix,
    round_correlations,
    standardise_rows,
)
from beatledger.runtime import materialize


def order_by_corr_desc() -> Order:
    """Order by signed ``corr`` descending, breaking ties by ``key_a``, then ``key_b``."""
    return F.desc("corr"), "key_a", "key_b"


def as_beat_pairs(pairs: DataFrame) -> DataFrame:
    """Rename ``key_a`` and ``key_b`` to ``beat_a`` and ``beat_b``."""
    return pairs.withColumnsRenamed({"key_a": "beat_a", "key_b": "beat_b"})


def build_yearly_beat_series(
    incidents: DataFrame, years: Sequence[int] = TREND_YEARS
) -> Series:
    """Build a series of yearly counts for each numeric beat."""
    return build_yearly_series(filter_numeric_beats(incidents), "beat", years)


def compute_correlation_matrix(
    series: Series, tile_keys: int = tiles.TILE_KEYS
) -> DataFrame:
    """Return ``key_a, key_b, corr`` for every pair. Only for low-cardinality keys such as beats."""
    return tiles.compare_all_tile_pairs(series, tiles.keep_all, tile_keys=tile_keys)


def find_top_k_pairs(
    series: Series, k: int, tile_keys: int = tiles.TILE_KEYS
) -> DataFrame:
    """Return ``position, key_a, key_b, corr`` for the exact top ``k`` correlations."""
    reducer = partial(tiles.keep_best_pairs, k=k)
    return top_k(
        tiles.compare_all_tile_pairs(series, reducer, tile_keys=tile_keys),
        order_by_corr_desc(),
        k,
    )


def most_correlated_beats(
    incidents: DataFrame, years: Sequence[int] = TREND_YEARS, k: int = 300
) -> DataFrame:
    """Return ``position, beat_a, beat_b, corr`` for the most correlated yearly beat counts."""
    return as_beat_pairs(
        find_top_k_pairs(build_yearly_beat_series(incidents, years), k)
    )


def find_top_k_partners(
    series: Series, k: int, tile_keys: int = tiles.TILE_KEYS
) -> DataFrame:
    """Return ``key_a, key_b, corr, position`` for the exact top ``k`` partners per ``key_a``."""
    reducer = partial(tiles.keep_best_partners, k=k)
    candidates = tiles.compare_all_tile_pairs(series, reducer, tile_keys=tile_keys)
    return top_k_per_group(candidates, ["key_a"], order_by_corr_desc(), k)


def find_correlated_groups(
    series: Series, threshold: float, tile_keys: int = tiles.TILE_KEYS
) -> DataFrame:
    """Group keys into the connected components of the thresholded correlation graph.

    Returns ``key, group_id, group_size, n_links``.
    """
    reducer = partial(tiles.keep_links, threshold=threshold)
    links = materialize(
        tiles.compare_all_tile_pairs(series, reducer, tiles.LINK_SCHEMA, tile_keys)
    )
    roots = connected_components(links, "key", "lowest")
    members = materialize(
        series.keyed()
        .select("key", F.col("key").alias("lowest"))
        .unionByName(roots.toDF("key", "lowest"))
        .withColumn("n_links", F.lit(0))
        .unionByName(links)
        .groupBy("key")
        .agg(F.min("lowest").alias("group_id"), F.sum("n_links").alias("n_links"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    joined = join_lookup(members, group_sizes, "group_id", "key")
    return joined.select("key", "group_id", "group_size", "n_links")


def build_neighbour_pairs(adjacency: DataFrame) -> DataFrame:
    """Return the distinct pairs of adjacent beats in both directions, excluding self-pairs."""
    edges = adjacency.where(F.col("beat") != F.col("neighbour"))
    forward = F.struct(F.col("beat").alias("key_a"), F.col("neighbour").alias("key_b"))
    reverse = F.struct(F.col("neighbour").alias("key_a"), F.col("beat").alias("key_b"))
    return edges.select(F.inline(F.array(forward, reverse))).distinct()


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def with_both_series(pairs: DataFrame, keyed_series: DataFrame) -> DataFrame:
    """Join ``keyed_series`` on ``key_a`` and ``key_b``, suffixing its columns ``_a`` and ``_b``."""
    return pairs.join(_add_column_suffix(keyed_series, "a"), "key_a").join(
        _add_column_suffix(keyed_series, "b"), "key_b"
    )


def _standardise_series(series: Series) -> DataFrame:
    """Return ``key``, total ``n`` and standardised counts ``unit`` for short, non-constant series.

    The arithmetic is unrolled per element so that Spark can compile it; its higher-order
    array functions are interpreted.
    """
    counts = [F.col("counts")[i] for i in range(series.length)]
    deviations = [
        (count * series.length - F.col("n")).cast("double") for count in counts
    ]
    unit_vector = F.array(
        [F.try_divide(deviation, F.col("norm")) for deviation in deviations]
    )
    return (
        series.varying()
        .keyed()
        .withColumn("n", sum_columns(counts).cast("long"))
        .withColumn(
            "norm",
            F.sqrt(sum_columns([deviation * deviation for deviation in deviations])),
        )
        .select("key", "n", unit_vector.cast("array<double>").alias("unit"))
    )


def _pearson(unit_a: Column, unit_b: Column, length: int) -> Column:
    products = [unit_a[i] * unit_b[i] for i in range(length)]
    return round_for_comparison(sum_columns(products).cast("double")).alias("corr")


def correlate_pairs(series: Series, pairs: DataFrame) -> DataFrame:
    """Return ``key_a, key_b, corr`` for the given pairs of short series, skipping constant ones."""
    corr = _pearson(F.col("unit_a"), F.col("unit_b"), series.length)
    return with_both_series(pairs, _standardise_series(series)).select(
        "key_a", "key_b", corr
    )


def correlate_within(series: Series, group_expr: Column) -> DataFrame:
    """Return ``group, key_a, key_b, n_a, n_b, corr`` for pairs of short series in the same group.

    ``group_expr`` derives the group from ``key``. The output is quadratic in the group size,
    so that size needs a known bound.
    """
    standardised = _standardise_series(series).withColumn("group", group_expr)
    join_condition = (F.col("group_a") == F.col("group_b")) & (
        F.col("key_a") < F.col("key_b")
    )
    corr = _pearson(F.col("unit_a"), F.col("unit_b"), series.length)
    pairs = _add_column_suffix(standardised, "a").join(
        _add_column_suffix(standardised, "b").hint("merge"), join_condition
    )
    return pairs.select(
        F.col("group_a").alias("group"), "key_a", "key_b", "n_a", "n_b", corr
    )


def correlate_with_delay(series: Series, pairs: DataFrame, max_delay: int) -> DataFrame:
    """Return ``key_a, key_b, delay, overlap, corr``, where b lags a by ``delay`` periods."""

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leading = to_count_matrix(batch["counts_a"])
            lagging = to_count_matrix(batch["counts_b"])
            for delay in range(1, max_delay + 1):
                overlap = max(leading.shape[1] - delay, 0)
                corr = np.full(len(batch), np.nan)
                if overlap >= 2:
                    products = standardise_rows(
                        leading[:, :overlap]
                    ) * standardise_rows(lagging[:, delay:])
                    corr = round_correlations(products.sum(axis=1))
                yield pa.record_batch(
                    {
                        "key_a": batch["key_a"],
                        "key_b": batch["key_b"],
                        "delay": np.full(len(batch), delay, dtype=np.int32),
                        "overlap": np.full(len(batch), overlap, dtype=np.int64),
                        "corr": pa.array(corr, from_pandas=True),
                    }
                )

    schema = "key_a STRING, key_b STRING, delay INT, overlap BIGINT, corr DOUBLE"
    # Spark underestimates the size of array columns and could broadcast the series by mistake.
    keyed_series = materialize(series.keyed()).hint("merge")
    return with_both_series(pairs, keyed_series).mapInArrow(correlate_batches, schema)


def _grid_cell(length: int, cell_width: float) -> Column:
    """Return the grid cell that contains a standardised series."""
    return F.array(
        [F.floor(F.col("unit")[i] / cell_width) for i in range(length)]
    ).cast("string")


def find_similar_series(
    series: Series, tolerance: float, tile_keys: int = tiles.SEARCH_TILE_KEYS
) -> DataFrame:
    """Return ``key, n, partner, corr`` with an approximate nearest neighbour per short series.

    Standardised series are points on a sphere, where r = 1 - distance ** 2 / 2. They are
    bucketed on a grid so fine that any two in one cell have r >= 1 - tolerance, so keeping
    two members per cell is enough to give every member a partner. A series that is alone in
    its cell searches one representative of each non-empty cell of a grid twice as fine. The
    grids, not the number of series, therefore bound both the queries and their candidates.
    The cell count grows exponentially with the number of periods, so this suits a few years
    and not a long history.
    """
    cell_width = math.sqrt(2 * tolerance / max(series.length, 1))
    standardised = materialize(
        _standardise_series(series).withColumn(
            "cell", _grid_cell(series.length, cell_width)
        )
    )
    member = F.struct("key", "unit")
    cells = materialize(
        standardised.groupBy("cell").agg(
            F.min(member).alias("first"), F.max(member).alias("last")
        )
    )
    first, last = F.col("first"), F.col("last")
    is_singleton = first["key"] == last["key"]

    partner = F.when(F.col("key") == first["key"], last).otherwise(first)
    corr = _pearson(F.col("unit"), partner["unit"], series.length)
    same_cell_matches = join_lookup(
        standardised, cells.where(~is_singleton), "cell", "key"
    ).select("key", "n", partner["key"].alias("partner"), corr)

    def select_series(keys: DataFrame) -> Series:
        filtered = materialize(series.keyed().join(keys, "key", "semi"))
        return Series(filtered, ["key"], series.periods)

    queries = select_series(cells.where(is_singleton).select(first["key"].alias("key")))
    representatives = standardised.groupBy(
        _grid_cell(series.length, cell_width / 2)
    ).agg(F.min("key").alias("key"))
    candidates = tiles.nearest_per_tile(
        queries, select_series(representatives), tile_keys
    )
    best_matches = top_k_per_group(
        candidates, ["key_a"], order_by_corr_desc(), 1
    ).select(F.col("key_a").alias("key"), F.col("key_b").alias("partner"), "corr")
    return same_cell_matches.unionByName(
        _standardise_series(queries).select("key", "n").join(best_matches, "key")
    )
