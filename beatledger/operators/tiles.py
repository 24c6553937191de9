"""Compute pairwise correlations between series without materializing a row per pair.

Series are hash-partitioned into tiles of bounded size, and each tile pair is processed in one
task. A single matrix multiplication gives all of its correlations, and a reducer keeps only what
the caller needs: the top pairs, each key's top partners, or the connected components of strongly
correlated keys. Discarded pairs are never shuffled or converted to rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.defaults import DECIMALS
from beatledger.operators.series import Series
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

TILE_KEYS = 1_024
SEARCH_TILE_KEYS = 8_192
PAIR_SCHEMA = "key_a STRING, key_b STRING, corr DOUBLE"
LINK_SCHEMA = "key STRING, lowest STRING, n_links BIGINT"

_MAX_TILE_COUNTS = 8_000_000
_TASKS_PER_CORE = 4
_PROBES_PER_PRODUCT = 64


def to_count_matrix(counts: pa.Array) -> np.ndarray:
    """Convert equal-length count arrays to a matrix with one row per array."""
    return counts.flatten().to_numpy().reshape(len(counts), -1).astype(np.float64)


def standardise_rows(matrix: np.ndarray) -> np.ndarray:
    """Centre each row and scale it to unit norm, so that a dot product is Pearson's r.

    A constant row becomes NaN.
    """
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    with np.errstate(invalid="ignore"):
        return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def round_correlations(correlations: np.ndarray) -> np.ndarray:
    """Round correlations to the comparison precision and normalise negative zero."""
    return correlations.round(DECIMALS) + 0.0


@dataclass(frozen=True)
class TilePair:
    """The series of two tiles, sorted by key; ``left`` and ``right`` index each tile's rows."""

    keys: pa.Array
    unit: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @property
    def is_one_tile(self) -> bool:
        """Whether the tile is paired with itself."""
        return np.array_equal(self.left, self.right)

    def matrix(self) -> np.ndarray:
        """Compute the left-by-right correlation matrix, with NaN for self-correlations."""
        correlations = self.unit[self.left] @ self.unit[self.right].T
        if self.is_one_tile:
            correlations = (correlations + correlations.T) / 2
            np.fill_diagonal(correlations, np.nan)
        return round_correlations(correlations)

    def pairs(self, matrix: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the lower index, higher index and correlation of each unique pair in ``mask``."""
        rows, columns = np.nonzero(np.triu(mask, 1) if self.is_one_tile else mask)
        a, b = self.left[rows], self.right[columns]
        return np.minimum(a, b), np.maximum(a, b), matrix[rows, columns]

    def table(self, a: np.ndarray, b: np.ndarray, corr: np.ndarray) -> pa.Table:
        """Build a ``PAIR_SCHEMA`` table from index pairs, converting NaN to null."""
        nullable_corr = pa.array(corr, pa.float64(), from_pandas=True)
        return pa.table(
            {
                "key_a": self.keys.take(a),
                "key_b": self.keys.take(b),
                "corr": nullable_corr,
            }
        )


Reducer = Callable[[TilePair], pa.Table]


def keep_all(tiles: TilePair) -> pa.Table:
    """Reducer: keep every pair, for callers that need the full correlation matrix."""
    matrix = tiles.matrix()
    return tiles.table(*tiles.pairs(matrix, np.ones(matrix.shape, dtype=bool)))


def keep_best_pairs(tiles: TilePair, k: int) -> pa.Table:
    """Reducer: keep the ``k`` highest correlations, breaking ties by key."""
    matrix = tiles.matrix()
    valid_corr = matrix[~np.isnan(matrix)]
    cutoff = (
        np.partition(valid_corr, -2 * k)[-2 * k] if len(valid_corr) > 2 * k else -np.inf
    )
    a, b, corr = tiles.pairs(matrix, matrix >= cutoff)
    top_idx = np.lexsort((b, a, -corr))[:k]
    return tiles.table(a[top_idx], b[top_idx], corr[top_idx])


def keep_best_partners(tiles: TilePair, k: int) -> pa.Table:
    """Reducer: keep the top ``k`` partners of each key (as ``key_a``), breaking ties by key."""
    matrix = tiles.matrix()
    directions = [(tiles.left, tiles.right, matrix)]
    if not tiles.is_one_tile:
        directions.append((tiles.right, tiles.left, matrix.T))
    tables = []
    for key_idx, partner_idx, scores in directions:
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        corr = np.take_along_axis(scores, top_idx, axis=1)
        rows, ranks = np.nonzero(~np.isnan(corr))
        tables.append(
            tiles.table(
                key_idx[rows], partner_idx[top_idx[rows, ranks]], corr[rows, ranks]
            )
        )
    return pa.concat_tables(tables)


def keep_links(tiles: TilePair, threshold: float) -> pa.Table:
    """Reducer: return each linked key with its degree and its connected component's lowest key.

    This preserves connectivity with one row per key instead of one per edge.
    """
    matrix = tiles.matrix()
    a, b, _ = tiles.pairs(matrix, matrix >= threshold)
    labels = np.arange(len(tiles.keys))
    while np.any(labels[a] != labels[b]):
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    linked_idx, n_links = np.unique(np.concatenate([a, b]), return_counts=True)
    keys = tiles.keys
    return pa.table(
        {
            "key": keys.take(linked_idx),
            "lowest": keys.take(labels[linked_idx]),
            "n_links": n_links,
        }
    )


def _reduce_to_nearest(tiles: TilePair) -> pa.Table:
    """Reducer: find each left key's most correlated right key, excluding self-matches."""
    key_ids = tiles.keys.dictionary_encode().indices.to_numpy()
    column_by_key_id = np.full(len(key_ids), -1)
    column_by_key_id[key_ids[tiles.right]] = np.arange(len(tiles.right))
    candidates = np.ascontiguousarray(tiles.unit[tiles.right].T)
    probes = tiles.left if len(tiles.right) else tiles.left[:0]
    best_idx = np.zeros(len(probes), dtype=int)
    corr = np.zeros(len(probes))
    for start in range(0, len(probes), _PROBES_PER_PRODUCT):
        batch = slice(start, start + _PROBES_PER_PRODUCT)
        scores = tiles.unit[probes[batch]] @ candidates
        self_idx = column_by_key_id[key_ids[probes[batch]]]
        scores[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
        best_idx[batch] = scores.argmax(axis=1)
        corr[batch] = scores[np.arange(len(scores)), best_idx[batch]]
    has_match = np.isfinite(corr)
    return tiles.table(
        probes[has_match],
        tiles.right[best_idx[has_match]],
        round_correlations(corr[has_match]),
    )


def _tile_count(series: Series, tile_keys: int) -> int:
    keys_per_tile = min(tile_keys, max(_MAX_TILE_COUNTS // max(series.length, 1), 1))
    return max(math.ceil(series.rows.count() / keys_per_tile), 1)


def _replicate_to_tile_pairs(
    series: Series, tile: Column, first: int, last: int
) -> DataFrame:
    """Replicate each series to pair its tile with every tile from ``first`` to ``last``."""
    other_tile = F.explode(F.sequence(F.lit(first), F.lit(last)))
    replicated = series.keyed().select(
        "*", tile.alias("tile"), other_tile.alias("other")
    )
    return replicated.withColumns(
        {
            "left_tile": F.least("tile", "other"),
            "right_tile": F.greatest("tile", "other"),
        }
    ).drop("other")


def _apply_reducer(
    replicated: DataFrame, n_tile_pairs: int, reducer: Reducer, schema: str
) -> DataFrame:
    def reduce_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        tile_ids = table["tile"].to_numpy()
        return reducer(
            TilePair(
                keys=table["key"].combine_chunks(),
                unit=standardise_rows(
                    to_count_matrix(table["counts"].combine_chunks())
                ),
                left=np.flatnonzero(tile_ids == table["left_tile"].to_numpy()),
                right=np.flatnonzero(tile_ids == table["right_tile"].to_numpy()),
            )
        )

    # Tile pairs are small in bytes but CPU-intensive; an explicit partition count
    # prevents adaptive query execution from coalescing them.
    n_cores = replicated.sparkSession.sparkContext.defaultParallelism
    repartitioned = replicated.repartition(
        min(n_tile_pairs, n_cores * _TASKS_PER_CORE), "left_tile", "right_tile"
    )
    return repartitioned.groupBy("left_tile", "right_tile").applyInArrow(
        reduce_tile_pair, schema
    )


def compare_all_tile_pairs(
    series: Series,
    reducer: Reducer,
    schema: str = PAIR_SCHEMA,
    tile_keys: int = TILE_KEYS,
) -> DataFrame:
    """Apply ``reducer`` to every tile pair, comparing each pair of series exactly once."""
    n_tiles = _tile_count(series, tile_keys)
    replicated = _replicate_to_tile_pairs(
        series, F.pmod(F.hash("key"), F.lit(n_tiles)), 0, n_tiles - 1
    )
    return _apply_reducer(replicated, n_tiles * (n_tiles + 1) // 2, reducer, schema)


def nearest_per_tile(
    probes: Series, candidates: Series, tile_keys: int = SEARCH_TILE_KEYS
) -> DataFrame:
    """Return each probe (as ``key_a``) with its most correlated match in every candidate tile."""
    n_probe_tiles = _tile_count(probes, tile_keys)
    n_candidate_tiles = _tile_count(candidates, tile_keys)
    probe_tile = F.pmod(F.hash("key"), F.lit(n_probe_tiles)) - n_probe_tiles
    candidate_tile = F.pmod(F.hash("key"), F.lit(n_candidate_tiles))
    replicated = _replicate_to_tile_pairs(
        probes, probe_tile, 0, n_candidate_tiles - 1
    ).unionByName(
        _replicate_to_tile_pairs(candidates, candidate_tile, -n_probe_tiles, -1)
    )
    return _apply_reducer(
        replicated, n_probe_tiles * n_candidate_tiles, _reduce_to_nearest, PAIR_SCHEMA
    )
