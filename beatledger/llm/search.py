"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
dimensions are split into slices, so a full score is the sum of one partial score per slice.
Each task holds the partial score lists for one query block and one candidate shard.

1. Each list reports its top entries. The k-th highest full score among these, across all
   shards, is a safe cutoff.
2. The cutoff is sent to all lists, which report each entry of at least ``cutoff / slices``.
   Any candidate that reaches the cutoff must meet this threshold in at least one list.
3. Candidates whose upper bound is below the cutoff are pruned; the rest are scored exactly.

Reported entries can amount to 1% of all pairs, far too many to shuffle. Each shard therefore
aggregates and rescores them locally, emitting only scores that reach the cutoff, at most k
per query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from beatledger.llm.scratch import CheckpointStore
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

_SCORE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
_EXCLUDED_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 1 << 20


def quantize(embedding: str | Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or not finite."""
    is_valid = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_valid, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


class _Entries(NamedTuple):
    """Sparse score matrix entries, where rows are queries and columns are candidates."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def where(self, selector: np.ndarray) -> "_Entries":
        """Select entries by boolean mask or index array."""
        return _Entries(*(field[selector] for field in self))

    def ranks(self) -> np.ndarray:
        """Return each entry's 1-based rank within its query, breaking ties by lowest column."""
        order = np.lexsort((self.columns, -self.scores, self.rows))
        rows = self.rows[order]
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
        return ranks


@dataclass(frozen=True)
class _ScoreLists:
    """Partial score lists for a query batch against one shard of candidates sorted by id."""

    queries: pa.RecordBatch
    query_vectors: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    slices: int
    exclude_self: bool

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield each slice's partial scores, with a row per query and a column per candidate."""
        splits = (
            np.hsplit(matrix, self.slices)
            for matrix in (self.query_vectors, self.vectors)
        )
        self_matches = np.nonzero(
            (self.queries["id"].to_numpy()[:, None] == self.ids) & self.exclude_self
        )
        for query_slice, candidate_slice in zip(*splits):
            scores = (query_slice @ candidate_slice.T).astype(np.int64)
            scores[self_matches] = _EXCLUDED_SCORE
            yield scores

    def collect(
        self, mask_fn: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[_Entries, np.ndarray]:
        """Sum each pair's partial scores selected by ``mask_fn`` and count its missing slices."""
        indices, values = [], []
        for scores in self:
            indices.append(
                np.flatnonzero(mask_fn(scores) & (scores != _EXCLUDED_SCORE))
            )
            values.append(scores.ravel()[indices[-1]])
        pairs, inverse = np.unique(np.concatenate(indices), return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, inverse, np.concatenate(values))
        return _Entries(
            *np.divmod(pairs, len(self.ids)), sums
        ), self.slices - np.bincount(inverse)

    def resolve(self, entries: _Entries, k: int) -> _Entries:
        """Compute exact scores for ``entries`` and return the top ``k`` per query."""
        scores = np.zeros(len(entries.rows), np.int64)
        batch_size = max(1, _SCORES_PER_BATCH // self.vectors.shape[1])
        for start in range(0, len(scores), batch_size):
            batch = slice(start, start + batch_size)
            query_vectors = self.query_vectors[entries.rows[batch]]
            scores[batch] = np.vecdot(
                query_vectors, self.vectors[entries.columns[batch]]
            )
        exact = entries._replace(scores=scores)
        return exact.where(exact.ranks() <= k)


def _select_initial_candidates(lists: _ScoreLists, k: int) -> _Entries:
    """Phase 1: rescore each list's top ``k`` entries and return the top ``k`` per query."""
    n_top = min(k, len(lists.ids))

    def build_top_k_mask(scores: np.ndarray) -> np.ndarray:
        mask = np.zeros(scores.shape, bool)
        np.put_along_axis(mask, np.argpartition(scores, -n_top)[:, -n_top:], True, 1)
        return mask

    return lists.resolve(lists.collect(build_top_k_mask)[0], k)


def _select_candidates_by_cutoff(lists: _ScoreLists, k: int) -> _Entries:
    """Phases 2 and 3: return each query's top ``k`` candidates that reach its ``cutoff``."""
    cutoffs = lists.queries["cutoff"].to_numpy().copy()
    thresholds, remainder = np.divmod(cutoffs[:, None], lists.slices)
    wins_tie = (remainder == 0) & (
        lists.ids <= lists.queries["last_id"].to_numpy()[:, None]
    )
    partial_sums, n_missing = lists.collect(
        lambda scores: scores + wins_tie > thresholds
    )

    complete = partial_sums.where(n_missing == 0)
    kth_best = complete.where(complete.ranks() == k)
    np.maximum.at(cutoffs, kth_best.rows, kth_best.scores)
    upper_bounds = partial_sums.scores + n_missing * thresholds[partial_sums.rows, 0]
    exact = lists.resolve(
        partial_sums.where(upper_bounds >= cutoffs[partial_sums.rows]), k
    )
    return exact.where(exact.scores >= cutoffs[exact.rows])


SearchPhase = Callable[[_ScoreLists, int], _Entries]


@dataclass(frozen=True)
class _SearchPlan:
    """The partitioning of score lists across tasks."""

    k: int
    blocks: int
    shards: int
    slices: int
    width: int
    number_type: type
    exclude_self: bool

    def _dealt(
        self, df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        """Pad vectors, hash rows into ``partition_col`` and replicate across ``replica_col``."""
        counts = {"block": self.blocks, "shard": self.shards}
        padding = F.array_repeat(F.lit(0), self.width - F.size("vector"))
        return (
            df.withColumn(
                partition_col, F.pmod(F.hash("id"), F.lit(counts[partition_col]))
            )
            .withColumn("vector", F.concat("vector", padding))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(counts[replica_col] - 1))),
            )
            .groupBy("block", "shard")
        )

    def _matrix(self, vectors: pa.ListArray) -> np.ndarray:
        return (
            vectors.flatten()
            .to_numpy()
            .reshape(-1, self.width)
            .astype(self.number_type)
        )

    def _scored(
        self, block: pa.Table, shard: pa.Table, phase: SearchPhase
    ) -> Iterator[pa.RecordBatch]:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        vectors = self._matrix(shard["vector"].combine_chunks())
        for queries in block.to_batches(max(1, _SCORES_PER_BATCH // len(ids))):
            query_vectors = self._matrix(queries["vector"])
            lists = _ScoreLists(
                queries, query_vectors, ids, vectors, self.slices, self.exclude_self
            )
            rows, columns, scores = phase(lists, self.k)
            yield pa.record_batch(
                [queries["id"].take(rows), ids[columns], scores], schema=_SCORE_SCHEMA
            )

    def best(
        self, queries: DataFrame, candidates: DataFrame, phase: SearchPhase
    ) -> DataFrame:
        """Run ``phase`` on all shards and return each query's top ``k`` with their ``rank``."""

        def score_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
            batches = (
                self._scored(block, shard, phase) if len(block) and len(shard) else []
            )
            return pa.Table.from_batches(batches, _SCORE_SCHEMA)

        blocks = self._dealt(queries, "block", "shard")
        cogrouped = blocks.cogroup(self._dealt(candidates, "shard", "block"))
        scored = cogrouped.applyInArrow(
            score_cogroup, ", ".join(f"{name} long" for name in _SCORE_SCHEMA.names)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = scored.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= self.k)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    valid = df.where(F.isnotnull("id") & F.forall("vector", F.isnotnull))
    return valid.groupBy("id").agg(F.max("vector").alias("vector"))


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum Euclidean norm."""
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    count, width, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    return max(count, 1), width or 1, max_norm or 0.0


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    exclude_self: bool = True,
    slices: int = 2,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by smallest id, and ``exclude_self`` skips the candidate with the query's id. Rows
    with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, and empty input returns no rows.
    Raises ``ValueError`` if scores could overflow 64 bits.

    Each task processes about ``block_rows`` queries and as many candidates. More ``slices`` suit
    higher-dimensional vectors, but make the uniform threshold less selective.
    """
    checkpoints = CheckpointStore(queries.sparkSession)
    queries = checkpoints.store(_deduplicate_by_id(queries))
    # Among identical vectors only the k smallest ids can rank. Keep one extra for a self-match.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    numbered = _deduplicate_by_id(candidates).withColumn("copy", duplicate_rank)
    candidates = checkpoints.store(numbered.where(F.col("copy") <= k + 1).drop("copy"))

    counts, widths, norms = zip(
        _compute_vector_stats(queries), _compute_vector_stats(candidates)
    )
    score_bound = math.prod(norms)
    if score_bound >= 2**62:
        raise ValueError("The inner products of these vectors may not fit 64 bits")
    # Floating-point products are much faster, and exact while every sum is below 2 ** 53.
    dtype = np.float64 if score_bound < 2**53 else np.int64
    n_blocks, n_shards = (math.ceil(count / block_rows) for count in counts)
    width = slices * math.ceil(max(widths) / slices)
    plan = _SearchPlan(k, n_blocks, n_shards, slices, width, dtype, exclude_self)

    initial_top_k = plan.best(queries, candidates, _select_initial_candidates).groupBy(
        F.col("query_id").alias("id")
    )
    cutoffs = initial_top_k.agg(
        F.min("score").alias("cutoff"), F.max_by("vec_id", "rank").alias("last_id")
    )
    top_k = plan.best(
        checkpoints.store(queries.join(cutoffs, "id")),
        candidates,
        _select_candidates_by_cutoff,
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
