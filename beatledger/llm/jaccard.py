"""Exact Jaccard similarity join on document shingle sets, using prefix trees.

Identical sets are deduplicated before the join. Two sets can match only if their prefixes (their
rarest few tokens) overlap. Each set is indexed in one size-bounded tree with other sets whose
prefixes overlap its own. It probes only trees containing such a set, and only if both sets have
enough tokens left after the shared one. This positional filter prunes documents that share a
template but differ too much in content.

Connected components need far fewer comparisons than listing all pairs. The first pass joins each
tree with itself and its neighbour. The second compares only sets still in different components,
probing from the smaller component. Runtime is therefore linear in the size of a large
near-duplicate cluster.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.documents import (
    MISSING_ID,
    threshold_to_fraction,
    keyed,
    unnest_rows,
)
from beatledger.llm.groups import salted_join, compute_salt, with_group_aggregates
from beatledger.llm.prefix_tree import PrefixTree
from beatledger.llm.scratch import CheckpointStore
from beatledger.llm.shingles import build_ordered_sets, screen_shingle_sets
from beatledger.operators.components import connected_components
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

TREE_TOKENS = 1 << 18

_MAX_SETS_PER_TREE = 1_024
_KEYS_PER_BITMAP_WORD = 4
_MAX_BITMAP_WORDS = 1 << 20
_TREE_KEYS = ["leader", "shelf"]

Matches = Iterator[tuple[int, np.ndarray]]
Links = Callable[[np.ndarray, Matches], tuple[np.ndarray, np.ndarray]]


def _all_links(nodes: np.ndarray, matches: Matches) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``(probe, member)`` edge for each match where the probe has the lower node id."""
    pairs = [np.zeros((2, 0), int), *(np.broadcast_arrays(*match) for match in matches)]
    members, probes = nodes[np.hstack(pairs)]
    return probes[probes < members], members[probes < members]


def _spanning_links(
    nodes: np.ndarray, matches: Matches
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the matches to at most one edge per set, preserving connectivity."""
    roots = np.arange(len(nodes))
    for member, probes in matches:
        merge_mask = np.zeros(len(nodes), bool)
        merge_mask[roots[probes]] = True
        roots[merge_mask[roots]] = roots[member]
    non_root_mask = nodes[roots] != nodes
    return nodes[non_root_mask], nodes[roots][non_root_mask]


def _join_tree(rows: pa.Table, threshold: Fraction, edge_fn: Links) -> pa.Table:
    """Build a prefix tree from the ``stored`` rows and query it with the ``probing`` rows."""
    sets = rows["tokens"].to_numpy()
    sizes = rows["size"].to_numpy()
    nodes = rows["node"].to_numpy()
    build_idx, probe_idx = (
        np.flatnonzero(rows[role].to_numpy()) for role in ("stored", "probing")
    )
    matches = ()
    if len(build_idx):
        tree = PrefixTree(list(sets[build_idx]), sizes[build_idx])
        matches = tree.matches(list(sets[probe_idx]), sizes[probe_idx], threshold)
    a, b = edge_fn(
        nodes, ((build_idx[member], probe_idx[probes]) for member, probes in matches)
    )
    return pa.table({"a": a, "b": b})


def _lookup_texts(documents: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return one ``doc_id, text`` row per key.

    A size-bounded bitmap filters out most other documents before the shuffle.
    """
    n_words = min(n_keys // _KEYS_PER_BITMAP_WORD + 1, _MAX_BITMAP_WORDS)
    bitmap_cols = {
        "word": F.pmod(F.xxhash64("key"), F.lit(n_words)),
        "bit": F.expr("shiftleft(1L, pmod(hash(key), 64))"),
    }
    bitmap = (
        keys.withColumns(bitmap_cols).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    )
    hashed_docs = keyed(documents.select("doc_id", "text")).withColumns(bitmap_cols)
    candidates = hashed_docs.join(F.broadcast(bitmap), "word").where(
        "(bits & bit) != 0"
    )
    return unnest_rows(
        candidates.select("key", "row").dropDuplicates(["key"]).join(keys, "key")
    )


class _SimilarityJoin:
    """Self-join of a corpus's distinct shingle sets, numbered as nodes and sharded into trees."""

    def __init__(
        self, documents: DataFrame, width: int, threshold: float, tree_tokens: int
    ):
        self._scratch = CheckpointStore(documents.sparkSession)
        self._threshold = threshold_to_fraction(threshold)
        self._tree_tokens = tree_tokens
        self._sets = self._scratch.store(
            screen_shingle_sets(documents, width, self._threshold)
        )
        self._distinct = self._scratch.store(
            self._sets.where("digest is not null")
            .groupBy("digest", "size")
            .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        )
        ordered_sets = self._ordered(documents, width)
        weight = F.greatest(F.size("tokens"), F.lit(tree_tokens // _MAX_SETS_PER_TREE))
        nodes = ordered_sets.withColumns(
            {"node": F.monotonically_increasing_id(), "weight": weight}
        )
        self._nodes = self._scratch.store(nodes.withColumn("prefix", self._prefix()))
        self._homes = self._scratch.store(self._shelved())

    def _ordered(self, documents: DataFrame, width: int) -> DataFrame:
        """Build the ordered tokens of each distinct set from one representative document."""
        n_sets, n_shingles = self._distinct.agg(F.count("*"), F.sum("size")).first()
        texts = _lookup_texts(documents, self._distinct.select("key"), n_sets)
        return build_ordered_sets(texts, width, self._threshold, n_shingles or 0)

    def _prefix(self) -> Column:
        """Return the prefix tokens, at least one of which must be in a matching set's prefix.

        Shingles unique to the set come first in the ordering.
        """
        numer, denom = self._threshold.as_integer_ratio()
        min_overlap = F.expr(f"int((size * {numer} + {denom - 1}) div {denom})")
        return F.slice(
            "tokens", 1, F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0))
        )

    def _reach(self) -> Column:
        """Return the maximum size of a matching set whose first shared token is this posting's."""
        numer, denom = self._threshold.as_integer_ratio()
        max_overlap = f"((size * {numer} + {denom - 1}) div {denom} + spare)"
        max_total_size = (
            f"{max_overlap} * {numer + denom} div {numer}" if numer else "double('inf')"
        )
        return F.expr(f"{max_total_size} - size")

    def _postings(self, nodes: DataFrame) -> DataFrame:
        """Explode each prefix into ``token`` rows; ``spare`` counts the remaining prefix tokens."""
        tokens = nodes.select(
            "*", F.posexplode(F.reverse("prefix")).alias("spare", "token")
        )
        return tokens.drop("prefix").withColumn("salt", compute_salt("node"))

    def _divided(self, rows: DataFrame, group_col: str, bucket_col: str) -> DataFrame:
        """Hash-partition each group's nodes into ``n_<bucket_col>`` task-sized buckets."""
        with_load = with_group_aggregates(
            rows.withColumn("salt", compute_salt("node")),
            group_col,
            load=(F.sum, "weight"),
        )
        n_buckets = F.ceil(F.col("load") / self._tree_tokens)
        return with_load.withColumns(
            {
                f"n_{bucket_col}": n_buckets,
                bucket_col: F.pmod(F.xxhash64("node"), n_buckets),
            }
        )

    def _shelved(self) -> DataFrame:
        """Assign each node to a tree, keyed by ``leader`` and ``shelf``.

        ``leader`` is the lowest node id with an overlapping prefix, and ``shelf`` is a hash
        bucket within that leader's group.
        """
        postings = self._postings(self._nodes.select("node", "weight", "prefix"))
        with_min_node = with_group_aggregates(postings, "token", lowest=(F.min, "node"))
        with_leader = with_min_node.groupBy("node", "weight").agg(
            F.min("lowest").alias("leader")
        )
        assignments = self._divided(with_leader, "leader", "shelf")
        return assignments.select("node", "weight", "load", *_TREE_KEYS, "n_shelf")

    def _links(
        self, members: DataFrame, probes: DataFrame, edge_fn: Links
    ) -> DataFrame:
        """Join tree members with their probes. Both inputs have ``node, leader, shelf, batch``."""
        threshold = self._threshold
        task_keys = [*_TREE_KEYS, "batch"]

        def join_tree(rows: pa.Table) -> pa.Table:
            return _join_tree(rows, threshold, edge_fn)

        build_side = members.select("node", *task_keys, F.lit(True).alias("stored"))
        probe_side = probes.select("node", *task_keys, F.lit(False).alias("stored"))
        roles = (
            build_side.union(probe_side).repartition("node").groupBy("node", *task_keys)
        )
        roles = roles.agg(
            F.max("stored").alias("stored"), (~F.min("stored")).alias("probing")
        )
        sets = roles.join(self._nodes.select("node", "size", "tokens"), "node")
        return self._scratch.store(
            sets.groupBy(task_keys).applyInArrow(join_tree, "a long, b long")
        )

    def _neighbourly_links(self) -> DataFrame:
        """Find edges within each tree and to the next bucket, which connects most clusters."""
        members = self._homes.where("load > weight").withColumn("batch", F.lit(0))
        next_bucket_probes = members.withColumn(
            "shelf", (F.col("shelf") + 1) % F.col("n_shelf")
        )
        return self._links(members, members.union(next_bucket_probes), _spanning_links)

    def _visits(self, ranked_assignments: DataFrame) -> DataFrame:
        """Find each node's candidate trees: those with an overlapping prefix of higher ``rank``.

        Matching sets satisfy each other's size bound (``reach``) at their first shared token.
        """
        prefixes = ranked_assignments.join(
            self._nodes.select("node", "size", "prefix"), "node"
        )
        postings = with_group_aggregates(
            self._postings(prefixes).withColumn("reach", self._reach()),
            "token",
            lowest=(F.min, "rank"),
            highest=(F.max, "rank"),
            smallest=(F.min, "size"),
            farthest=(F.max, "reach"),
        )
        size_filter = "smallest <= reach and size <= farthest"
        shared_postings = self._scratch.store(
            postings.where("lowest < highest").where(size_filter)
        )
        tree_bounds = shared_postings.groupBy("token", *_TREE_KEYS).agg(
            F.max("rank").alias("host"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        probes = shared_postings.where("rank < highest").select(
            "token", "node", "weight", "rank", "size", "reach"
        )
        candidates = (
            probes.join(tree_bounds, "token").where("rank < host").where(size_filter)
        )
        probe_targets = self._scratch.store(
            candidates.select("node", "weight", *_TREE_KEYS).distinct()
        )
        self._scratch.discard(shared_postings)
        return probe_targets

    def _visiting_links(self, probe_targets: DataFrame, edge_fn: Links) -> DataFrame:
        """Probe the candidate trees, replicating each tree once per batch of probes."""
        probes = self._divided(
            probe_targets.withColumn("tree", F.struct(*_TREE_KEYS)), "tree", "batch"
        )
        members = self._homes.join(
            probes.select(*_TREE_KEYS, "batch").distinct(), _TREE_KEYS
        )
        return self._links(members, probes, edge_fn)

    def all_links(self) -> DataFrame:
        """Return every edge ``a, b`` between matching nodes exactly once."""
        probe_targets = self._visits(self._homes.withColumn("rank", F.col("node")))
        return self._visiting_links(probe_targets, _all_links)

    def roots(self) -> DataFrame:
        """Return ``node, root`` for every node except the lowest in each connected component."""
        roots = connected_components(self._neighbourly_links(), "a", "b")
        with_root = self._homes.join(roots, "node", "left").withColumns(
            {"root": F.coalesce("root", "node"), "salt": compute_salt("node")}
        )
        weighted = with_group_aggregates(with_root, "root", mass=(F.sum, "weight"))
        ranked = weighted.select(
            "node", "weight", *_TREE_KEYS, F.struct("mass", "root").alias("rank")
        )
        probe_targets = self._visits(ranked)
        if probe_targets.isEmpty():
            return roots
        edges = self._visiting_links(probe_targets, _spanning_links)
        return (
            roots
            if edges.isEmpty()
            else connected_components(edges.union(roots), "a", "b")
        )

    def membership(self, roots: DataFrame | None = None) -> DataFrame:
        """Return ``key, size, node, first`` for each document key.

        ``first`` is the lowest key in the same component or, if ``roots`` is omitted, the lowest
        key with the same shingle set.
        """
        node_ids = self._nodes.select(
            "key", "node", (F.size("prefix") > 0).alias("shares")
        )
        nodes = self._distinct.join(node_ids, "key").select(
            "digest", "node", F.expr("shares or copies > 1").alias("linkable")
        )
        if roots is not None:
            nodes = nodes.join(roots, "node", "left").withColumn(
                "node", F.coalesce("root", "node")
            )
        keys = self._sets.distinct()
        with_node = salted_join(
            keys.withColumn("salt", compute_salt("key")), nodes, "digest"
        )
        with_min_key = with_group_aggregates(with_node, "node", first=(F.min, "key"))
        with_min_key = with_min_key.withColumn(
            "node", F.when(F.col("linkable"), F.col("node"))
        )
        singletons = keys.where("digest is null").withColumn("first", F.col("key"))
        combined = with_min_key.unionByName(singletons, allowMissingColumns=True)
        membership = self._scratch.store(
            combined.select("key", "size", "node", "first")
        )
        self._scratch.discard(self._sets, self._distinct, self._nodes, self._homes)
        return membership


def _assign_components(
    documents: DataFrame, width: int, threshold: float, tree_tokens: int
) -> DataFrame:
    join = _SimilarityJoin(documents, width, threshold, tree_tokens)
    return keyed(documents).join(join.membership(join.roots()), "key")


def _component_id() -> Column:
    return F.coalesce(F.nullif(F.col("first.id"), F.lit(MISSING_ID)), "row.doc_id")


def assign_jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tree_tokens: int = TREE_TOKENS,
) -> DataFrame:
    """Add or replace ``n_shingles`` and ``component_id``, the connected component's smallest id.

    Each document is represented by its distinct ``width``-word shingles, or by its full word
    sequence if that is shorter. Two documents match if their Jaccard similarity is at least
    ``threshold``. Null texts and texts without words have an empty set and never match, and long
    texts are not truncated. Rows with a null id match normally but never supply the component id.
    Duplicate rows get the same result, other columns pass through, and empty input returns no
    rows.

    ``tree_tokens`` limits the work per task and does not affect the result.
    """
    with_components = _assign_components(documents, width, threshold, tree_tokens)
    return unnest_rows(
        with_components, n_shingles=F.col("size"), component_id=_component_id()
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tree_tokens: int = TREE_TOKENS,
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``assign_jaccard_components``.

    Retained rows are unchanged. Null ids sort last, ties are broken by text hash, and duplicate
    rows are kept only once.
    """
    with_components = _assign_components(documents, width, threshold, tree_tokens)
    return unnest_rows(with_components.where("key = first").dropDuplicates(["key"]))


def find_jaccard_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tree_tokens: int = TREE_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the documents with their set ids.

    Pairs are ``set_a, set_b``, matched as in ``assign_jaccard_components``. Documents get a
    ``set_id``, which is null if they share too few shingles to match anything. Set ids are not
    stable across calls. Unlike component assignment, the output grows quadratically with the
    size of a near-duplicate cluster.
    """
    join = _SimilarityJoin(documents, width, threshold, tree_tokens)
    pairs = join.all_links().toDF("set_a", "set_b")
    return pairs, unnest_rows(
        keyed(documents).join(join.membership(), "key"), set_id=F.col("node")
    )
