"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm.jaccard import (
    drop_near_duplicates,
    assign_jaccard_components,
    find_jaccard_pairs,
)
from beatledger.llm.prefix_tree import PrefixTree
from beatledger.llm.scratch import CheckpointStore
from beatledger.llm.shingles import _hash_shingles
from tests.llm.corpus import (
    assert_conflicts_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import assert_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def is_similar(a, b, threshold):
    return bool(a) and len(a & b) >= Fraction(str(threshold)) * len(a | b)


def brute_force_similar_pairs(rows, width, threshold):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    return {
        (a, b)
        for a, b in combinations(sets, 2)
        if is_similar(sets[a], sets[b], threshold)
    }


@pytest.fixture(scope="module")
def drifting():
    """Return shuffled documents from clusters built by copying or mutating earlier members."""
    rng, texts = random.Random(0), []
    for cluster in range(5):
        members = [
            generate_text(cluster, 30 + 10 * cluster).split()
            + generate_text("footer", 12).split()
        ]
        for _ in range(35):
            words = list(rng.choice(members))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y"])
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


token_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=150)
@given(
    token_sets,
    token_sets,
    st.sampled_from([0.3, 0.5, 0.85, 1]),
    st.sampled_from([1, 40]),
)
def test_prefix_tree_matches_brute_force(index_specs, probe_specs, threshold, scale):
    def build_sets(side, specs):
        shared = [
            {t * scale + i for t in tokens for i in range(scale)} for tokens, _ in specs
        ]
        unshared = [{(side, i) for i in range(n * scale)} for _, n in specs]
        sets = [a | b for a, b in zip(shared, unshared)]
        return (
            sets,
            [np.array(sorted(tokens)) for tokens in shared],
            np.array([*map(len, sets)]),
        )

    (members, *tree_args), (probes, *probe_args) = build_sets(
        "stored", index_specs
    ), build_sets("probing", probe_specs)
    matches = PrefixTree(*tree_args).matches(*probe_args, Fraction(str(threshold)))
    assert sorted(
        (member, probe) for member, matched in matches for probe in matched
    ) == [
        (i, j)
        for i, a in enumerate(members)
        for j, b in enumerate(probes)
        if is_similar(a, b, threshold)
    ]


def test_components_span_multiple_prefix_trees(spark, drifting, like_a_cluster):
    components = {doc_id: {doc_id} for doc_id, _ in drifting}
    for a, b in brute_force_similar_pairs(drifting, 3, 0.8):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    result_df = assign_jaccard_components(
        make_documents(spark, drifting), 3, 0.8, tree_tokens=200
    ).drop("text")
    assert_rows(
        result_df,
        [(i, len(shingle_set(text, 3)), min(components[i])) for i, text in drifting],
    )


def test_edges_and_membership_cover_all_similar_pairs(spark, drifting):
    edges_df, members_df = find_jaccard_pairs(
        make_documents(spark, drifting), 3, 0.8, tree_tokens=400
    )
    edges = [frozenset(row) for row in edges_df.collect()]
    set_ids = {
        row.doc_id: row.set_id for row in members_df.collect() if row.set_id is not None
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(sorted(set_ids), 2)
        if set_ids[a] == set_ids[b] or frozenset([set_ids[a], set_ids[b]]) in edges
    }
    assert similar_pairs == brute_force_similar_pairs(drifting, 3, 0.8)
    assert len(edges) == len(set(edges))


def test_threshold_boundaries_and_edge_case_rows(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    long_text = make_text("long", 60_000)
    cases = [
        (1, make_text("at", 20), 20, 1),
        (2, make_text("at", 17), 17, 1),
        (3, make_text("below", 19), 19, 3),
        (4, make_text("below", 16), 16, 4),
        (5, "Two\x0bWords", 1, 5),
        (6, " two \r\n words\t", 1, 5),
        (7, "two\u00a0words", 1, 7),
        (8, "É", 1, 8),
        (9, "é", 1, 9),
        (10, None, 0, 10),
        (11, "", 0, 11),
        (12, " \n", 0, 12),
        (13, "la la la la la la", 1, 13),
        (13, "la la la la la la", 1, 13),
        (14, "la la la", 1, 14),
        (None, "two words", 1, 5),
        (None, "all alone", 1, None),
        (15, long_text, 60_000, -1),
        (-1, long_text + " more", 60_001, -1),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, [case[:2] for case in cases])
    )
    actual = assign_jaccard_components(documents_df, width=4, threshold=0.85).collect()
    assert_rows(
        [(r.doc_id, r.text, r.n_shingles, r.component_id) for r in actual], cases
    )
    assert_conflicts_preserved(actual)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    other = generate_text(2, 100)
    rows = [
        (7, text),
        (3, f"{text} end"),
        (None, text),
        (5, other),
        (5, other),
        (8, ""),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert_rows(deduplicated_df, [(3, f"{text} end"), (5, other), (8, ""), (9, "")])


@pytest.fixture
def stored(monkeypatch):
    """Capture the rows of each intermediate table checkpointed during the test."""
    tables, original_store = [], CheckpointStore.store

    def store_spy(checkpoint_store, df):
        checkpointed_df = original_store(checkpoint_store, df)
        tables.append(checkpointed_df.collect())
        return checkpointed_df

    monkeypatch.setattr(CheckpointStore, "store", store_spy)
    return tables


def test_templated_documents_avoid_all_pairs_comparison(spark, stored):
    rows = [
        (i, generate_text(1, 93) + "".join(f" own{i}x{j}" for j in range(10)))
        for i in range(100)
    ]
    result_df = assign_jaccard_components(
        make_documents(spark, rows), 4, 0.85, tree_tokens=200
    ).drop("text")
    assert_rows(result_df, [(i, 100, i) for i in range(100)])
    assert max(map(len, stored)) == len(rows)


def test_tokens_are_materialized_only_for_distinct_candidate_sets(spark, stored):
    duplicates = [
        (i, generate_text("copied", 203) + " end" * (i % 2)) for i in range(40)
    ]
    unique_rows = [(i, generate_text(i, 503)) for i in range(40, 60)]
    result_df = assign_jaccard_components(
        make_documents(spark, duplicates + unique_rows), 4, 0.85
    ).drop("text")
    assert_rows(
        result_df,
        [(i, 200 + i % 2, 0) for i, _ in duplicates]
        + [(i, 500, i) for i, _ in unique_rows],
    )
    assert [
        len(row.tokens) for table in stored for row in table if "tokens" in row
    ] == [200, 200]


@pytest.mark.parametrize("threshold", [1e-9, 0.5, 0.85, 1])
def test_finds_all_similar_pairs_across_set_sizes(spark, threshold):
    def make_text(n_shared, n_unique, prefix):
        return " ".join(
            [*map(str, range(n_shared)), *(f"{prefix}x{i}" for i in range(n_unique))]
        )

    shapes = [
        (n_shared, n_unique)
        for n_shared in range(1, 41, 3)
        for n_unique in (0, 0, 1, 3, 6, 17)
    ]
    rows = [(i, make_text(*shape, i)) for i, shape in enumerate(shapes)]
    edges_df, members_df = find_jaccard_pairs(
        make_documents(spark, rows), 1, threshold, tree_tokens=40
    )
    edges = {frozenset(row) for row in edges_df.collect()}
    set_ids = {
        row.doc_id: row.set_id for row in members_df.collect() if row.set_id is not None
    }
    edges |= {frozenset([set_id]) for set_id in set_ids.values()}
    pairs = combinations(sorted(set_ids), 2)
    similar_pairs = {
        (a, b) for a, b in pairs if frozenset([set_ids[a], set_ids[b]]) in edges
    }
    assert similar_pairs == brute_force_similar_pairs(rows, 1, threshold)


# Synthetic input: control characters and fragments that combine into words of varying length.
text_fragments = st.sampled_from(
    [*" \t\r\x00\x08\x0e!aAÉ", "abcdefg", "12345678", "87654321", " b "]
)


@settings(max_examples=300)
@given(
    st.lists(st.lists(text_fragments, max_size=12).map("".join), min_size=1),
    st.integers(1, 5),
)
def test_hashes_match_iff_shingles_match(texts, width):
    doc_indices, hashes = _hash_shingles(pa.array(texts), width)
    actual = [set(hashes[doc_indices == i]) for i in range(len(texts))]
    expected = [shingle_set(text, width) for text in texts]
    assert len(hashes) == sum(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_empty_table(spark):
    assert assign_jaccard_components(make_documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        assign_jaccard_components(make_documents(spark, []), threshold=0)
