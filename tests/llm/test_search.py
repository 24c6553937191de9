"""Test top-k inner product search against a brute-force ranking."""

import math
import random

import pytest

from beatledger.llm.search import quantize, top_inner_products
from tests.llm.corpus import table, with_conflicting_columns
from tests.tables import assert_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, k):
    for query_id, query in vectors:
        neg_scores = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in vectors if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("magnitude, slices", [(2, 3), (10**8, 2)])
def test_multiple_blocks_with_ties_duplicates_and_zero_vectors(
    spark, magnitude, slices
):
    rng = random.Random(0)
    vectors = [
        [rng.randint(-magnitude, magnitude) for _ in range(7)] for _ in range(150)
    ]
    vectors += [vectors[0]] * 75 + [[0] * 7] * 3
    rng.shuffle(vectors)
    rows = list(enumerate(vectors))
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = top_inner_products(
        vectors_df, vectors_df, 4, slices=slices, block_rows=60
    )
    assert_rows(result_df, brute_force_top_k(rows, 4))


@pytest.mark.parametrize("slices", [1, 5])
def test_all_negative_scores_with_self_matches_allowed(spark, slices):
    queries_df = table(spark, [(1, [1, 1, 1])], VECTOR_SCHEMA)
    candidates_df = table(
        spark, [(n, [-n, -1, -2]) for n in range(1, 30)], VECTOR_SCHEMA
    )
    result_df = top_inner_products(
        queries_df, candidates_df, 2, exclude_self=False, slices=slices, block_rows=4
    )
    assert_rows(result_df, [(1, 1, 1, -4), (1, 2, 2, -5)])


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [5, 5, 5])]
    edge_cases = [(1, [1, 2]), (4, [0]), (None, [9, 9]), (5, None), (6, [9, None])]
    vectors_df = with_conflicting_columns(
        table(spark, valid_rows + edge_cases, VECTOR_SCHEMA)
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 5), brute_force_top_k(valid_rows, 5)
    )


def test_empty_table(spark):
    assert (
        top_inner_products(
            table(spark, [], VECTOR_SCHEMA), table(spark, [], VECTOR_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_potential_score_overflow(spark):
    vectors_df = table(spark, [(1, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(vectors_df, vectors_df)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = table(
        spark, [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    actual = [row[0] for row in embeddings_df.select(quantize("embedding")).collect()]
    assert actual == [[128, -1], [], None, None, None, None]
