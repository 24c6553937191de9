"""Test temperature mixing: the exponent against its definition, and token budget usage."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatledger.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.corpus import (
    assert_conflicts_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.tables import assert_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
TOKENS_BY_SOURCE = {"large": 900_000, "medium": 90_000, "small": 10_000}


def weights(spark, **target_kwargs):
    sources_df = table(spark, TOKENS_BY_SOURCE.items(), "source string, tokens long")
    rows = compute_source_weights(sources_df, MixTarget(**target_kwargs)).collect()
    raw_weights = [row.tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [w / sum(raw_weights) for w in raw_weights]
    )
    return rows


def test_exponent_reaches_target_entropy(spark):
    rows = weights(spark, entropy=0.8, max_repeats=100)
    entropy = -sum(row.weight * math.log(row.weight) for row in rows)
    assert entropy == pytest.approx(0.8 * math.log(3))


def test_exponent_respects_max_repeats(spark):
    rows = weights(spark, entropy=1.0, max_repeats=5, budget=2_000_000)
    assert rows[-1].quota == 5 * TOKENS_BY_SOURCE["small"]
    assert sum(row.quota for row in rows) == pytest.approx(2_000_000, abs=2)


def test_corpus_above_target_entropy_is_not_reweighted(spark):
    assert {
        row.source: row.quota for row in weights(spark, entropy=0.1)
    } == TOKENS_BY_SOURCE


def test_rejects_infeasible_budget(spark):
    with pytest.raises(ValueError, match="passes"):
        weights(spark, max_repeats=2, budget=2_000_001)


def test_blocks_fill_quotas_and_are_reshuffled_each_epoch(spark):
    rows = [
        (i, generate_text(i, 5 + i % 6), "rare" if i % 10 == 1 else "hot")
        for i in range(2_000)
    ]
    documents_df = table(spark, rows, DOCUMENT_SCHEMA)
    target = MixTarget(entropy=0.9, budget=12_000)
    mixture_df = mix_sources(documents_df, target, block_tokens=500)
    actual = sorted(mixture_df.collect(), key=lambda row: row.position)

    for source in ("hot", "rare"):
        source_rows = [row for row in actual if row.source == source]
        quota = round(12_000 * source_rows[0].source_weight)
        tokens_used = 0
        for row in source_rows:
            assert row.position == pytest.approx(tokens_used / quota)
            tokens_used += row.n_tokens
        assert quota - 10 < tokens_used <= quota
    rare_rows = [row for row in actual if row.source == "rare"]
    # This entropy gives the rare source 31.6% of the budget, or 2.4 times its 1,600 tokens.
    assert set(Counter(row.doc_id for row in rare_rows).values()) == {2, 3}
    first, second = (
        [row.block for row in rare_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second)
    assert_rows(
        mix_sources(documents_df.repartition(3), target, block_tokens=500), actual
    )
    assert "Python" not in mixture_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows(spark):
    valid_rows = [
        (None, "a b", None),
        (1, "c", "x"),
        (1, "c", "x"),
        (2, "d " * 300_000, "x"),
    ]
    documents_df = with_conflicting_columns(
        table(
            spark, [*valid_rows, (3, None, "x"), (4, " ", "wordless")], DOCUMENT_SCHEMA
        )
    )
    actual = mix_sources(documents_df, MixTarget(entropy=0)).collect()
    assert_rows([(row.doc_id, row.text, row.source) for row in actual], valid_rows)
    assert_conflicts_preserved(actual, but=["block"])


def test_empty_table_with_precomputed_token_counts(spark):
    assert (
        mix_sources(
            table(spark, [], f"{DOCUMENT_SCHEMA}, n long"), tokens=F.col("n")
        ).collect()
        == []
    )
