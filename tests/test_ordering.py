"""Test distributed ordering operators, using small chunks to exercise partition boundaries."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from beatledger.operators import ranking
from beatledger.operators.blocks import compute_block_history
from beatledger.operators.columns import create_small_dataframe
from beatledger.operators.joins import join_lookup, lookup_side
from beatledger.operators.weekly import with_lags_across_beats
from beatledger.sources.tables import read_incidents
from tests.tables import assert_rows, incident, write_tables

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def values():
    rng = random.Random(5)
    return [rng.choice([1, 1, rng.randrange(1, 500)]) for _ in range(400)]


def test_row_numbers_and_cumulative_shares_span_partitions(spark, values):
    df = create_small_dataframe(spark, list(enumerate(values)), "key INT, n BIGINT")
    ranked_df = ranking.with_shares(
        ranking.with_row_number(df, ranking.order_by_count_desc("key"))
    )
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1
    sorted_rows = sorted(enumerate(values), key=lambda item: -item[1])
    running_totals = itertools.accumulate(n for _, n in sorted_rows)
    assert ranked_df.collect() == [
        (position, key, n, n / sum(values), running_total / sum(values))
        for position, ((key, n), running_total) in enumerate(
            zip(sorted_rows, running_totals), 1
        )
    ]


def test_running_minimum_spans_chunks(spark):
    rng = random.Random(2)
    values = [rng.randrange(100) - step for step in range(200)]
    ranked_df = create_small_dataframe(
        spark, list(enumerate(values, 1)), "position BIGINT, value INT"
    )
    actual_df = ranking.with_running_minimum(
        ranked_df, "lowest", F.col("value"), chunk_rows=7
    )
    assert_rows(
        actual_df.drop("value"), enumerate(itertools.accumulate(values, min), 1)
    )


@pytest.mark.parametrize("chunk_rows", [2, 17])
def test_lags_span_chunks_but_not_offence_classes(spark, values, chunk_rows):
    rows = [(step % 2, step, n) for step, n in enumerate(values)]
    counts_df = create_small_dataframe(spark, rows, "violent INT, step INT, n BIGINT")
    actual_df = with_lags_across_beats(
        counts_df, ["step"], lags=3, chunk_rows=chunk_rows
    )
    n_by_step = dict(enumerate(values))
    expected = [
        (
            step // 2 + 1,
            *row,
            n_by_step.get(step - 2),
            n_by_step.get(step - 4),
            n_by_step.get(step - 6),
        )
        for step, row in enumerate(rows)
    ]
    assert_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("busy_rows", "slice_seconds"), [(1_000, 50), (120, 50), (0, 7)]
)
def test_block_history_is_independent_of_partitioning(
    spark, tmp_path, busy_rows, slice_seconds
):
    rng = random.Random(9)
    start = datetime(1969, 12, 31, 23, 58)
    events = [
        (
            n,
            rng.choice("aaabc"),
            start + timedelta(rng.choice([0, 0, 900]), rng.randrange(200)),
        )
        for n in range(300)
    ]
    rows = [incident(n, ts, block=block) for n, block, ts in events + events[:20]]
    incidents_df = read_incidents(spark, write_tables(tmp_path, incidents=rows))
    expected = []
    for n, block, ts in events:
        gaps = [
            int((ts - t).total_seconds()) for _, b, t in events if b == block and t < ts
        ]
        expected.append(
            (n, block, ts, min(gaps, default=None), sum(gap <= 20 for gap in gaps))
        )
    assert_rows(
        compute_block_history(incidents_df, 20, busy_rows, slice_seconds), expected
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHash"), (10, "SortMerge")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, capsys, max_bytes, join):
    lookup_df = lookup_side(spark.range(50).withColumn("text", F.lit("x")), max_bytes)
    joined_df = spark.range(100).join(lookup_df, "id")
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert joined_df.count() == 50


@pytest.mark.parametrize(("max_bytes", "is_salted"), [(10**6, False), (10, True)])
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, capsys, max_bytes, is_salted
):
    df = spark.range(300).withColumn(
        "key", F.nullif(F.least("id", F.lit(50)), F.lit(7))
    )
    lookup_df = spark.range(1, 60).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = join_lookup(df, lookup_df, "key", "id", max_bytes)
    joined_df.explain()
    assert ("salt" in capsys.readouterr().out) == is_salted
    assert_rows(
        joined_df, [(min(n, 50), n, -min(n, 50)) for n in range(1, 300) if n != 7]
    )
