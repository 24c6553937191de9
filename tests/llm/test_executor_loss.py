"""Tests that operators return the same results when Spark recomputes stages."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatledger.llm.documents import map_text_blocks
from beatledger.llm.jaccard import drop_near_duplicates
from beatledger.llm.repeats import remove_repeats
from beatledger.llm.scratch import CheckpointStore
from tests.llm.corpus import make_documents, generate_text
from tests.tables import assert_rows
from tests.test_executor_loss import simulate_executor_loss

FIRST = generate_text(1, 100)
SECOND = generate_text(2, 100)


@pytest.mark.parametrize(
    "operator, expected",
    [
        (drop_near_duplicates, [(1, FIRST), (3, SECOND)]),
        (remove_repeats, [(2, " x"), (3, SECOND)]),
    ],
)
def test_recovers_from_executor_loss_after_every_checkpoint(
    spark, monkeypatch, operator, expected
):
    original_store = CheckpointStore.store

    def store_with_executor_loss(checkpoints, df):
        stored_df = original_store(checkpoints, df)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(CheckpointStore, "store", store_with_executor_loss)
    result = operator(
        make_documents(spark, [(1, FIRST), (2, f"{FIRST} x"), (3, SECOND)])
    )
    for _ in range(2):
        assert_rows(result.collect(), expected)
        simulate_executor_loss(spark)


def test_block_assignment_is_independent_of_row_order(spark):
    def get_block_assignments(block):
        return pa.record_batch(
            {"id": block.ids, "block": [block.number] * len(block.ids)}
        )

    docs = make_documents(
        spark, [(i, generate_text(i, i % 40)) for i in range(200)]
    ).repartition(3, "doc_id")
    first_df, second_df = (
        map_text_blocks(
            docs.sortWithinPartitions(order),
            get_block_assignments,
            "id long, block long",
            2_000,
        )
        for order in (F.asc("doc_id"), F.desc("text"))
    )
    assert first_df.select("block").distinct().count() > 10
    assert_rows(first_df, second_df)


def test_checkpoint_store_discards_only_its_own_tables_and_restores_settings(spark):
    original_conf = spark.conf.getAll
    checkpoints = CheckpointStore(spark)
    retained_df = checkpoints.store(spark.range(3))
    discarded_df = checkpoints.store(spark.range(4))
    checkpoints.discard(discarded_df)
    with pytest.raises(KeyError):
        CheckpointStore(spark).discard(retained_df)
    assert retained_df.count() == 3
    assert spark.conf.getAll == original_conf
