"""Test that results are unchanged when Spark recomputes them after executor loss."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from beatledger.jobs import JOBS
from tests.tables import assert_rows


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "block_ranking",
        "lag_features_global",
        "beat_trend_groups",
        "period_bootstrap",
        "sampled_monthly_shares",
        "held_out_predictions",
    ],
)
def test_results_survive_executor_loss_after_each_checkpoint(
    spark, like_a_cluster, awkward_data, monkeypatch, name
):
    expected = JOBS[name](spark, awkward_data).collect()
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result_df = JOBS[name](spark, awkward_data)
    for _ in range(2):
        assert_rows(result_df.collect(), expected)
        simulate_executor_loss(spark)
