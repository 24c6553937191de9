"""Test the jobs against their reference SQL and through the CLI."""

import pytest

from beatledger.cli import main
from beatledger.llm import jobs
from beatledger.versions import get_current_path
from tests.llm.corpus import run_reference_sql
from tests.tables import assert_same_table, read_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize(
    "job",
    [
        jobs.nearest_embeddings,
        jobs.near_duplicate_classes,
        jobs.archived_pages,
        jobs.benchmark_leaks,
    ],
)
def test_job_matches_reference_sql(spark, data, job):
    assert_same_table(job(spark, data), run_reference_sql(job, data))


def test_cli_writes_job_result(spark, small_data, tmp_path):
    main(["formatted_conversations", small_data, "--output", str(tmp_path)], jobs.JOBS)
    result_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/results/formatted_conversations")
    )
    n_turns = sum(row.n_turns for row in result_df.collect())
    assert n_turns == len(read_rows(small_data, "conversations"))
