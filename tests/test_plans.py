"""Test that physical query plans use scans, joins and shuffles that scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from beatledger.jobs import JOBS
from beatledger.operators import joins
from beatledger.plans.maintenance import load_incident_table
from tests.tables import HEADER, to_csv_line, incident, write_tables

ONE_SCAN_JOBS = """
    monthly_average arrests_by_month arrests_by_weekday arrests_by_hour seasonal_index
    weekday_hour_arrests arrest_rate_rollup top_blocks block_ranking top_blocks_per_ward
    rolling_top_blocks rising_blocks beat_year_trends block_year_series beat_change_points
    weekly_spikes beat_correlations beat_correlation_matrix adjacent_beat_correlations
    beat_trend_groups weekly_beat_partners lagged_beat_correlations street_block_correlations
    approx_similar_blocks period_comparison ward_month_rates paired_period_test ward_period_tests
    cutoff_scan period_bootstrap lag_features_by_beat lag_features_global dense_weekly_features
    encode_features weekly_forecast smoothed_weekly_levels beat_profile_clusters comma_split_audit
    field_quality_report hotspot_areas block_spellings approx_heavy_blocks
""".split()
FULL_LINE_SCAN_PATTERN = (
    r"FileScan text|Scan ExistingRDD\[file_name#\d+,split#\d+L,line_text"
)


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Return a function that runs a job and captures the final plans of its checkpoints and result."""
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_and_explain(df):
        checkpointed_df = original_checkpoint(df)
        df.explain()
        return checkpointed_df

    def capture_plans(job_name, source):
        monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_explain)
        JOBS[job_name](spark, source).checkpoint()
        physical_plans = capsys.readouterr().out.split("== Physical Plan ==")
        return "".join(
            plan.partition("== Initial Plan ==")[0] for plan in physical_plans
        )

    return capture_plans


@pytest.fixture(autouse=True)
def full_scan_details(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("name", ONE_SCAN_JOBS)
def test_single_column_pruned_scan_without_cross_joins(
    plans, like_a_cluster, small_data, name
):
    plan = plans(name, small_data)
    (scan,) = re.findall(r"FileScan .*/incident(?:s|_lines)\.parquet.*", plan)
    assert "description" not in scan
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    "name", ["monthly_average", "arrests_by_hour", "period_comparison"]
)
def test_timestamps_are_validated_only_once(plans, small_data, name):
    assert plans(name, small_data).count("[AaPp][Mm]") == 1


def test_year_filter_is_pushed_down_to_scan(spark, plans, small_data, tmp_path):
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(year_text", plans("rising_blocks", small_data)
    )
    load_incident_table(spark, small_data, str(tmp_path))
    stored_table_plan = plans("rising_blocks", f"{tmp_path}/incident_table")
    assert re.search(r"PartitionFilters: \[year#\d+ IN", stored_table_plan)


def test_top_k_applies_partial_limit_before_shuffle(plans, small_data):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plans("top_blocks_per_ward", small_data)
    )


def test_skewed_timestamp_is_split_across_partitions(spark, like_a_cluster, tmp_path):
    data_dir = write_tables(tmp_path, incidents=map(incident, range(12_000)))
    partition_counts_df = (
        JOBS["repeat_incidents"](spark, data_dir)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(sizes) == 12_000 and max(sizes) < 4_500


def test_duplicate_reports_prefilters_cases_with_semi_join(plans, small_data):
    plan = plans("duplicate_reports", small_data)
    key_schema, detail_schema = re.findall(
        r"/incidents\.parquet.*ReadSchema: struct<(.*)>", plan
    )
    assert key_schema == "case_number:string" and detail_schema.count(":") == 3
    assert re.search("BroadcastHashJoin .*LeftSemi", plan)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize("n_headers", [1, 2])
def test_header_removal_avoids_full_sort_or_shuffle(
    plans, monkeypatch, tmp_path, n_headers
):
    for file_index in range(12):
        header = HEADER + " " * (file_index % n_headers)
        (tmp_path / f"{file_index}.csv").write_text(
            f"{header}\n{to_csv_line(incident(file_index))}"
        )
    # This broadcast threshold fits the distinct headers, but not one header per file.
    monkeypatch.setattr(joins.lookup_side, "__defaults__", (1_000,))
    for name in ("scan_export_csv", "lines_without_headers"):
        plan = plans(name, str(tmp_path))
        nodes = re.sub(r"(?m)^[ :+\-*()\d]*", "", plan).splitlines()
        scan_indices = [
            i for i, node in enumerate(nodes) if re.match(FULL_LINE_SCAN_PATTERN, node)
        ]
        assert scan_indices
        for i in scan_indices:
            consumer = next(
                node
                for node in reversed(nodes[:i])
                if not re.match("Project|Filter", node)
            )
            assert re.match("BroadcastHashJoin|(Object)?HashAggregate", consumer)
