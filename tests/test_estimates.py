"""Test that sketch- and sample-based estimates stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from beatledger.operators import sketches
from beatledger.plans import estimates
from beatledger.plans.maintenance import load_incident_table
from beatledger.sources.tables import sample_incidents
from beatledger.versions import get_current_path
from tests.tables import to_csv_line, assert_rows, expected_rows, incident, write_tables


@pytest.fixture(params=["data", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def incidents(folder):
    return expected_rows(load_incident_table, folder)


def assert_heavy_hitter_estimates(actual, exact_counts):
    total = exact_counts.sum()
    heavy_hitters = {row[0] for row in actual}
    assert set(exact_counts[exact_counts >= 0.002 * total].index) <= heavy_hitters
    assert heavy_hitters <= set(exact_counts[exact_counts >= 0.001 * total].index)
    for value, estimate, reported_total in actual:
        assert (
            abs(estimate - exact_counts[value]) <= 0.0005 * total
            and reported_total == total
        )


def test_heavy_hitter_blocks_are_within_error_bounds(spark, folder, incidents):
    actual = estimates.approx_heavy_blocks(spark, folder).collect()
    assert_heavy_hitter_estimates(actual, incidents["block"].value_counts())


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, like_a_cluster
):
    n = F.col("id")
    value = (
        F.when(n % 3 == 0, -1)
        .when(n % 3 == 1, F.floor(F.sqrt(n % 30_000)))
        .otherwise(n + 999)
    )
    df = spark.range(600_000, numPartitions=7).select(
        value.cast("string").alias("value")
    )
    actual = sketches.find_frequent_values(df, "value", 0.002, 0.0005).collect()
    assert len(actual) > 50
    assert_heavy_hitter_estimates(
        actual, df.toArrow().to_pandas()["value"].value_counts()
    )


def test_distinct_block_counts_at_every_grouping_level(
    spark, folder, incidents, tmp_path
):
    valid_incidents = incidents.dropna(subset=["block", "year"])
    blocks_by_group = {}
    for ward, year, block in zip(
        valid_incidents["ward"],
        map(int, valid_incidents["year"]),
        valid_incidents["block"],
    ):
        levels = [("ward_year", ward, year), ("ward", ward, None), ("year", None, year)]
        for key in [*levels, ("all", None, None)]:
            blocks_by_group.setdefault(key, []).append(block)
    expected = [
        (*key, len(blocks), len(set(blocks))) for key, blocks in blocks_by_group.items()
    ]
    assert_rows(
        estimates.approx_distinct_blocks(spark, folder, str(tmp_path)), expected
    )
    sketches_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/block_summaries")
    )
    assert_rows(estimates.distinct_blocks_by_level(sketches_df), expected)


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    def estimate_cardinality(df):
        grouped_df = df.withColumn("group", F.col("id") % 3)
        sketches_df = sketches.build_theta_sketches(grouped_df, ["group"], "id")
        return sketches_df.agg(
            sketches.estimate_distinct_count(F.col("summary"))
        ).first()[0]

    ids_df = spark.range(300_000, numPartitions=1)
    assert estimate_cardinality(ids_df) == pytest.approx(300_000, rel=0.03)
    assert estimate_cardinality(
        ids_df.union(ids_df).repartition(5)
    ) == estimate_cardinality(ids_df)


def test_arrest_time_quantiles(spark, like_a_cluster, folder, incidents):
    arrests = incidents[incidents["arrest"].eq(True)].dropna(subset=["beat", "ts"])
    seconds = (arrests["ts"] - arrests["ts"].dt.normalize()).dt.seconds
    actual = estimates.approx_arrest_time_quantiles(spark, folder).collect()
    assert sorted(row.beat for row in actual) == sorted(set(arrests["beat"]))
    for beat, n, *quantiles in actual:
        beat_seconds = seconds[arrests["beat"] == beat]
        assert (
            n == len(beat_seconds)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(beat_seconds)
        )
        for p, quantile in zip([0.25, 0.5, 0.75], quantiles):
            assert (beat_seconds < quantile).mean() <= p + 0.01 and (
                beat_seconds <= quantile
            ).mean() >= p - 0.01


def test_sampled_monthly_shares(spark, folder, incidents):
    months = incidents["ts"].dropna().dt.month
    actual = estimates.sampled_monthly_shares(spark, folder).collect()
    assert sorted(row.month for row in actual) == list(range(1, 13))
    assert_rows(estimates.sampled_monthly_shares(spark, folder), actual)
    sample_size = sum(row.sample_n for row in actual)
    assert abs(sample_size - len(months) / 10) <= 1.5 * math.sqrt(len(months)) + 3
    for month, sample_n, share, std_error in actual:
        if not sample_size:
            assert share is None and std_error is None
            continue
        assert share == sample_n / sample_size
        assert std_error == pytest.approx(math.sqrt(share * (1 - share) / sample_size))
        assert abs(share - (months == month).mean()) <= 2.5 / math.sqrt(sample_size)


def test_sample_is_independent_of_input_partitioning(spark, settings, awkward_data):
    baseline = estimates.sampled_monthly_shares(spark, awkward_data).collect()
    settings(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    )
    assert_rows(estimates.sampled_monthly_shares(spark, awkward_data), baseline)


def test_duplicate_rows_are_sampled_independently_from_any_source(spark, tmp_path):
    raw_folder = write_tables(tmp_path / "raw", incidents=[incident(1)] * 3_000)
    load_incident_table(spark, raw_folder, str(tmp_path))
    (tmp_path / "export.csv").write_text("\n".join([to_csv_line(incident(1))] * 3_000))
    for name in ("raw", "incident_table", "export.csv"):
        assert (
            220
            < sample_incidents(spark, f"{tmp_path}/{name}", 0.1, seed=1).count()
            < 380
        )
