"""Test versioned publishing, report sinks and keyed tables."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from beatledger.operators.columns import create_small_dataframe
from beatledger.plans import (
    correlations,
    forecasts,
    hotspots,
    periods,
    profiles,
    trends,
)
from beatledger.sinks import reports
from beatledger.sinks.keyed import TOMBSTONE_COLUMN, KeyedTable
from beatledger.versions import get_current_path, get_current_version, publish
from tests.tables import assert_rows, incident, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")


def read_published_parts(spark, output_dir):
    """Return the contents of each part file in the current version, ordered by file name."""
    part_files = sorted(Path(get_current_path(spark, str(output_dir))).glob("part-*"))
    return [part_file.read_text(encoding="utf-8") for part_file in part_files]


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    def write_then_interrupt(path):
        spark.range(5).write.parquet(path)
        raise KeyboardInterrupt

    output_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    assert get_current_version(spark, output_dir) is None
    first_version_path = publish(spark, output_dir, spark.range(1).write.parquet)
    with pytest.raises(KeyboardInterrupt):
        publish(spark, output_dir, write_then_interrupt)
    assert get_current_path(spark, output_dir) == first_version_path
    assert publish(spark, output_dir, spark.range(2).write.parquet) == get_current_path(
        spark, output_dir
    )
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "job",
    [
        profiles.monthly_average,
        profiles.arrests_by_month,
        profiles.arrests_by_weekday,
        profiles.arrests_by_hour,
        hotspots.top_blocks,
        hotspots.block_ranking,
        correlations.beat_correlations,
    ],
)
def test_csv_reports_contain_sorted_results(
    spark, like_a_cluster, awkward_data, tmp_path, job
):
    result_df = job(spark, awkward_data, str(tmp_path))
    rows = []
    for text in read_published_parts(spark, tmp_path / job.__name__):
        header, *body = csv.reader(text.splitlines())
        assert header == result_df.columns
        rows += body
    expected = sorted(result_df.collect())
    assert len(rows) == len(expected)
    for csv_row, expected_row in zip(rows, expected):
        for text, value in zip(csv_row, expected_row, strict=True):
            assert text == "" if value is None else type(value)(text) == value


def test_rerun_replaces_ranking(spark, small_data, tmp_path):
    hotspots.top_blocks(spark, small_data, str(tmp_path))
    latest_df = hotspots.top_blocks(spark, small_data, str(tmp_path), k=3)
    assert_rows(
        reports.read_csv_report(spark, f"{tmp_path}/top_blocks", latest_df.schema),
        latest_df,
    )


def test_text_reports_contain_labelled_metrics(spark, small_data, empty_data, tmp_path):
    periods.period_comparison(spark, empty_data, str(tmp_path))
    assert read_published_parts(spark, tmp_path / "period_comparison") == [
        "Mean difference (before minus after): undefined\n"
        "t statistic: undefined\n"
        "Two-sided p-value: undefined\n"
    ]
    for job in (forecasts.weekly_forecast, forecasts.naive_forecast_accuracy):
        expected = []
        for row in job(spark, small_data, str(tmp_path)).collect():
            label_prefix = "Violent incidents" if row.violent else "Other incidents"
            label_prefix += f", {row.predictor}" if "predictor" in row else ""
            expected += [
                (f"{label_prefix}, R squared", row.r2),
                (f"{label_prefix}, RMSE", row.rmse),
            ]
        assert_rows(reports.read_figures(spark, f"{tmp_path}/{job.__name__}"), expected)


def test_block_series_are_also_published_as_arrays(spark, tmp_path):
    rows = [
        incident(1, "2019-01-01", block="A"),
        *[incident(2, "2015-01-01", block="B")] * 2,
    ]
    data_dir = write_tables(tmp_path, incidents=rows)
    trends.block_year_series(spark, data_dir, data_dir)
    series_df = spark.read.parquet(
        get_current_path(spark, f"{data_dir}/block_year_series")
    )
    assert_rows(series_df, [("A", [0, 1], [2015, 2019]), ("B", [2, 0], [2015, 2019])])


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), "key STRING, n INT", ["key"], max_pending=3
        )

    @pytest.fixture
    def changes(self, spark):
        def build_changes(values):
            rows = [(key, n, n is None) for key, n in values.items()]
            return create_small_dataframe(
                spark, rows, f"key STRING, n INT, {TOMBSTONE_COLUMN} BOOLEAN"
            )

        return build_changes

    def test_upserts_and_deletes_match_dict_across_compaction(self, table, changes):
        assert not table.exists() and table.read().collect() == []
        expected = {}
        for batch in [
            {"a": 1, None: 2, "x": None},
            {"b": 3},
            {None: 4, "a": None},
            {"a": 5},
        ] * 2:
            table.upsert(changes(batch))
            expected = {
                key: n for key, n in (expected | batch).items() if n is not None
            }
            assert_rows(table.read(), expected.items())
        assert [Path(path).name[:9] for path in table.superseded_paths()] == [
            f"v{version:08d}" for version in (4, 3, 2, 1)
        ]
        active_files = table.read().inputFiles()
        assert not any(
            path in name for path in table.superseded_paths() for name in active_files
        )

    def test_reader_is_isolated_from_later_writes(self, table, changes):
        table.replace(changes({"a": 1}))
        snapshot_df = table.read()
        table.replace(changes({"a": 2}))
        assert snapshot_df.collect() == [("a", 1)]

    def test_replayed_batch_is_ignored(self, table, changes):
        for batch_id in range(5):
            table.upsert(changes({"a": batch_id}), batch_id)
            table.upsert(changes({"a": -1}), batch_id)
            table.replace(changes({"a": -2}), batch_id)
            assert table.read().collect() == [("a", batch_id)]

    def test_only_modified_partition_is_compacted(self, spark, tmp_path, changes):
        table = KeyedTable(
            spark, str(tmp_path), "key STRING, n INT", ["key"], F.length("key"), 1
        )
        table.replace(changes({"a": 0, "b": 0, "cc": 0, "ddd": 0}))
        table.upsert(changes({"a": 1, "ddd": 1}))
        unmodified_files = table.read([2, 3]).inputFiles()
        table.upsert(changes({"a": 2}))
        assert table.read([2, 3]).inputFiles() == unmodified_files
        assert len(table.read([1]).inputFiles()) == 1
        table.upsert(changes({"ddd": None}))
        assert_rows(table.read(), [("a", 2), ("b", 0), ("cc", 0)])
