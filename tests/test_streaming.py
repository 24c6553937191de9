"""Test that streaming jobs match batch results for any batching and recover from failures."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from beatledger.crosscheck import get_equivalent_sql
from beatledger.plans.tallies import hour_totals
from beatledger.schema import BadInputError, MissingColumnError
from beatledger.sinks.keyed import KeyedTable
from beatledger.sources.stored import read_stream_quarantine
from beatledger.streaming import intake, monitors
from beatledger.streaming.runner import TriggerConfig, for_each_batch
from tests.tables import (
    HEADER,
    Stopped,
    to_csv_line,
    assert_rows,
    assert_same_table,
    append_table_file,
    incident,
    read_rows,
    make_revision,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

INPUTS = {
    intake.stream_load_export: "incident_lines",
    intake.stream_latest_revisions: "incident_revisions",
    intake.stream_late_reports: "incident_revisions",
    monitors.stream_weekly_counts: "incidents",
    monitors.stream_top_blocks: "incidents",
    monitors.stream_arrest_profiles: "incidents",
    monitors.stream_block_episodes: "incidents",
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a failure between write and commit."""
    (commits_dir,) = Path(output_dir).glob("*/progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("job", INPUTS)
def test_matches_batch_sql_after_restarts_and_replays(
    spark, awkward_data, tmp_path, job
):
    rows = read_rows(awkward_data, INPUTS[job])
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    for batches in ([rows[0::4], rows[1::4]], [rows[2::4], [], rows[3::4]]):
        for batch in batches:
            append_table_file(input_dir, INPUTS[job], batch)
        job(spark, input_dir, output_dir, pace=ONE_FILE_PER_BATCH)
        remove_last_commit(output_dir)
    assert_same_table(
        job(spark, input_dir, output_dir),
        run_sql(awkward_data, get_equivalent_sql(job)),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (intake.stream_load_export, "lines"),
        (intake.stream_latest_revisions, "latest"),
        (intake.stream_late_reports, "weeks"),
        (monitors.stream_weekly_counts, "counts"),
        (monitors.stream_weekly_counts, "seen_ids"),
        (monitors.stream_top_blocks, "ranking"),
        (monitors.stream_arrest_profiles, "profiles"),
        (monitors.stream_block_episodes, "episodes"),
    ],
)
def test_recovers_from_interrupted_write(
    spark, awkward_data, tmp_path, stop_at, job, table
):
    with stop_at(f"{table}/v00000002"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, awkward_data, str(tmp_path), pace=ONE_FILE_PER_BATCH)
    resumed_df = job(spark, awkward_data, str(tmp_path))
    assert_same_table(resumed_df, run_sql(awkward_data, get_equivalent_sql(job)))


@pytest.mark.parametrize("job", INPUTS)
def test_empty_input_directory_returns_no_rows(spark, tmp_path, job):
    (tmp_path / f"{INPUTS[job]}.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


def test_deduplicates_ids_across_bigint_range(spark, tmp_path):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**40, 2**63 - 1]
    for batch in (ids[::2], ids[1::3] * 2, ids, ids):
        append_table_file(tmp_path, "incidents", map(incident, batch))
    counts_df = monitors.stream_weekly_counts(
        spark, str(tmp_path), pace=ONE_FILE_PER_BATCH
    )
    assert [row.n for row in counts_df.collect()] == [len(ids)]


def test_late_incident_merges_two_episodes(spark, tmp_path):
    def append_and_run(*timestamps):
        append_table_file(tmp_path, "incidents", [incident(1, ts) for ts in timestamps])
        return monitors.stream_block_episodes(spark, str(tmp_path), str(tmp_path)).drop(
            "block"
        )

    assert append_and_run(
        "2018-03-10 09:00", "2018-03-12 09:00", "2018-03-13 09:00:01"
    ).isEmpty()
    end_time = datetime(2018, 3, 12, 9)
    assert_rows(
        append_and_run("2018-03-11 09:00"), [(datetime(2018, 3, 10, 9), end_time, 3)]
    )
    assert_rows(
        append_and_run("2018-03-10 08:00"), [(datetime(2018, 3, 10, 8), end_time, 4)]
    )


def test_top_blocks_ranks_by_cumulative_count_across_batches(spark, tmp_path):
    for blocks in ("AAAB", "B", "BB"):
        append_table_file(
            tmp_path, "incidents", [incident(1, block=block) for block in blocks]
        )
        top_blocks_df = monitors.stream_top_blocks(
            spark, str(tmp_path), str(tmp_path), k=1
        )
    assert top_blocks_df.collect() == [(2018, 1, "B", 4)]


def test_late_revisions_are_written_to_late_table(spark, tmp_path):
    on_time = make_revision(
        1, "add", incident(1, "2020-06-07 23:00"), "2020-06-14 23:59:59"
    )
    late = make_revision(2, "add", incident(2, "2020-06-01"), "2020-06-15")
    append_table_file(tmp_path, "incident_revisions", [on_time, late, late])
    weekly_df = intake.stream_late_reports(spark, str(tmp_path), str(tmp_path))
    assert_rows(weekly_df, [(date(2020, 6, 1), 1, 1, datetime(2020, 6, 15))])
    late_path = f"{tmp_path}/stream_late_reports/late"
    late_table = KeyedTable(spark, late_path, "revision_id BIGINT", ["revision_id"])
    assert late_table.read().collect() == [(2,)]


def test_export_files_are_loaded_and_bad_lines_quarantined(spark, tmp_path):
    # The last four lines are intentionally invalid.
    valid_line = to_csv_line(incident(7))
    bad_lines = ["7,cut", HEADER[:40], HEADER + valid_line, to_csv_line(incident("x7"))]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "export.csv").write_text(
        "\n".join([HEADER, valid_line, "", HEADER, *bad_lines])
    )
    loaded_df = intake.stream_load_export(spark, str(input_dir), output_dir)
    assert loaded_df.select("incident_id", "year").collect() == [(7, 2018)]
    assert hour_totals(spark, f"{output_dir}/streamed_incidents").collect() == [
        (10, 10, 1)
    ]
    quarantine_df = read_stream_quarantine(spark, f"{output_dir}/streamed_incidents")
    assert_rows(
        quarantine_df.select("line_number", "reason", "line_text"),
        zip(range(5, 9), ["malformed"] * 3 + ["bad_id"], bad_lines),
    )


def test_line_ids_are_unique_and_stable_on_replay(spark, settings, stop_at, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "4000"})
    header = f"Note,{HEADER}"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def load(output_name):
        return intake.stream_load_export(
            spark, str(input_dir), str(tmp_path / output_name), header=header
        )

    for names in ("ab", "c"):
        for name in names:
            lines = [f"x,{to_csv_line(incident(n, block=name))}" for n in range(100)]
            (input_dir / f"{name}.csv").write_text("\n".join([header, *lines]))
        with stop_at("stopped"), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            load("stopped")
        baseline_df = load("undisturbed")
        resumed_df = load("stopped")
    assert resumed_df.select("line_id").dropna().distinct().count() == 300
    assert_rows(resumed_df, baseline_df)


@pytest.mark.parametrize("pace", [TriggerConfig(), ONE_FILE_PER_BATCH])
def test_invalid_ids_are_quarantined_regardless_of_batch_size(spark, tmp_path, pace):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(2):
        lines = [
            HEADER,
            to_csv_line(incident(i)),
            to_csv_line(incident("?", beat=f"9{i}")),
        ]
        (input_dir / f"{i}.csv").write_text("\n".join(lines))
    counts_df = monitors.stream_weekly_counts(
        spark, str(input_dir), str(tmp_path), pace=pace
    )
    assert counts_df.select("beat", "n").collect() == [("0111", 2)]
    quarantine_df = spark.read.parquet(*map(str, tmp_path.glob("*/without_id/v*")))
    assert_rows(quarantine_df.select("beat"), [("90",), ("91",)])


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            monitors.stream_weekly_counts,
            {("counts", "part=2012"), ("seen_ids", "part=2")},
        ),
        (monitors.stream_block_episodes, {("episodes", "part=2012")}),
        (intake.stream_latest_revisions, {("latest", "part=2")}),
        (intake.stream_late_reports, {("weeks", "part=0"), ("seen_ids", "part=2")}),
    ],
)
def test_new_row_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, job, expected
):
    def append_and_run(*rows):
        revisions = [make_revision(row["incident_id"], "add", row) for row in rows]
        append_table_file(
            tmp_path, INPUTS[job], rows if INPUTS[job] == "incidents" else revisions
        )
        job(spark, str(tmp_path), str(tmp_path / "output"))

    append_and_run(*(incident(i << 22, f"{2010 + i}-06-01") for i in range(10)))
    reads = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        reads.append(
            {
                (Path(path).parts[-3], Path(path).name)
                for path in paths
                if "part=" in path
            }
        )
        return original_parquet(reader, *paths)

    def stop_before_result_read(*args):
        for_each_batch(*args)
        raise Stopped

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    monkeypatch.setattr(f"{job.__module__}.for_each_batch", stop_before_result_read)
    with pytest.raises(Stopped):
        append_and_run(incident((2 << 22) + 1, "2012-06-01"))
    assert set().union(*reads) == expected


def test_episode_extends_across_year_boundary(spark, tmp_path):
    timestamps = [
        "2017-12-31 20:00",
        "2018-01-01 10:00",
        "2018-01-02 10:00",
        "2018-01-01 12:00",
    ]
    for ts in timestamps:
        append_table_file(tmp_path, "incidents", [incident(1, ts)])
    episodes_df = monitors.stream_block_episodes(
        spark, str(tmp_path), pace=ONE_FILE_PER_BATCH
    )
    assert_rows(
        episodes_df.drop("block"),
        [(datetime(2017, 12, 31, 20), datetime(2018, 1, 2, 10), 4)],
    )


def test_top_blocks_counts_all_csv_records_including_missing_ids(spark, tmp_path):
    lines = [HEADER, to_csv_line(incident(7)), to_csv_line(incident("")), "no record"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    top_blocks_df = monitors.stream_top_blocks(spark, str(tmp_path))
    assert top_blocks_df.collect() == [(2018, 1, "001XX N OAK ST", 2)]


def test_rejects_input_with_wrong_schema(spark, small_data, tmp_path):
    with pytest.raises(MissingColumnError, match="date_text"):
        monitors.stream_top_blocks(spark, f"{small_data}/beats.parquet")
    (tmp_path / "export.csv").write_text(f"{HEADER},Latitude\n")
    with pytest.raises(BadInputError, match="standard header"):
        monitors.stream_top_blocks(spark, str(tmp_path))


def test_preserves_session_config(spark, small_data):
    original_conf = spark.conf.getAll
    monitors.stream_top_blocks(spark, small_data)
    assert spark.conf.getAll == original_conf
