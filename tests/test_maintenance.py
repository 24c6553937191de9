"""Test table maintenance jobs and the resumable report pipeline."""

from datetime import date
from pathlib import Path

import pytest

from beatledger.crosscheck import get_equivalent_sql
from beatledger.jobs import JOBS
from beatledger.operators.weekly import WEEK_KEYS, WEEKLY_SCHEMA
from beatledger.plans.maintenance import (
    compare_snapshots,
    load_incident_table,
    merge_revisions,
    refresh_weekly_counts,
    repair_incidents,
)
from beatledger.plans.publishing import run_all_reports
from beatledger.schema import BadInputError, MissingColumnError
from beatledger.sinks.keyed import KeyedTable
from beatledger.versions import get_current_path, get_current_version
from tests.tables import (
    Stopped,
    assert_rows,
    assert_same_table,
    append_table_file,
    incident,
    read_rows,
    make_revision,
    run_sql,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def stored_table(spark, awkward_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stored"))
    load_incident_table(spark, awkward_data, output_dir)
    return f"{output_dir}/incident_table"


@pytest.mark.parametrize(
    "name",
    [
        "arrests_by_month",
        "arrests_by_hour",
        "rising_blocks",
        "repeat_incidents",
        "sql_over_view",
    ],
)
def test_jobs_on_stored_table_match_reference_sql(
    spark, awkward_data, stored_table, name
):
    job = JOBS[name]
    assert_same_table(
        job(spark, stored_table), run_sql(awkward_data, get_equivalent_sql(job))
    )


def test_reload_replaces_table_atomically(spark, tmp_path, stop_at):
    old_dir = write_tables(tmp_path / "old", incidents=[incident(1, "2010-01-01")])
    new_dir = write_tables(
        tmp_path / "new", incidents=[incident(2), incident(3, year_text="n/a")]
    )
    output_dir = str(tmp_path / "output")
    load_incident_table(spark, old_dir, output_dir)
    with stop_at("incident_table"), pytest.raises(Stopped):
        load_incident_table(spark, new_dir, output_dir)
    assert JOBS["event_times"](spark, f"{output_dir}/incident_table").count() == 1
    loaded_df = load_incident_table(spark, new_dir, output_dir)
    assert_rows(loaded_df.select("incident_id", "year"), [(2, 2018), (3, None)])
    assert (
        len(
            list(
                Path(get_current_path(spark, f"{output_dir}/incident_table")).glob(
                    "year=*"
                )
            )
        )
        == 2
    )


def test_strict_load_fails_on_invalid_timestamp(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", incidents=[incident(1)])
    assert load_incident_table(spark, data_dir, strict=True).count() == 1
    append_table_file(
        data_dir, "incidents", [incident(2, date_text="02/30/2019 01:00:00 AM")]
    )
    with pytest.raises(BadInputError, match="Incident 2 .*02/30/2019"):
        load_incident_table(spark, data_dir, str(tmp_path / "output"), strict=True)
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize("job", [load_incident_table, run_all_reports])
def test_missing_column_fails_before_writing_output(spark, small_data, tmp_path, job):
    table_path = str(tmp_path / "partial")
    spark.read.parquet(f"{small_data}/incidents.parquet").drop(
        "beat", "ward"
    ).write.parquet(table_path)
    with pytest.raises(MissingColumnError, match="beat, ward"):
        job(spark, table_path, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_merge_handles_out_of_order_batches_and_restarts(
    spark, awkward_data, tmp_path, stop_at
):
    revisions = read_rows(awkward_data, "incident_revisions")
    revisions.sort(key=lambda row: row["revision_id"], reverse=True)
    incidents = read_rows(awkward_data, "incidents")
    output_dir = str(tmp_path / "output")
    batches = [revisions[150:300], revisions[:150], revisions[300:], revisions]
    for batch_index, batch in enumerate(batches):
        data_dir = write_tables(
            tmp_path / str(batch_index), incidents=incidents, incident_revisions=batch
        )
        with stop_at("merged_incidents"), pytest.raises(Stopped):
            merge_revisions(spark, data_dir, output_dir)
        merged_df = merge_revisions(spark, data_dir, output_dir)
        if batch_index >= 2:
            assert_same_table(
                merged_df, run_sql(awkward_data, get_equivalent_sql(merge_revisions))
            )


def test_analysis_jobs_read_merged_table(spark, tmp_path):
    revisions = [
        make_revision(1, "withdraw", incident(1)),
        make_revision(2, "amend", incident(2, block="NEW")),
    ]
    data_dir = write_tables(
        tmp_path, incidents=[incident(1), incident(2)], incident_revisions=revisions
    )
    merged_path = f"{data_dir}/merged_incidents"
    with pytest.raises(FileNotFoundError):
        JOBS["block_counts"](spark, merged_path)
    merge_revisions(spark, data_dir, data_dir)
    assert JOBS["block_counts"](spark, merged_path).collect() == [("NEW", 1)]
    shares_df = JOBS["sampled_monthly_shares"](spark, merged_path, fraction=1)
    assert shares_df.where("sample_n > 0").collect() == [(6, 1, 1.0, 0.0)]


def test_maintained_table_is_not_read_as_exports(spark, stored_table):
    for source in (stored_table, str(Path(stored_table).parent)):
        with pytest.raises(FileNotFoundError, match="other tables"):
            JOBS["top_blocks"](spark, source)


def test_refresh_moves_counts_between_weeks_and_is_idempotent(spark, tmp_path):
    first_week = date(2018, 6, 4)
    second_week = date(2018, 6, 11)
    data_dir = write_tables(
        tmp_path,
        incidents=[
            incident(1, first_week),
            incident(1, first_week),
            incident(2, second_week),
        ],
        incident_revisions=[make_revision(1, "amend", incident(1, second_week))],
    )
    weekly_table = KeyedTable(
        spark, f"{data_dir}/weekly_counts/current", WEEKLY_SCHEMA, WEEK_KEYS
    )
    for _ in range(2):
        changes_df = refresh_weekly_counts(spark, data_dir, data_dir)
        assert_rows(
            changes_df, [(0, "0111", first_week, 1, 0), (0, "0111", second_week, 1, 2)]
        )
        assert_rows(weekly_table.read(), [(0, "0111", second_week, 2)])

    append_table_file(
        data_dir,
        "incident_revisions",
        [make_revision(2, "amend", incident(1, first_week))],
    )
    assert refresh_weekly_counts(spark, data_dir, data_dir).isEmpty()
    assert_rows(
        weekly_table.read(), [(0, "0111", first_week, 1), (0, "0111", second_week, 1)]
    )


def test_baseline_is_rebuilt_when_snapshot_or_codes_change(spark, tmp_path):
    monday = date(2018, 6, 4)
    revisions = [make_revision(1, "withdraw", incident(1))]
    old_dir = write_tables(
        tmp_path / "old",
        incidents=[incident(9, beat="9")],
        incident_revisions=revisions,
    )
    new_dir = write_tables(
        tmp_path / "new", incidents=map(incident, [1, 2]), incident_revisions=revisions
    )
    output_dir = str(tmp_path / "output")
    weekly_table = KeyedTable(
        spark, f"{output_dir}/weekly_counts/current", WEEKLY_SCHEMA, WEEK_KEYS
    )
    refresh_weekly_counts(spark, old_dir, output_dir)
    for violent, options in enumerate([{}, {"codes": ["9001"]}]):
        changes_df = refresh_weekly_counts(spark, new_dir, output_dir, **options)
        assert_rows(changes_df, [(violent, "0111", monday, 2, 1)])
        assert_rows(weekly_table.read(), [(violent, "0111", monday, 1)])

    merge_revisions(spark, old_dir, output_dir)
    assert merge_revisions(spark, new_dir, output_dir).select(
        "incident_id"
    ).collect() == [(2,)]


def test_snapshots_are_compared_field_by_field(spark, tmp_path):
    before = [
        incident(1),
        incident(1),
        incident(2),
        incident(3, district="x"),
        incident(4),
    ]
    after = [
        incident(1),
        incident(3, community_area="x"),
        incident(4, description=""),
        incident(5),
    ]
    old_dir = write_tables(tmp_path / "old", incidents=before)
    new_dir = write_tables(tmp_path / "new", incidents=after * 2)
    changes_df = compare_snapshots(spark, new_dir, str(tmp_path), previous=old_dir)
    assert_rows(
        changes_df.select("incident_id", "change", "changed_fields", "beat"),
        [
            (2, "withdraw", None, None),
            (3, "amend", "district,community_area", "0111"),
            (4, "amend", "description", "0111"),
            (5, "add", None, "0111"),
        ],
    )
    written_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/snapshot_changes")
    )
    upserts_df = written_df.where("change != 'withdraw'").drop(
        "change", "changed_fields"
    )
    expected_df = (
        spark.read.parquet(f"{new_dir}/incidents.parquet")
        .where("incident_id > 1")
        .distinct()
    )
    assert_rows(upserts_df, expected_df)
    assert compare_snapshots(spark, new_dir, previous=new_dir).isEmpty()
    assert {row.change for row in compare_snapshots(spark, new_dir).collect()} == {
        "add"
    }


def test_repairs_are_stored_and_logged(spark, tmp_path):
    rows = [
        incident(1, "2018-01-03", block="A ST", ward="07"),
        incident(2, "2018-01-01", block="A ST", ward="50"),
        *[incident(3, "2018-01-02", block=" a  st", iucr="31a ", beat="111", ward="51")]
        * 2,
        incident(4, "2001-01-01", block="A ST", ward=None),
        incident(5, block="A ST", date_text="never", iucr="x", ward="0"),
        incident(6, block="  ", ward=None),
    ]
    data_dir = write_tables(
        tmp_path,
        incidents=rows,
        offence_codes=[{"iucr": "031A"}],
        beats=[{"beat": "0111"}],
    )
    assert_rows(
        repair_incidents(spark, data_dir, data_dir),
        [
            (1, "A ST", "9001", "0111", "7", None),
            (2, "A ST", "9001", "0111", "50", None),
            (3, "A ST", "031A", "0111", "7", 1),
            (4, "A ST", "9001", "0111", "50", 2),
            (5, "A ST", "x", "0111", None, None),
            (6, None, "9001", "0111", None, None),
        ],
    )
    assert_rows(
        spark.read.parquet(get_current_path(spark, f"{data_dir}/repair_log")),
        [
            (1, "ward", "07", "7"),
            (3, "block", " a  st", "A ST"),
            (3, "iucr", "31a ", "031A"),
            (3, "beat", "111", "0111"),
            (3, "ward", "51", "7"),
            (4, "ward", None, "50"),
            (5, "ward", "0", None),
            (6, "block", "  ", None),
        ],
    )
    counts_df = JOBS["block_counts"](spark, f"{data_dir}/repaired_incidents")
    assert_rows(counts_df, [("A ST", 4), (None, 1)])


def test_restart_reruns_only_incomplete_steps(spark, small_data, tmp_path, stop_at):
    def get_versions():
        step_dirs = (tmp_path / "reports").iterdir()
        return {
            step_dir.name: get_current_version(spark, str(step_dir))
            for step_dir in step_dirs
        }

    with stop_at("top_blocks"), pytest.raises(Stopped):
        run_all_reports(spark, small_data, str(tmp_path))
    versions_before = get_versions()
    metrics_df = run_all_reports(spark, small_data, str(tmp_path))
    assert_same_table(
        metrics_df, run_sql(small_data, get_equivalent_sql(run_all_reports))
    )
    rerun_steps = [
        name
        for name, version in get_versions().items()
        if version != versions_before[name]
    ]
    assert rerun_steps == ["top_blocks"]


def test_reports_rerun_when_parameters_or_input_change(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, incidents=[incident(1, block="A"), incident(2, block="B")]
    )

    def run_top_blocks(k):
        options = {"reports": ["top_blocks"], "parameters": {"top_blocks": {"k": k}}}
        return sorted(
            row[1:]
            for row in run_all_reports(spark, data_dir, data_dir, **options).collect()
        )

    assert run_top_blocks(2) == [(1, "A", 1), (2, "B", 1)]
    assert run_top_blocks(1) == [(1, "A", 1)]
    append_table_file(data_dir, "incidents", [incident(3, block="B")])
    assert run_top_blocks(1) == [(1, "B", 2)]


def test_unknown_reports_and_parameters_fail_fast(spark, small_data, tmp_path):
    with pytest.raises(ValueError, match="top_beats"):
        run_all_reports(spark, small_data, str(tmp_path), reports=["top_beats"])
    with pytest.raises(TypeError, match="limit"):
        run_all_reports(
            spark, small_data, str(tmp_path), parameters={"top_blocks": {"limit": 3}}
        )
    assert not any(tmp_path.iterdir())
