"""Test jobs against hand-computed results covering ties, nulls and boundary values."""

import math
from datetime import date, datetime, timedelta

import pytest

from beatledger.jobs import JOBS
from beatledger.versions import get_current_path
from tests.tables import (
    HEADER,
    to_csv_line,
    assert_rows,
    incident,
    make_line_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

MONDAY = date(2018, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs the named job on them."""
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_weekly_incidents(**counts_by_beat):
    """Build incidents from each beat's counts for consecutive weeks starting at MONDAY."""
    return [
        incident(1, MONDAY + timedelta(weeks=week), beat=beat)
        for beat, weekly_counts in counts_by_beat.items()
        for week, n in enumerate(weekly_counts)
        for _ in range(n)
    ]


def make_yearly_incidents(yearly_counts, **fields):
    """Build incidents from counts for consecutive years starting in 2015."""
    years = [2015 + offset for offset, n in enumerate(yearly_counts) for _ in range(n)]
    return [incident(1, f"{year}-06-01", **fields) for year in years]


def test_weekly_spikes(run):
    rows = make_weekly_incidents(
        three=[0] * 26 + [3],
        two=[0] * 26 + [2],
        level=[3] * 27,
        early=[0] * 25 + [9],
        above=[0, 2] * 13 + [5],
        within=[0, 2] * 13 + [4],
    )
    spike_week = MONDAY + timedelta(weeks=26)
    assert_rows(
        run("weekly_spikes", incidents=rows),
        [
            (0, "three", spike_week, 3, 0.0, 0.0),
            (0, "above", spike_week, 5, 1.0, math.sqrt(26 / 25)),
        ],
    )


def test_smoothed_weekly_levels(run):
    assert_rows(
        run(
            "smoothed_weekly_levels",
            incidents=make_weekly_incidents(flat=[2, 2, 2], step=[0, 4, 4], end=[1, 1]),
        ),
        [
            (0, "flat", 0.01, 0.0, 2.0),
            (0, "step", 0.5, math.sqrt((16 + 4) / 2), 3.0),
            (0, "end", 0.01, math.sqrt(1 / 2), 0.99),
        ],
    )


def test_field_quality_report(run):
    rows = [
        incident(1, ward="50"),
        *[incident(2, block="1XX OAK", arrest=" Y ", ward="07", year_text="2017")] * 2,
        incident(
            3,
            date_text="02/30/2018 01:00:00 AM",
            iucr="901",
            arrest="?",
            year_text="1999",
        ),
        incident(4, date_text=" ", block=None, beat="", ward="51", year_text="18"),
    ]
    lookup_tables = {"offence_codes": [{"iucr": "9001"}], "beats": [{"beat": "0111"}]}
    assert_rows(
        run("field_quality_report", incidents=rows, **lookup_tables),
        [
            ("date_text", 5, 1, 1, 2),
            ("block", 5, 1, 2, 2),
            ("iucr", 5, 0, 1, 2),
            ("arrest", 5, 0, 1, 3),
            ("beat", 5, 1, 0, 1),
            ("ward", 5, 0, 3, 4),
            ("year_text", 5, 0, 3, 4),
        ],
    )


def test_comma_split_audit(run):
    plain_line = to_csv_line(incident(1))
    comma_line = to_csv_line(incident(2, description="a,b"))
    lines = make_line_rows(
        export=[HEADER, plain_line, comma_line, comma_line, "no,record"]
    )
    assert_rows(
        run("comma_split_audit", incident_lines=lines),
        [
            ("date_text", 3, 0, 1, 1),
            ("block", 3, 0, 1, 1),
            ("beat", 3, 2, 1, 1),
            ("ward", 3, 2, 1, 1),
            ("year_text", 3, 2, 1, 1),
        ],
    )


def test_duplicate_reports(run):
    rows = [
        *[incident(1, "2018-06-04", case_number="A")] * 2,
        incident(2, "2018-06-03", case_number="A"),
        incident(3, case_number="a"),
        *[incident(4, case_number="B", date_text="never")] * 2,
        *[incident(5, case_number=" "), incident(6, case_number=None)] * 2,
    ]
    assert_rows(
        run("duplicate_reports", incidents=rows),
        [("A", 3, 2, 1, 1, datetime(2018, 6, 3)), ("B", 2, 1, 1, 4, None)],
    )


def test_rolling_top_blocks(run):
    rows = (
        make_yearly_incidents([1, 1, 1, 0, 0, 9], block="A")
        + make_yearly_incidents([3], block=None)
        + make_yearly_incidents([0, 0, 0, 2], block="B")
    )
    assert_rows(
        run("rolling_top_blocks", incidents=rows),
        [
            (2017, 1, None, 3, None),
            (2017, 2, "A", 3, None),
            (2018, 1, "A", 2, 2),
            (2018, 2, "B", 2, None),
        ],
    )


def test_top_blocks_per_ward(run):
    rows = [incident(1, block=block) for block in [*"ABCDEFGHIJKK", None]]
    tied_rows = [
        ("1", 2018, rank, block, 1, 1 / 12) for rank, block in enumerate("ABCDEFGHI", 2)
    ]
    assert_rows(
        run(
            "top_blocks_per_ward", incidents=[*rows, incident(2, block="K", ward=None)]
        ),
        [("1", 2018, 1, "K", 2, 2 / 12), *tied_rows, (None, 2018, 1, "K", 1, 1.0)],
    )


def test_arrest_rate_rollup(run):
    rows = [
        incident(1, iucr="0110", arrest="yes"),
        incident(2, arrest="?"),
        incident(3, beat="0999"),
        incident(4, beat=None, arrest=None),
        incident(5, date_text="never"),
    ]
    assert_rows(
        run(
            "arrest_rate_rollup",
            incidents=rows,
            beats=[{"beat": "0111", "district": "001"}],
        ),
        [
            ("beat", 2018, "001", "0111", 2, 1, 1, 1.0),
            ("beat", 2018, None, "0999", 1, 0, 0, 0.0),
            ("beat", 2018, None, None, 1, 0, 0, None),
            ("district", 2018, "001", None, 2, 1, 1, 1.0),
            ("district", 2018, None, None, 2, 0, 0, 0.0),
            ("city", 2018, None, None, 4, 1, 1, 0.5),
        ],
    )


def test_seasonal_index(run):
    dates = ["2017-01-31", "2018-01-01", *["2018-02-01"] * 3]
    rows = [
        *(incident(1, day) for day in dates),
        incident(2, iucr=None),
        incident(3, iucr="x"),
    ]
    codes = [{"iucr": "9001", "primary_type": "THEFT"}]
    assert_rows(
        run("seasonal_index", incidents=rows, offence_codes=codes),
        [("THEFT", 1, 2, 1.0, 0.5), ("THEFT", 2, 3, 3.0, 1.5), (None, 6, 2, 2.0, 1.0)],
    )


def test_beat_year_trends(run):
    rows = make_yearly_incidents([2, 3, 0, 1], beat="a") + make_yearly_incidents(
        [0, 0, 5], beat="unlisted"
    )
    beats = [{"beat": "a", "residents": 500}, {"beat": "b", "residents": 0}]
    assert_rows(
        run("beat_year_trends", incidents=rows, beats=beats),
        [
            ("a", 2015, 2, None, None, 4.0),
            ("a", 2016, 3, 1, 0.5, 6.0),
            ("a", 2018, 1, None, None, 2.0),
            ("b", 2015, 0, None, None, None),
            ("b", 2016, 0, 0, None, None),
            ("b", 2018, 0, None, None, None),
        ],
    )


def test_dense_weekly_features(run):
    sixth_week, seventh_week = (MONDAY + timedelta(weeks=week) for week in (5, 6))
    rows = [
        *make_weekly_incidents(a=[1, 0, 2], b=[0] * 6 + [3]),
        incident(2, "2019-01-01", beat=None),
    ]
    assert_rows(
        run("dense_weekly_features", incidents=rows),
        [
            (0, "a", sixth_week, 0, 0, 0, 2, 0, 1),
            (0, "a", seventh_week, 0, 0, 0, 0, 2, 0),
            (0, "b", sixth_week, 0, 0, 0, 0, 0, 0),
            (0, "b", seventh_week, 3, 0, 0, 0, 0, 0),
        ],
    )


def test_street_block_correlations(run):
    counts_by_block = {
        "001XX OAK": [1, 2, 3],
        "002XX OAK": [1, 0, 2],
        "003XX OAK": [1, 1, 1],
        "004XX Oak": [1, 2, 3],
        "05XX OAK": [1, 2, 3],
    }
    rows = [
        row
        for block, counts in counts_by_block.items()
        for row in make_yearly_incidents(counts, block=block)
    ]
    result_df = run("street_block_correlations", incidents=rows)
    assert_rows(result_df, [("OAK", "001XX OAK", "002XX OAK", 6, 3, 0.5)])


def test_hotspot_areas(spark, tmp_path):
    def make_rows(x, y, n, **fields):
        return [incident(1, x_coordinate=str(x), y_coordinate=str(y), **fields)] * n

    # With 28 incidents across 14 cells, the hotspot threshold is 4 incidents per cell.
    adjacent_rows = (
        make_rows(1, 1_000, 4)
        + make_rows(1_999, 999, 4, block=None)
        + make_rows("02000", 1_000, 4, block="B")
    )
    low_count_rows = make_rows(3_000, 1_000, 3) + [
        row for y in range(9) for row in make_rows(9_000, y * 1_000 + 1, 1)
    ]
    excluded_rows = (
        make_rows(0, 5, 9)
        + make_rows("-1", 5, 9)
        + make_rows(10**9, 5, 9)
        + make_rows(5, 5, 9, year_text="2016")
    )
    data_dir = write_tables(
        tmp_path,
        incidents=adjacent_rows
        + make_rows(4_000, 1_000, 4)
        + low_count_rows
        + excluded_rows,
    )
    assert_rows(
        JOBS["hotspot_areas"](spark, data_dir, data_dir),
        [(1, 0, 1, 3, 12, 2, 12 / 28), (2, 4, 1, 1, 4, 1, 4 / 28)],
    )
    cells_df = spark.read.parquet(get_current_path(spark, f"{data_dir}/hotspot_cells"))
    assert_rows(cells_df, [(0, 1, 4, 1), (1, 0, 4, 1), (2, 1, 4, 1), (4, 1, 4, 2)])
