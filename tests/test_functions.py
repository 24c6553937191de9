"""Test column expressions against Python's datetime module and known values."""

import math
import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatledger.functions import fields, stats, times
from beatledger.operators.columns import create_small_dataframe
from beatledger.operators.incidents import filter_valid_times, with_typed_columns
from tests.awkward import EDGE_CASE_VALUES
from tests.tables import format_export_timestamp


def evaluate(spark, column_fn, values, data_type="STRING"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def parse_with_spark(spark, texts):
    df = with_typed_columns(
        create_small_dataframe(spark, [(text,) for text in texts], "date_text STRING")
    )
    return df.toArrow()["ts"].to_pylist()


def reference_parse_timestamp(text):
    pattern = r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d):(\d\d) ([ap])m"
    match = re.fullmatch(pattern, text or "", re.ASCII | re.IGNORECASE)
    if not match or not 1 <= int(match[4]) <= 12:
        return None
    month, day, year, hour, minute, second = map(int, match.groups()[:6])
    try:
        return datetime(
            year, month, day, hour % 12 + 12 * (match[7] in "pP"), minute, second
        )
    except ValueError:
        return None


@st.composite
def nearly_valid_times(draw):
    """Generate a timestamp string with up to one character deleted, inserted or replaced."""
    text = format_export_timestamp(draw(st.datetimes()))
    index = draw(st.integers(0, len(text)))
    replacement = draw(st.text("0123456789/: +-apmPT\n", max_size=1))
    return text[:index] + replacement + text[index + draw(st.integers(0, 1)) :]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Australia/Lord_Howe", "Pacific/Apia"]
)
def test_timestamp_parsing_ignores_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    edge_cases = [
        "1/1/0001 12:00:00 AM",
        "10/10/1582 1:00:00 PM",
        "12/30/2011 1:00:00 PM",
    ]
    texts = [
        *EDGE_CASE_VALUES["date_text"],
        *edge_cases,
        "2/29/1900 1:00:00 AM",
        "12/31/9999 11:59:59 PM",
    ]
    assert parse_with_spark(spark, texts) == [
        reference_parse_timestamp(text) for text in texts
    ]


@given(texts=st.lists(nearly_valid_times(), min_size=50, max_size=100))
def test_malformed_timestamp_parsing_matches_reference(spark, texts):
    assert parse_with_spark(spark, texts) == [
        reference_parse_timestamp(text) for text in texts
    ]


def test_time_of_day_matches_for_text_and_stored_timestamps(spark):
    texts = [
        ("3/11/2018 2:30:07 AM",),
        ("1/1/1950 12:00:00 am",),
        ("1/1/2018 12:59:59 PM",),
    ]
    typed_df = with_typed_columns(
        create_small_dataframe(spark, texts, "date_text STRING")
    )
    for df in (typed_df, typed_df.drop("date_text")):
        assert filter_valid_times(df).select("clock", "hour").collect() == [
            (9007, 2),
            (0, 0),
            (46799, 12),
        ]


def test_week_and_month_indexes_convert_to_period_start(spark):
    def week_start(day):
        return times.week_index_to_date(times.week_index(day))

    def month_start(day):
        return times.month_index_to_date(times.month_index(day))

    days = [date.min, date.max, *(date(1969, 12, 20) + timedelta(n) for n in range(25))]
    week_starts, month_starts = (
        evaluate(spark, fn, days, "DATE") for fn in (week_start, month_start)
    )
    assert week_starts == [day - timedelta(day.weekday()) for day in days]
    assert month_starts == [day.replace(day=1) for day in days]


@pytest.mark.parametrize("length", [1, 6, 7, 8, 30])
def test_count_weekday_occurrences(spark, length):
    days = [date(2020, 2, 27) + timedelta(n) for n in range(length)]
    bounds = times.date_literal(days[0]), times.date_literal(days[-1])
    actual = evaluate(
        spark,
        lambda day: times.count_weekday_occurrences(day, *bounds),
        range(1, 8),
        "INT",
    )
    assert actual == [
        sum(day.isoweekday() == weekday for day in days) for weekday in range(1, 8)
    ]


def test_midnight_is_labelled_12_and_noon_24(spark):
    assert evaluate(spark, times.hour_label, [0, 1, 12, 23, None], "INT") == [
        12,
        1,
        24,
        23,
        None,
    ]


def test_parses_boolean_flags(spark):
    texts = [" Y ", "TRUE", "1", "no", "F", "0", "true\t", "2", "", None]
    assert evaluate(spark, fields.flag, texts) == [True] * 3 + [False] * 3 + [None] * 4


def test_block_normalization_changes_only_case_and_ascii_spaces(spark):
    blocks = ["  001xx   élm  rd ", "a\tb c", "fir straße"]
    assert evaluate(spark, fields.normal_block, blocks) == [
        "001XX ÉLM RD",
        "A\tB C",
        "FIR STRASSE",
    ]


@pytest.mark.parametrize(
    ("t", "df", "p"),
    [
        (0.0, 10, 1.0),
        (1.0, 1, 0.5),
        (-0.5, 2, 2 / 3),
        (1.2, 3, 0.31626211469810517),
        (1e-9, 1, 1 - 2e-9 / math.pi),
        (6.825973981067508, 8542, 9.328938965503266e-12),
    ],
)
def test_two_sided_p_value(spark, t, df, p):
    actual = evaluate(
        spark, lambda value: stats.two_sided_p(value, F.lit(df)), [t, None], "DOUBLE"
    )
    assert actual == [pytest.approx(p, rel=1e-9, abs=0), None]


def test_rmse_and_r_squared(spark):
    def compute_metrics(pairs):
        columns = F.col("n"), F.col("guess")
        df = create_small_dataframe(spark, pairs, "n INT, guess INT")
        return df.agg(stats.rmse(*columns), stats.r_squared(*columns)).first()

    assert tuple(compute_metrics([(1, 1), (2, 2), (3, 4)])) == pytest.approx(
        (math.sqrt(1 / 3), 0.5)
    )
    assert compute_metrics([(2, 1), (2, 3)]) == (1.0, None)
