"""Test period comparison t-tests, bootstrap confidence intervals and change point detection."""

import itertools
import math
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from beatledger.operators import comparison
from beatledger.operators.columns import create_small_dataframe
from beatledger.operators.segments import segment_series
from beatledger.operators.series import Series
from beatledger.plans import periods
from beatledger.plans.maintenance import load_incident_table
from beatledger.plans.trends import beat_change_points
from beatledger.sources.tables import read_incidents
from tests.tables import assert_rows, expected_rows, incident, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")


def write_ward_incidents(tmp_path, counts):
    """Write the given number of incidents per (date, ward) and return the data directory."""
    date_ward_pairs = Counter(counts).elements()
    rows = [
        incident(n, day, ward=ward) for n, (day, ward) in enumerate(date_ward_pairs)
    ]
    return write_tables(tmp_path, incidents=rows)


def test_unpaired_ward_affects_t_statistic_but_not_mean_difference(spark, tmp_path):
    before = {("2010-01-01", ward): n for ward, n in [("1", 2), (None, 4), ("3", 6)]}
    after = {("2012-01-01", ward): n for ward, n in [("1", 1), (None, 3)]}
    actual_df = comparison.compare_periods(
        read_incidents(spark, write_ward_incidents(tmp_path, before | after))
    )
    assert_rows(actual_df, [(3, 2, 1.0, 1.2, 3, 0.31626211469810517)])


def test_equal_fractional_differences_have_zero_variance(
    spark, like_a_cluster, tmp_path
):
    counts = {("2008-02-01", "x"): 1, ("2009-02-01", "x"): 1}
    for ward in range(1, 9):
        counts |= {
            ("2010-01-01", str(ward)): 3 * ward + 1,
            ("2012-01-01", str(ward)): ward,
        }
    actual_df = periods.paired_period_test(
        spark, write_ward_incidents(tmp_path, counts)
    )
    assert_rows(actual_df, [(0, 8, 1 / 3, None, 7, None)])


def test_statistics_are_null_for_constant_rates(spark, like_a_cluster, tmp_path):
    days = ["2008-01-01", "2009-02-01", "2010-03-01", "2012-04-01"]
    data_dir = write_ward_incidents(
        tmp_path, dict.fromkeys(itertools.product(days, "1234567"), 1)
    )
    overall_df = comparison.compare_periods(read_incidents(spark, data_dir))
    assert_rows(overall_df, [(21, 7, None, None, 26, None)])
    assert {row[3:] for row in periods.cutoff_scan(spark, data_dir).collect()} == {
        (None,) * 2
    }
    assert {
        row[3:] for row in periods.ward_period_tests(spark, data_dir).collect()
    } == {(None,) * 3}


def test_small_p_values_retain_precision(spark, data):
    expected = expected_rows(periods.cutoff_scan, data).set_index("cutoff")["p"]
    assert expected.min() < 1e-9
    actual = dict(periods.cutoff_scan(spark, data).select("cutoff", "p").collect())
    assert actual == pytest.approx(expected.to_dict(), rel=1e-8, abs=0)


def test_cutoff_scan_matches_single_cutoff_comparison(spark, awkward_data):
    actual_df = (
        periods.cutoff_scan(spark, awkward_data)
        .where("cutoff = '2015-04-30'")
        .drop("cutoff")
    )
    expected_df = comparison.compare_periods(
        read_incidents(spark, awkward_data), "2015-04-30"
    )
    assert_rows(actual_df, expected_df.select(actual_df.columns))


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_bootstrap_interval_approximates_reference_with_more_resamples(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rates = expected_rows(periods.ward_month_rates, data_dir).dropna(subset="diff")
    totals, sizes = (
        rates.groupby("ward", dropna=False)["diff"].agg(["sum", "size"]).to_numpy().T
    )
    resample_indices = np.random.default_rng(0).integers(
        len(totals), size=(200_000, len(totals))
    )
    means = totals[resample_indices].sum(axis=1) / sizes[resample_indices].sum(axis=1)
    bounds = np.quantile(means, [0.01, 0.045, 0.955, 0.99])

    actual = periods.period_bootstrap(spark, data_dir).first()
    assert (actual.n_wards, actual.mean_diff) == (
        len(totals),
        pytest.approx(rates["diff"].mean()),
    )
    assert (
        bounds[0] <= actual.ci_low <= bounds[1]
        and bounds[2] <= actual.ci_high <= bounds[3]
    )


def test_bootstrap_is_deterministic_per_seed(spark, request, small_data):
    seed_1_rows, seed_2_rows = (
        periods.period_bootstrap(spark, small_data, seed=n).collect() for n in (1, 2)
    )
    request.getfixturevalue("like_a_cluster")
    assert_rows(periods.period_bootstrap(spark, small_data, seed=1), seed_1_rows)
    assert seed_2_rows != seed_1_rows


def test_bootstrap_returns_nulls_for_empty_input(spark, empty_data):
    assert periods.period_bootstrap(spark, empty_data).collect() == [
        (0, None, None, None)
    ]


def reference_segments(values, min_length, start=0):
    scores = []
    for split in range(min_length, len(values) - min_length + 1):
        left, right = values[:split], values[split:]
        pooled_var = (len(left) * np.var(left) + len(right) * np.var(right)) / (
            len(values) - 2
        )
        if pooled_var:
            t = abs(np.mean(left) - np.mean(right)) / math.sqrt(
                pooled_var / split + pooled_var / len(right)
            )
            scores.append((-round(t, 6), split))
    score, split = min(scores, default=(0, 0))
    if -score < 5:
        return [(start, len(values), statistics.fmean(values))]
    left_segments = reference_segments(values[:split], min_length, start)
    return left_segments + reference_segments(values[split:], min_length, start + split)


def test_segmentation_matches_reference_for_clean_and_noisy_series(spark):
    rng = np.random.default_rng(4)
    series = {
        "constant": [3] * 60,
        "step": [0] * 30 + [9] * 30,
        "two equal cuts": [0] * 20 + [9] * 20 + [0] * 20,
        "step too early": [9] * 2 + [0] * 58,
        **{
            f"noisy {n}": rng.poisson(np.repeat(rng.integers(0, 30, 4), 15)).tolist()
            for n in range(20)
        },
    }
    df = create_small_dataframe(
        spark, list(series.items()), "key STRING, counts ARRAY<BIGINT>"
    )
    expected = [
        (key, *segment)
        for key in series
        for segment in reference_segments(series[key], 5, 100)
    ]
    assert_rows(segment_series(Series(df, ["key"], range(100, 160)), 5, 5.0), expected)


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_beat_change_points_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = expected_rows(load_incident_table, data_dir).dropna(subset=["beat", "ts"])
    month = events["ts"].dt.to_period("M")
    month_range = pd.period_range(month.min(), month.max())
    counts = pd.crosstab(events["beat"], month).reindex(
        columns=month_range, fill_value=0
    )
    expected = [
        (beat, month_range[start].start_time.date(), length, mean)
        for beat, values in counts.iterrows()
        for start, length, mean in reference_segments(values.to_numpy(), 12)
    ]
    assert_rows(beat_change_points(spark, data_dir), expected)


def test_no_change_points_without_incidents(spark, empty_data):
    assert beat_change_points(spark, empty_data).collect() == []
