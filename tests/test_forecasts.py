"""Test that the weekly forecast models learn known signals without data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from beatledger.models.weekly import ModelSpec, fit_per_class, load_models, save_models
from beatledger.plans import forecasts, stages
from beatledger.versions import get_current_path
from tests.tables import (
    assert_rows,
    append_table_file,
    incident,
    to_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

KEYS = ["violent", "beat", "week_start"]
MONDAY = date(2016, 1, 4)
FAST_MODEL_SPEC = ModelSpec(trees=3)


def make_steady_weekly_incidents(beats, weeks, **fields):
    """Build ``3 * beat`` incidents per beat each Sunday, plus one in odd-numbered weeks."""
    return [
        incident(
            hash((beat, week, n)),
            MONDAY + timedelta(6, weeks=week),
            beat=f"{beat:04d}",
            **fields,
        )
        for beat in beats
        for week in weeks
        for n in range(3 * beat + week % 2)
    ]


def make_noisy_weekly_data(n_beats, n_weeks):
    """Build incidents with Poisson-distributed weekly counts whose mean varies by beat."""
    counts = np.random.default_rng(0).poisson(
        2 + np.arange(n_beats) % 4, (n_weeks, n_beats)
    )
    return [
        incident(
            hash((beat, week, n)), MONDAY + timedelta(6, weeks=week), beat=str(beat)
        )
        for (week, beat), count in np.ndenumerate(counts)
        for n in range(count)
    ]


def rmse(errors):
    return math.sqrt((errors**2).mean())


@pytest.fixture(scope="module")
def steady_data(tmp_path_factory):
    rows = make_steady_weekly_incidents([1, 2, 3, 4], range(80))
    return write_tables(tmp_path_factory.mktemp("steady"), incidents=rows)


@pytest.mark.parametrize("one_hot", [False, True])
def test_model_learns_strong_signal(spark, steady_data, one_hot):
    spec = ModelSpec(one_hot=one_hot)
    (row,) = forecasts.weekly_forecast(spark, steady_data, model=spec).collect()
    assert (row.violent, row.n_rows) == (0, 300)
    assert row.r2 > 0.9 and row.rmse < row.beat_rmse < row.mean_rmse


def test_model_learns_from_zero_filled_weeks(spark, tmp_path):
    folder = write_tables(
        tmp_path, incidents=make_steady_weekly_incidents([2], range(0, 101, 2))
    )
    unfilled, zero_filled = (
        forecasts.weekly_forecast(
            spark, folder, model=ModelSpec(quiet_weeks=zero_fill)
        ).first()
        for zero_fill in (False, True)
    )
    assert (unfilled.n_rows, unfilled.r2) == (46, None)
    assert zero_filled.n_rows == 96 and zero_filled.r2 > 0.9


def test_reported_metrics_match_saved_model_predictions(spark, request, data):
    predictions = forecasts.weekly_predictions(spark, data).toPandas()
    request.getfixturevalue("like_a_cluster")
    report = forecasts.weekly_forecast(spark, data).collect()
    expected = []
    for violent, rows in predictions.groupby("violent"):
        train, test = (rows[rows["subset"] == name] for name in ("train", "test"))
        beat_means = (
            test["beat"]
            .map(train.groupby("beat")["n"].mean())
            .fillna(train["n"].mean())
        )
        model_rmse, *baseline_rmses = (
            rmse(test["n"] - predicted)
            for predicted in (test["prediction"], train["n"].mean(), beat_means)
        )
        r2 = float(1 - model_rmse**2 / test["n"].var(ddof=0))
        expected.append(
            (violent, len(rows), len(test), model_rmse, r2, *baseline_rmses)
        )
        assert len(rows) < 5_000 or model_rmse <= 1.05 * sum(baseline_rmses) / 2
    assert_rows(report, expected)


def test_metrics_match_regression_evaluator(spark, steady_data):
    row = forecasts.weekly_forecast(spark, steady_data, model=FAST_MODEL_SPEC).first()
    predictions_df = stages.held_out_predictions(
        spark, steady_data, model=FAST_MODEL_SPEC
    )
    for metric in ("rmse", "r2"):
        evaluator = RegressionEvaluator(labelCol="n", metricName=metric)
        assert row[metric] == pytest.approx(evaluator.evaluate(predictions_df))
    assert stages.forest_shapes(spark, steady_data, model=FAST_MODEL_SPEC).first()[
        :3
    ] == (0, 4, 3)


def test_saved_models_score_new_beats_without_refitting(spark, steady_data, tmp_path):
    output = str(tmp_path / "output")
    forecasts.weekly_predictions(spark, steady_data, output, model=FAST_MODEL_SPEC)
    model_path = get_current_path(spark, f"{output}/weekly_models")
    rows = make_steady_weekly_incidents([9], range(8)) + make_steady_weekly_incidents(
        [1], range(6), iucr="0110"
    )
    new_data = write_tables(tmp_path / "later", incidents=rows)
    predictions = (
        forecasts.weekly_predictions(spark, new_data, output, refit=False)
        .orderBy(KEYS)
        .collect()
    )
    assert get_current_path(spark, f"{output}/weekly_models") == model_path
    assert all(3 <= row.prediction <= 13 for row in predictions[:3])
    assert [(row.violent, row.prediction) for row in predictions[3:]] == [(1, None)]


@pytest.mark.parametrize(
    ("beats", "train_share"), [([1], 1.0), (range(1, 41), 1.0), ([1], 0.0)]
)
def test_handles_single_feature_row_per_beat(spark, tmp_path, beats, train_share):
    folder = write_tables(
        tmp_path, incidents=make_steady_weekly_incidents(beats, range(6))
    )
    report_df = forecasts.weekly_forecast(spark, folder, train_share=train_share)
    assert_rows(
        report_df, [(0, len(beats), 0 if train_share else 1, None, None, None, None)]
    )
    for row in forecasts.weekly_predictions(
        spark, folder, train_share=train_share
    ).collect():
        assert math.isfinite(row.prediction) if train_share else row.prediction is None


def test_high_cardinality_beats_are_encoded_uniquely(spark, tmp_path):
    # Beat is the only predictive feature, and the least frequent beats have the highest counts.
    features_df = spark.range(10_000).selectExpr(
        "0 AS violent",
        "string(id % 5500) AS beat",
        "date_from_unix_date(int(id)) AS week_start",
        "if(id % 5500 < 5000, 1, 9) AS n",
        "1 AS lag_1",
    )
    save_models(
        spark, fit_per_class(features_df, ModelSpec(trees=1, lags=1)), str(tmp_path)
    )
    model = load_models(spark, str(tmp_path))[0]
    assert model.codes.applied(features_df).select("code").distinct().count() == 5_500
    assert model.transform(features_df).where("abs(prediction - n) > 0.5").count() < 100


def test_tuning_and_next_week_forecast_meet_accuracy_thresholds(spark, tmp_path):
    folder = write_tables(
        tmp_path, incidents=make_noisy_weekly_data(n_beats=50, n_weeks=125)
    )
    forecast = forecasts.next_week_forecast(spark, folder).toPandas()
    assert len(forecast) >= 30 and forecast["recent_mean"].sum() >= 100
    assert forecast["prediction"].corr(forecast["recent_mean"]) >= 0.5
    best_trial = forecasts.forecast_tuning(spark, folder).where("chosen").first()
    assert best_trial.n_rows >= 5_000 and best_trial.cv_rmse <= 1.02 * best_trial.sd


def test_next_week_forecast_ignores_partial_week_and_retains_prior_forecasts(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path / "data", incidents=make_steady_weekly_incidents([1, 4], range(30))
    )
    output = str(tmp_path / "output")
    target_week = MONDAY + timedelta(weeks=30)

    def run_forecast():
        return (
            forecasts.next_week_forecast(spark, folder, output)
            .orderBy("beat")
            .collect()
        )

    first_forecast = run_forecast()
    assert [row[1:4] for row in first_forecast] == [
        ("0001", target_week, 3.6),
        ("0004", target_week, 12.6),
    ]
    assert [row.prediction for row in first_forecast] == pytest.approx([3, 12], abs=0.5)

    append_table_file(
        folder, "incidents", [incident(n, target_week, beat="0001") for n in range(50)]
    )
    assert run_forecast() == first_forecast

    append_table_file(
        folder, "incidents", [incident(50, target_week + timedelta(6), beat="0002")]
    )
    assert [(row.beat, row.recent_mean) for row in run_forecast()] == [
        ("0001", 12.8),
        ("0002", 0.2),
        ("0004", 10.0),
    ]
    saved_df = spark.read.parquet(
        get_current_path(spark, f"{output}/next_week_forecast/{target_week}")
    )
    assert_rows(saved_df, first_forecast)


@pytest.mark.parametrize(("weeks", "n_rows"), [(5, 0), (6, 1)])
def test_next_week_forecast_requires_six_weeks_of_history(
    spark, tmp_path, weeks, n_rows
):
    folder = write_tables(
        tmp_path, incidents=make_steady_weekly_incidents([1], range(weeks))
    )
    assert forecasts.next_week_forecast(spark, folder).count() == n_rows


def test_backtest_does_not_leak_future_data(spark, steady_data, tmp_path):
    rows = make_steady_weekly_incidents(
        [1, 2, 3, 4], range(80)
    ) + make_steady_weekly_incidents([4, 9], range(110, 130))
    extended_data = write_tables(tmp_path, incidents=rows)
    baseline, extended = (
        forecasts.forecast_backtest(
            spark, folder, test_years=[2016, 2017], model=FAST_MODEL_SPEC
        ).collect()
        for folder in (steady_data, extended_data)
    )
    assert [row.test_year for row in baseline] == [2017]
    assert_rows(extended, baseline)


def test_tuning_saves_best_model_per_class_with_enough_rows(spark, tmp_path):
    rows = make_steady_weekly_incidents(
        [1, 2, 3, 4], range(40)
    ) + make_steady_weekly_incidents([5], range(34), iucr="0110")
    folder = write_tables(tmp_path, incidents=rows)
    trials = forecasts.forecast_tuning(
        spark, folder, folder, depths=[1, 4], model=FAST_MODEL_SPEC
    ).collect()
    assert {(row.violent, row.n_rows) for row in trials} == {(0, 140)}
    assert len({(row.model, row.max_depth) for row in trials}) == 4
    (best_trial,) = [row for row in trials if row.chosen]
    assert (
        best_trial.cv_rmse == min(row.cv_rmse for row in trials) < 0.2 * best_trial.sd
    )
    (saved_model,) = load_models(spark, f"{folder}/tuned_models").values()
    assert saved_model.ensemble.getMaxDepth() == best_trial.max_depth == 4


def test_feature_importance_ranks_predictive_lag_first(spark, tmp_path):
    cycles = {
        beat: [1 + (beat * 7 + 3 * n) ** 3 % 11 for n in range(3)] for beat in range(30)
    }
    rows = [
        incident(hash((beat, week, n)), MONDAY + timedelta(weeks=week), beat=str(beat))
        for beat, cycle in cycles.items()
        for week in range(20)
        for n in range(cycle[week % 3])
    ]
    importance_df = forecasts.forecast_feature_importance(
        spark, write_tables(tmp_path, incidents=rows)
    )
    assert importance_df.agg(F.count("*"), F.sum("importance")).first() == (
        6,
        pytest.approx(1),
    )
    for metric in ("importance", "rmse_increase"):
        assert importance_df.orderBy(F.desc(metric)).first().feature == "lag_3"


@pytest.mark.parametrize(
    "job",
    [
        forecasts.weekly_forecast,
        forecasts.weekly_predictions,
        forecasts.next_week_forecast,
        forecasts.forecast_backtest,
        forecasts.forecast_tuning,
        forecasts.forecast_feature_importance,
        stages.forest_shapes,
        stages.held_out_predictions,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_data, empty_data, job):
    edge_case_df = job(spark, awkward_data, model=FAST_MODEL_SPEC)
    empty_df = job(spark, empty_data, model=FAST_MODEL_SPEC)
    rows = edge_case_df.collect()
    assert {row.violent for row in rows} == {0, 1} and not any(
        None in tuple(row) for row in rows
    )
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes
