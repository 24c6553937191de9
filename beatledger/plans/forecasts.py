"""Forecasts of each beat's weekly count, with one model per incident class."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.defaults import LAGS, TRAIN_FRACTION, VIOLENT_CODES
from beatledger.functions import times
from beatledger.models import evaluation
from beatledger.models.encoding import filter_by_class
from beatledger.models.weekly import (
    ModelSpec,
    fit_model,
    fit_per_class,
    load_models,
    save_models,
    get_feature_importances,
    with_prediction,
)
from beatledger.operators import weekly
from beatledger.operators.columns import create_small_dataframe
from beatledger.operators.series import fill_gaps
from beatledger.runtime import run_concurrently, get_job_folder, materialize
from beatledger.sinks.reports import publish_figures
from beatledger.sinks.tables import publish_table
from beatledger.sources.tables import read_incidents

_ACCURACY_LABELS = {"r2": "R squared", "rmse": "RMSE"}


def _class_name() -> Column:
    return F.when(F.col("violent") == 1, "Violent incidents").otherwise(
        "Other incidents"
    )


def _materialize_features(
    spark: SparkSession, source: str, codes: Sequence[str], model: ModelSpec
) -> DataFrame:
    """Build and materialize the model's feature rows so that fitting never rescans the incidents."""
    incidents = read_incidents(spark, source)
    return materialize(
        weekly.build_feature_rows(incidents, codes, model.lags, model.quiet_weeks)
    )


def split_features(
    spark: SparkSession,
    source: str,
    codes: Sequence[str],
    train_share: float,
    model: ModelSpec,
) -> DataFrame:
    """Return the model's materialized feature rows with a train/test ``subset`` column."""
    features = _materialize_features(spark, source, codes, model)
    return weekly.with_train_test_split(features, train_share, model.seed)


def weekly_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    train_share: float = TRAIN_FRACTION,
    model: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Fit the weekly models and publish their test set metrics.

    Test rows are sampled randomly from all years; ``forecast_backtest`` uses a time-based split.
    """
    features = split_features(spark, source, codes, train_share, model)
    models = fit_per_class(weekly.filter_subset(features, "train"), model)
    metrics = evaluation.evaluate_on_test_set(features, models)
    folder = get_job_folder(spark, output, "weekly_forecast")
    return publish_figures(metrics, folder, _ACCURACY_LABELS, _class_name())


def weekly_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    train_share: float = TRAIN_FRACTION,
    model: ModelSpec = ModelSpec(),
    refit: bool = True,
) -> DataFrame:
    """Fit and save the weekly models, then score every feature row with the saved models.

    If ``refit`` is false, training is skipped and the models saved under ``output`` are used.
    """
    features = split_features(spark, source, codes, train_share, model)
    folder = get_job_folder(spark, output, "weekly_models")
    if refit:
        save_models(
            spark, fit_per_class(weekly.filter_subset(features, "train"), model), folder
        )
    scored = with_prediction(features, load_models(spark, folder))
    return scored.select(*weekly.WEEK_KEYS, "n", "subset", "prediction")


def next_week_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    model: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Publish a forecast per class and beat for the week after the last complete week.

    Empty weeks are always zero-filled, and partial target week data is excluded from training.
    Each target week has its own folder, so a rerun overwrites only that week.
    """
    counts = materialize(
        weekly.with_week_keys(read_incidents(spark, source), codes)
        .groupBy(
            *weekly.SERIES_KEYS, times.week_index(F.col("event_date")).alias("period")
        )
        .agg(F.count("*").alias("n"), F.max("event_date").alias("latest"))
    )
    next_day = F.max("latest") + 1
    first_week, target_week, target_week_start = counts.agg(
        F.min("period"), times.week_index(next_day), times.week_start(next_day)
    ).first()
    if first_week is None or target_week - first_week <= model.lags:
        schema = "violent INT, beat STRING, week_start DATE, recent_mean DOUBLE, prediction DOUBLE"
        return create_small_dataframe(spark, [], schema)

    series = fill_gaps(counts, weekly.SERIES_KEYS, range(first_week, target_week + 1))
    features = materialize(weekly.build_calendar_feature_rows(series, model.lags))
    is_target = F.col("week_start") == times.date_literal(target_week_start)
    models = fit_per_class(features.where(~is_target), model)
    forecasts = with_prediction(features.where(is_target), models).select(
        *weekly.WEEK_KEYS,
        weekly.lag_mean(model.lags).alias("recent_mean"),
        "prediction",
    )
    return publish_table(
        forecasts,
        f"{get_job_folder(spark, output, 'next_week_forecast')}/{target_week_start}",
    )


def naive_forecast_accuracy(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    lags: int = LAGS,
) -> DataFrame:
    """Publish metrics for the naive baselines: the last observed count and the moving average."""
    features = weekly.build_feature_rows(read_incidents(spark, source), codes, lags)
    return publish_figures(
        evaluation.evaluate_naive_baselines(features, lags),
        get_job_folder(spark, output, "naive_forecast_accuracy"),
        _ACCURACY_LABELS,
        F.concat_ws(", ", _class_name(), "predictor"),
    )


def smoothed_weekly_levels(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    alphas: Sequence[float] = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5),
) -> DataFrame:
    """Forecast each beat's next weekly count by exponential smoothing with the best-fitting alpha."""
    counts, week_range = weekly.count_by_week_number(
        read_incidents(spark, source), codes
    )
    return weekly.fit_exponential_smoothing(counts, week_range, alphas)


def forecast_backtest(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    test_years: Sequence[int] = (2017, 2018, 2019),
    model: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Backtest the weekly models against naive baselines on years after the training period."""
    features = _materialize_features(spark, source, codes, model)
    return evaluation.backtest(features, test_years, model)


def forecast_tuning(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    kinds: Sequence[str] = ("boosted", "forest"),
    depths: Sequence[int] = (5, 3),
    folds: int = 3,
    min_rows: int = 30,
    model: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Grid search model type and depth per class with cross-validation, and save the best models.

    The best model is refitted on all rows of its class. Classes with fewer than ``min_rows``
    feature rows are skipped, as their folds would be too small to be meaningful.
    """
    features = _materialize_features(spark, source, codes, model)
    stats_rows = (
        features.groupBy("violent").agg(F.count("*"), F.stddev_pop("n")).collect()
    )
    class_stats = {
        violent: (n_rows, sd)
        for violent, n_rows, sd in stats_rows
        if n_rows >= min_rows
    }
    specs = [
        replace(model, kind=kind, max_depth=depth)
        for kind, depth in product(kinds, depths)
    ]
    cv_rmse = evaluation.cross_validate(
        features, list(class_stats), specs, folds, model.seed
    )
    best_specs = {
        violent: min(specs, key=lambda spec: cv_rmse[violent, spec])
        for violent in class_stats
    }
    best_models = run_concurrently(
        spark,
        lambda violent: fit_model(
            filter_by_class(features, violent), best_specs[violent]
        ),
        best_specs,
    )
    save_models(
        spark,
        dict(zip(best_specs, best_models)),
        get_job_folder(spark, output, "tuned_models"),
    )
    return create_small_dataframe(
        spark,
        [
            (
                violent,
                spec.kind,
                spec.max_depth,
                *class_stats[violent],
                rmse,
                spec == best_specs[violent],
            )
            for (violent, spec), rmse in cv_rmse.items()
        ],
        "violent INT, model STRING, max_depth INT, n_rows BIGINT, sd DOUBLE, cv_rmse DOUBLE, "
        "chosen BOOLEAN",
    )


def forecast_feature_importance(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    train_share: float = TRAIN_FRACTION,
    model: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Compute gain and permutation importance of the beat and each lag for each weekly model.

    ``importance`` is the feature's share of the split gain in training, which is biased towards
    high-cardinality features such as the beat. ``rmse_increase`` is the increase in test set
    RMSE when the feature's values are permuted across rows.
    """
    features = split_features(spark, source, codes, train_share, model)
    models = fit_per_class(weekly.filter_subset(features, "train"), model)
    importance_rows = [
        (violent, feature, importance)
        for violent, fitted_model in models.items()
        for feature, importance in get_feature_importances(
            fitted_model, model.lags
        ).items()
    ]
    feature_names = ["beat", *weekly.lag_names(model.lags)]
    test_set = weekly.filter_subset(features, "test")
    permutation_importance = evaluation.compute_permutation_importance(
        test_set, models, feature_names, model.seed
    )
    gain_importance = create_small_dataframe(
        spark, importance_rows, "violent INT, feature STRING, importance DOUBLE"
    )
    return gain_importance.join(permutation_importance, ["violent", "feature"], "left")
