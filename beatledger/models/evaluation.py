"""Evaluate the weekly models on held-out data.

Every function scans its input several times, so materialize the features first.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.stats import r_squared, random_bucket, rmse
from beatledger.models.encoding import filter_by_class
from beatledger.models.weekly import (
    PREDICTION_COLUMNS,
    ClassModels,
    ModelSpec,
    fit_per_class,
    prepare_training_set,
    with_prediction,
)
from beatledger.operators.weekly import WEEK_KEYS, lag_mean
from beatledger.runtime import run_concurrently, materialize

_ROWS_PER_SHUFFLE_GROUP = 10_000


def evaluate_naive_baselines(features: DataFrame, lags: int) -> DataFrame:
    """Return ``violent, predictor, n_rows, rmse, r2`` for the last-count and lag-mean baselines."""
    baselines = [
        F.col("lag_1").cast("double").alias("last"),
        lag_mean(lags).alias(f"mean{lags}"),
    ]
    label, prediction = F.col("n"), F.col("guess")
    return (
        features.unpivot(["violent", "n"], baselines, "predictor", "guess")
        .groupBy("violent", "predictor")
        .agg(
            F.count("*").alias("n_rows"),
            rmse(label, prediction).alias("rmse"),
            r_squared(label, prediction).alias("r2"),
        )
    )


def evaluate_on_test_set(features: DataFrame, models: ClassModels) -> DataFrame:
    """Compute per-class metrics on the ``test`` subset for the models and two baselines.

    ``mean_rmse`` uses the class's training mean as the prediction, and ``beat_rmse`` the beat's.
    The models store both means, so a single aggregation computes all metrics.
    """
    is_training = F.col("subset") == "train"
    label = F.col("n")
    scored_df = with_prediction(
        features.where(~is_training), models, PREDICTION_COLUMNS
    )
    prediction, class_mean, beat_mean = map(F.col, PREDICTION_COLUMNS)
    return (
        scored_df.unionByName(features.where(is_training), allowMissingColumns=True)
        .groupBy("violent")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_training).alias("n_test"),
            rmse(label, prediction).alias("rmse"),
            r_squared(F.when(~is_training, label), prediction).alias("r2"),
            rmse(label, class_mean).alias("mean_rmse"),
            rmse(label, beat_mean).alias("beat_rmse"),
        )
    )


def backtest(
    features: DataFrame, test_years: Sequence[int], spec: ModelSpec
) -> DataFrame:
    """Run an expanding-window backtest per class, training on all years before each test year.

    Returns ``violent, test_year, n_train, n_test, rmse, last_rmse, mean_rmse``.
    """
    year, label = F.year("week_start"), F.col("n")

    def score_year(test_year: int) -> DataFrame:
        train_df = features.where(year < test_year)
        train_stats_df = train_df.groupBy("violent").agg(
            F.count("*").alias("n_train"), F.avg(label).alias("class_mean")
        )
        scored_df = with_prediction(
            features.where(year == test_year), fit_per_class(train_df, spec)
        )
        return scored_df.join(F.broadcast(train_stats_df), "violent")

    yearly_dfs = run_concurrently(
        features.sparkSession, score_year, sorted(set(test_years))
    )
    return (
        reduce(DataFrame.unionByName, yearly_dfs)
        .groupBy("violent", year.alias("test_year"), "n_train")
        .agg(
            F.count("*").alias("n_test"),
            rmse(label, F.col("prediction")).alias("rmse"),
            rmse(label, F.col("lag_1")).alias("last_rmse"),
            rmse(label, F.col("class_mean")).alias("mean_rmse"),
        )
    )


def cross_validate(
    features: DataFrame,
    classes: Sequence[int],
    candidates: Sequence[ModelSpec],
    n_folds: int,
    seed: int,
) -> dict[tuple[int, ModelSpec], float]:
    """Return the mean validation RMSE per class and candidate, using the same folds for each."""
    spark = features.sparkSession
    fold_id = random_bucket(n_folds, seed, *WEEK_KEYS)

    def evaluate_fold(violent: int, fold: int) -> list[float]:
        class_df = filter_by_class(features, violent)
        training_set = prepare_training_set(class_df.where(fold_id != fold))
        validation_df = class_df.where(fold_id == fold)
        if training_set is None or validation_df.isEmpty():
            return []
        materialized_set = replace(training_set, rows=materialize(training_set.rows))
        scored_df = training_set.codes.applied(validation_df)
        prediction_cols = [f"prediction_{i}" for i in range(len(candidates))]
        for name, model in zip(
            prediction_cols, run_concurrently(spark, materialized_set.fit, candidates)
        ):
            prediction = F.col("prediction").alias(name)
            scored_df = model.pipeline.transform(scored_df).select(
                *scored_df.columns, prediction
            )
        return list(
            scored_df.agg(
                *(rmse(F.col("n"), F.col(name)) for name in prediction_cols)
            ).first()
        )

    def compute_mean_errors(violent: int) -> list[float]:
        fold_errors = run_concurrently(
            spark, partial(evaluate_fold, violent), range(n_folds)
        )
        return [fmean(errors) for errors in zip(*filter(None, fold_errors))]

    return {
        (violent, spec): error
        for violent, errors in zip(
            classes, run_concurrently(spark, compute_mean_errors, classes)
        )
        for spec, error in zip(candidates, errors)
    }


def compute_permutation_importance(
    df: DataFrame, models: ClassModels, feature_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return the RMSE increase from permuting each feature as ``violent, feature, rmse_increase``.

    Rows are hashed into random buckets of bounded size, and each row takes the feature value
    from the next row in its bucket, wrapping around. All variants are scored in one pass.
    """
    n_buckets = df.count() // _ROWS_PER_SHUFFLE_GROUP + 1
    row_hash = F.xxhash64(F.lit(seed), F.lit("shuffle"), *WEEK_KEYS)
    window = Window.partitionBy("violent", F.pmod(row_hash, F.lit(n_buckets))).orderBy(
        row_hash
    )
    original_values = F.struct(*feature_cols)
    permuted_values = F.coalesce(
        F.lead(original_values).over(window), F.first(original_values).over(window)
    )
    feature = F.col("feature")
    variants_df = (
        df.withColumn("donor", permuted_values)
        .withColumn("feature", F.explode(F.lit([None, *feature_cols])))
        .withColumns(
            {
                name: F.when(feature == name, F.col("donor")[name]).otherwise(
                    F.col(name)
                )
                for name in feature_cols
            }
        )
    )
    rmse_df = (
        with_prediction(variants_df, models)
        .groupBy("violent", "feature")
        .agg(rmse(F.col("n"), F.col("prediction")).alias("rmse"))
    )
    baseline_rmse = F.max(F.when(feature.isNull(), F.col("rmse"))).over(
        Window.partitionBy("violent")
    )
    importance_df = rmse_df.select(
        "violent", "feature", (F.col("rmse") - baseline_rmse).alias("rmse_increase")
    )
    return importance_df.where(feature.isNotNull())
