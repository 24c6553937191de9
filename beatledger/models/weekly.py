"""Tree ensembles that predict weekly incident counts from the beat and its lagged counts."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger import files
from beatledger.defaults import LAGS, SEED
from beatledger.models.encoding import CLASSES, filter_by_class
from beatledger.operators.joins import with_join_hint, estimate_table_bytes
from beatledger.operators.ranking import with_row_number
from beatledger.operators.weekly import WEEK_KEYS, lag_names
from beatledger.runtime import run_concurrently, materialize
from beatledger.versions import get_current_path, publish

# Columns a fitted model can output: the ensemble prediction and two training-mean baselines.
PREDICTION_COLUMNS = ("prediction", "class_mean", "beat_mean")

_MAX_ROWS_PER_TASK = 25_000
_MIN_ROWS_PER_TASK = 5_000
_SMALL_FIT_TASKS = 6
_MAX_BINS = 256


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for a random forest (``forest``) or gradient-boosted trees (``boosted``).

    By default, a single split can separate low-count from high-count beats. With ``one_hot``,
    each split can isolate only one beat, which is slower and usually less accurate.
    With ``quiet_weeks``, weeks without incidents are zero-filled instead of skipped.
    """

    kind: str = "forest"
    trees: int = 20
    max_depth: int = 5
    lags: int = LAGS
    one_hot: bool = False
    quiet_weeks: bool = False
    seed: int = SEED

    def learner(self) -> Estimator:
        """Build the unfitted ensemble estimator."""
        common_params = {
            "labelCol": "n",
            "maxDepth": self.max_depth,
            "maxBins": _MAX_BINS,
        }
        if self.kind == "forest":
            return RandomForestRegressor(
                numTrees=self.trees, seed=self.seed, **common_params
            )
        if self.kind == "boosted":
            return GBTRegressor(maxIter=self.trees, seed=self.seed, **common_params)
        raise ValueError(f"A model is a 'forest' or 'boosted', not {self.kind!r}")


@dataclass(frozen=True)
class BeatCodes:
    """Ordinal encoding that gives each training beat a unique zero-based rank by mean count.

    Under squared error, the optimal categorical split is a threshold on this ordering, so the
    trees do not need a bin per category. Codes are applied with a join, so there is no limit on
    beat cardinality. Unseen beats fall back to the mean code and count of the training rows.
    """

    table: DataFrame
    n_beats: int
    n_rows: int
    average_code: float | None
    average_count: float | None

    @classmethod
    def learn(cls, train_df: DataFrame) -> "BeatCodes":
        """Fit the encoding on one class's training data."""
        means_df = train_df.groupBy("beat").agg(
            F.count("*").alias("n_rows"), F.avg("n").alias("mean")
        )
        code = (F.col("position") - 1).alias("code")
        return cls.of(
            materialize(
                with_row_number(means_df, ["mean", "beat"]).select(
                    *means_df.columns, code
                )
            )
        )

    @classmethod
    def of(cls, codes_df: DataFrame) -> "BeatCodes":
        """Build the encoding from a stored ``beat, n_rows, mean, code`` table."""
        n_rows = F.coalesce(F.sum("n_rows"), F.lit(0))
        weight = F.col("n_rows").cast("double")
        weighted_means = [
            F.try_divide(F.sum(F.col(name) * weight), n_rows)
            for name in ("code", "mean")
        ]
        n_bytes, *stats = codes_df.agg(
            estimate_table_bytes(codes_df), F.count("*"), n_rows, *weighted_means
        ).first()
        return cls(with_join_hint(codes_df, n_bytes), *stats)

    def applied(self, df: DataFrame) -> DataFrame:
        """Add ``code, slot, class_mean, beat_mean``. Unseen beats share the last one-hot slot."""
        class_mean = F.lit(self.average_count).cast("double")
        slot_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.n_beats + 1}}
        return df.join(
            self.table.select("beat", "code", "mean"), "beat", "left"
        ).select(
            *df.columns,
            F.coalesce("code", F.lit(self.average_code)).alias("code"),
            F.coalesce("code", F.lit(self.n_beats)).alias(
                "slot", metadata=slot_metadata
            ),
            class_mean.alias("class_mean"),
            F.coalesce("mean", class_mean).alias("beat_mean"),
        )


@dataclass(frozen=True)
class WeeklyModel:
    """A beat encoding and the pipeline fitted on the encoded data."""

    codes: BeatCodes
    pipeline: PipelineModel

    @property
    def ensemble(self) -> Model:
        """The fitted tree ensemble."""
        return self.pipeline.stages[-1]

    def transform(
        self, df: DataFrame, prediction_cols: Sequence[str] = ("prediction",)
    ) -> DataFrame:
        """Add the requested ``PREDICTION_COLUMNS``, by default only ``prediction``."""
        return self.pipeline.transform(self.codes.applied(df)).select(
            *df.columns, *prediction_cols
        )

    def save(self, path: str) -> None:
        """Save the encoding and the pipeline under ``path``."""
        self.codes.table.write.parquet(f"{path}/beat_codes")
        self.pipeline.save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WeeklyModel":
        """Load a model written by ``save``."""
        codes = BeatCodes.of(spark.read.parquet(f"{path}/beat_codes"))
        return cls(codes, PipelineModel.load(f"{path}/pipeline"))


ClassModels = Mapping[int, WeeklyModel]


@dataclass(frozen=True)
class TrainingSet:
    """One class's feature rows and beat encoding, partitioned and sorted for training."""

    rows: DataFrame
    codes: BeatCodes

    def fit(self, spec: ModelSpec) -> WeeklyModel:
        """Fit the ensemble described by ``spec``."""
        stages = []
        if spec.one_hot:
            stages.append(
                OneHotEncoder(inputCol="slot", outputCol="one_hot", dropLast=False)
            )
        feature_cols = ["one_hot" if spec.one_hot else "code", *lag_names(spec.lags)]
        stages += [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            spec.learner(),
        ]
        return WeeklyModel(self.codes, Pipeline(stages=stages).fit(self.rows))


def _get_num_partitions(n_rows: int) -> int:
    """Choose a partition count that bounds rows per task and still parallelizes small fits."""
    min_partitions = min(_SMALL_FIT_TASKS, n_rows // _MIN_ROWS_PER_TASK)
    return max(min_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


def prepare_training_set(train_df: DataFrame) -> TrainingSet | None:
    """Build a reusable training set for one class, or return None if the input is empty.

    Tree sampling depends on partitioning and row order. Both are derived only from the data,
    so a given seed produces the same model on any cluster and after task retries.
    """
    codes = BeatCodes.learn(train_df)
    if not codes.n_rows:
        return None
    partitioned_df = codes.applied(train_df).repartition(
        _get_num_partitions(codes.n_rows), *WEEK_KEYS
    )
    return TrainingSet(partitioned_df.sortWithinPartitions(*WEEK_KEYS), codes)


def fit_model(train_df: DataFrame, spec: ModelSpec) -> WeeklyModel | None:
    """Fit a model on one class's feature rows, or return None if the input is empty."""
    training_set = prepare_training_set(train_df)
    return training_set.fit(spec) if training_set else None


def fit_per_class(train_df: DataFrame, spec: ModelSpec) -> ClassModels:
    """Concurrently fit one model for each class that has training data."""
    models = run_concurrently(
        train_df.sparkSession,
        lambda violent: fit_model(filter_by_class(train_df, violent), spec),
        CLASSES,
    )
    return {violent: model for violent, model in zip(CLASSES, models) if model}


def with_prediction(
    df: DataFrame, models: ClassModels, prediction_cols: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Add ``prediction_cols`` using the model for each row's class, or nulls if it has no model."""

    def score_class(violent: int) -> DataFrame:
        class_df = filter_by_class(df, violent)
        if violent not in models:
            return class_df.withColumns(
                dict.fromkeys(prediction_cols, F.lit(None).cast("double"))
            )
        return models[violent].transform(class_df, prediction_cols)

    return reduce(DataFrame.unionByName, map(score_class, CLASSES))


def get_feature_importances(model: WeeklyModel, lags: int) -> dict[str, float]:
    """Return each feature's share of the variance reduction across the model's splits."""
    importances = model.ensemble.featureImportances.toArray().tolist()
    return {
        "beat": sum(importances[:-lags]),
        **dict(zip(lag_names(lags), importances[-lags:])),
    }


def save_models(spark: SparkSession, models: ClassModels, model_dir: str) -> None:
    """Replace the models in ``model_dir``, saving each with its beat encoding."""

    def write_models(path: str) -> None:
        run_concurrently(
            spark,
            lambda violent: models[violent].save(f"{path}/class_{violent}"),
            models,
        )

    publish(spark, model_dir, write_models)


def load_models(spark: SparkSession, model_dir: str) -> ClassModels:
    """Load the most recently saved models from ``model_dir``."""
    version_path = get_current_path(spark, model_dir)
    paths = {violent: f"{version_path}/class_{violent}" for violent in CLASSES}
    existing_paths = {
        violent: path for violent, path in paths.items() if files.exists(spark, path)
    }
    return dict(
        zip(
            existing_paths,
            run_concurrently(
                spark, partial(WeeklyModel.load, spark), existing_paths.values()
            ),
        )
    )
