"""Weekly counts per beat and the features used to train the forecast models.

Counts are grouped into two classes: ``violent`` is 1 for the violent offence codes and 0
for all others. A feature row holds a weekly count and its lagged values.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.defaults import LAGS, SEED, TRAIN_FRACTION, VIOLENT_CODES
from beatledger.functions.times import date_literal
from beatledger.models import encoding
from beatledger.operators import weekly
from beatledger.operators.incidents import filter_known_location
from beatledger.runtime import get_job_folder, materialize
from beatledger.sinks.tables import publish_table
from beatledger.sources.tables import read_incidents


def weekly_counts(
    spark: SparkSession, source: str, *, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Count incidents by class, beat, calendar year and ISO week number.

    The first and last days of a year can share a week number, and are then aggregated together.
    """
    return weekly.count_by_week_of_year(read_incidents(spark, source), codes)


def lag_features_by_beat(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    lags: int = LAGS,
) -> DataFrame:
    """Build lag features from each beat's weekly counts, skipping weeks with no incidents."""
    return weekly.build_feature_rows(read_incidents(spark, source), codes, lags)


def dense_weekly_features(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    lags: int = LAGS,
) -> DataFrame:
    """Build lag features with empty weeks zero-filled, so that lag k is exactly k weeks earlier."""
    return weekly.build_feature_rows(
        read_incidents(spark, source), codes, lags, quiet_weeks=True
    )


def lag_features_global(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    lags: int = LAGS,
) -> DataFrame:
    """Build lag features over a single ordering of all beats to reproduce legacy model inputs.

    The legacy models sorted each class by year and week as strings, so week 10 precedes week 2,
    and dropped k leading rows for each lag k. A lag is therefore usually another beat's count in
    the same week; new models should use ``lag_features_by_beat``.
    """
    counts = weekly.count_by_week_of_year(
        filter_known_location(read_incidents(spark, source), "beat"), codes
    )
    lexicographic_order = [
        F.col("year").cast("string"),
        F.col("week").cast("string"),
        "beat",
    ]
    lagged = weekly.with_lags_across_beats(counts, lexicographic_order, lags)
    return lagged.where(F.col("position") > lags * (lags + 1) // 2).drop("position")


def train_test_split(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically assign each feature row to the training or test set."""
    features = weekly.build_feature_rows(read_incidents(spark, source), codes)
    return weekly.with_train_test_split(
        features.select(*weekly.WEEK_KEYS, "n"), train_share, seed
    )


def encode_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    lags: int = LAGS,
    fit_before: date | str = date(2016, 1, 1),
) -> DataFrame:
    """Publish feature vectors of the one-hot encoded beat and lags; return their nonzero entries.

    Beats are indexed by their frequency in the weeks before ``fit_before``. Beats unseen in
    that period share one extra index.
    """
    features = materialize(
        weekly.build_feature_rows(read_incidents(spark, source), codes, lags)
    )
    beat_index = encoding.build_beat_index(
        features.where(F.col("week_start") < date_literal(fit_before))
    )
    vectors = encoding.with_feature_vector(features, beat_index, weekly.lag_names(lags))
    published = publish_table(
        vectors.select(*weekly.WEEK_KEYS, "n", "features"),
        get_job_folder(spark, output, "feature_vectors"),
    )
    return encoding.explode_nonzero_features(published, weekly.WEEK_KEYS)
