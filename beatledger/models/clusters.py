"""K-means clustering of beats by their hourly incident distribution."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.stats import array_sum
from beatledger.operators.incidents import filter_valid_times
from beatledger.operators.ranking import count_by
from beatledger.operators.series import fill_gaps
from beatledger.runtime import materialize

_PROFILES_PER_TASK = 50_000
_MAX_ITERATIONS = 500
_MAX_INIT_ATTEMPTS = 20


def hourly_profiles(incidents: DataFrame) -> DataFrame:
    """Return each beat's incident count and 24 hourly proportions as ``beat, n, shares``."""
    counts_df = count_by(
        filter_valid_times(incidents), "beat", F.col("hour").alias("period")
    )
    hourly_df = fill_gaps(counts_df, ["beat"], range(24)).rows
    shares = F.transform("counts", lambda count: count / F.col("n")).alias("shares")
    return hourly_df.withColumn("n", array_sum(F.col("counts"))).select(
        "beat", "n", shares
    )


def _fit_kmeans(features: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more init steps on non-convergence or empty clusters."""
    for attempt in range(_MAX_INIT_ATTEMPTS):
        init_params = {"seed": seed + attempt, "initSteps": 2 + attempt}
        model = KMeans(k=k, tol=1e-12, maxIter=_MAX_ITERATIONS, **init_params).fit(
            features
        )
        summary = model.summary
        if summary.numIter < _MAX_ITERATIONS and all(summary.clusterSizes):
            return model
    raise RuntimeError(f"Found no {k} stable clusters in {_MAX_INIT_ATTEMPTS} starts")


def cluster_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Return ``beat, n, cluster_id, distance``, using each cluster's lowest beat as its ID.

    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct profiles.
    Partitioning depends only on the data, so results are deterministic for a given seed.
    """
    profiles = materialize(profiles)
    n_profiles, n_distinct = profiles.agg(
        F.count("*"), F.count_distinct("shares")
    ).first()
    if n_distinct < 2:
        assigned_df = profiles.withColumns(
            {"prediction": F.lit(0), "distance": F.lit(0.0)}
        )
    else:
        features = (
            profiles.repartition(math.ceil(n_profiles / _PROFILES_PER_TASK), "beat")
            .sortWithinPartitions("beat")
            .withColumn("features", array_to_vector("shares"))
        )
        model = _fit_kmeans(features, min(k, n_distinct), seed)
        centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
        deltas = F.zip_with(
            "shares", centroids[F.col("prediction")], lambda share, mean: share - mean
        )
        distance = F.sqrt(
            F.aggregate(deltas, F.lit(0.0), lambda acc, delta: acc + delta * delta)
        )
        assigned_df = model.transform(features).withColumn("distance", distance)
    cluster_ids_df = assigned_df.groupBy("prediction").agg(
        F.min("beat").alias("cluster_id")
    )
    clustered_df = assigned_df.join(F.broadcast(cluster_ids_df), "prediction")
    return clustered_df.select("beat", "n", "cluster_id", "distance")
