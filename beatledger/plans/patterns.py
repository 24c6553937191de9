"""Models built from incident-level data: hourly beat profiles and arrest probability."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.defaults import SEED
from beatledger.functions.times import date_literal
from beatledger.models.arrests import fit_arrest_model, with_arrest_probability
from beatledger.models.clusters import cluster_profiles, hourly_profiles
from beatledger.operators.incidents import filter_valid_times
from beatledger.sources.tables import read_incidents, read_table


def beat_profile_clusters(
    spark: SparkSession, source: str, *, k: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster the beats in the lookup table by their hourly incident distribution."""
    beats_df = read_table(spark, source, "beats").select("beat")
    profiles_df = hourly_profiles(read_incidents(spark, source)).join(beats_df, "beat")
    return cluster_profiles(profiles_df, k, seed)


def arrest_likelihood(
    spark: SparkSession, source: str, *, score_from: date | str = date(2018, 1, 1)
) -> DataFrame:
    """Train an arrest model on incidents before ``score_from`` and score the rest.

    Uses deduplicated incidents with a non-null arrest flag. The actual flag of a scored
    incident is returned for evaluation and does not affect its predicted probability.
    """
    labelled_df = filter_valid_times(
        read_incidents(spark, source).where(F.col("arrest").isNotNull())
    )
    deduplicated_df = labelled_df.select(
        "incident_id", "iucr", "beat", "event_date", "hour", "arrest"
    ).distinct()
    in_scoring_period = F.col("event_date") >= date_literal(score_from)
    model = fit_arrest_model(deduplicated_df.where(~in_scoring_period))
    scored_df = with_arrest_probability(deduplicated_df.where(in_scoring_period), model)
    return scored_df.select("incident_id", "arrest", "probability")
