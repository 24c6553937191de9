"""Additive log-odds model of the probability that an incident ends in an arrest.

The offence code sets the baseline log-odds. Beat, month, weekday and hour each add an offset
based on how their observed arrest rate differs from the rate expected for their mix of codes.
All parameters are derived from counts, so fitting takes one pass over the incidents rather
than the dozens an iterative solver would need.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions import times
from beatledger.functions.stats import sum_columns, log_odds
from beatledger.operators.joins import with_join_hint, estimate_table_bytes
from beatledger.runtime import materialize

# Pseudocounts that shrink the arrest rates of rare values towards the expected rate.
# Rates vary widely by code, so a weak prior is enough; they vary little by context feature.
_CODE_PRIOR = 2
_CONTEXT_PRIOR = 500


@dataclass(frozen=True)
class ArrestModel:
    """A log-odds intercept (None without training data) and ``factor, value, shift`` offsets."""

    base: float | None
    shifts: DataFrame


def _context_features() -> dict[str, Column]:
    event_date = F.col("event_date")
    time_features = {
        "month": F.month(event_date),
        "weekday": times.iso_weekday(event_date),
        "hour": F.col("hour"),
    }
    return {
        "beat": F.col("beat"),
        **{name: col.cast("string") for name, col in time_features.items()},
    }


def _smoothed_arrest_rate(expected_rate: Column | float, pseudocount: int) -> Column:
    """Return an aggregate expression for the arrest rate, smoothed towards ``expected_rate``."""
    return (F.sum("arrests") + pseudocount * expected_rate) / (F.sum("n") + pseudocount)


def fit_arrest_model(train_df: DataFrame) -> ArrestModel:
    """Fit the model on ``iucr, beat, event_date, hour`` rows with a non-null ``arrest`` label."""
    context_cols = [value.alias(name) for name, value in _context_features().items()]
    counts_df = materialize(
        train_df.unpivot(["iucr", "arrest"], context_cols, "factor", "value")
        .groupBy("iucr", "factor", "value")
        .agg(F.count("*").alias("n"), F.count_if("arrest").alias("arrests"))
    )
    incident_counts_df = counts_df.where(F.col("factor") == "weekday")
    overall_rate = incident_counts_df.agg(_smoothed_arrest_rate(0.5, 1)).first()[0]
    intercept = (
        None if overall_rate is None else math.log(overall_rate / (1 - overall_rate))
    )

    code_rates_df = incident_counts_df.groupBy("iucr").agg(
        _smoothed_arrest_rate(F.lit(overall_rate), _CODE_PRIOR).alias("code_share")
    )
    code_shift = log_odds(F.col("code_share")) - F.lit(intercept)
    code_shifts_df = code_rates_df.select(
        F.lit("iucr").alias("factor"),
        F.col("iucr").alias("value"),
        code_shift.alias("shift"),
    )
    expected_rate = F.sum(F.col("n") * F.col("code_share")) / F.sum("n")
    shift = log_odds(_smoothed_arrest_rate(expected_rate, _CONTEXT_PRIOR)) - log_odds(
        expected_rate
    )
    context_shifts_df = (
        counts_df.join(code_rates_df, "iucr")
        .groupBy("factor", "value")
        .agg(shift.alias("shift"))
    )
    return ArrestModel(intercept, code_shifts_df.unionByName(context_shifts_df))


def with_arrest_probability(incidents: DataFrame, model: ArrestModel) -> DataFrame:
    """Add a ``probability`` column. Null or unseen values leave the log-odds unchanged.

    Each factor's lookup table is sized separately for its join hint, so a large beat table never
    forces a shuffle of the incidents on the low-cardinality month, weekday or hour keys.
    """
    shifts_df = materialize(model.shifts)
    bytes_by_factor = dict(
        shifts_df.groupBy("factor").agg(estimate_table_bytes(shifts_df)).collect()
    )
    factors = {"iucr": F.col("iucr"), **_context_features()}
    joined_df = incidents
    for name, value in factors.items():
        factor_df = shifts_df.where(F.col("factor") == name).select(
            F.col("value").alias(f"{name}_value"), F.col("shift").alias(f"{name}_shift")
        )
        lookup_df = with_join_hint(factor_df, bytes_by_factor.get(name, 0))
        joined_df = joined_df.join(lookup_df, value == F.col(f"{name}_value"), "left")
    total_shift = sum_columns(
        [F.nvl(F.col(f"{name}_shift"), F.lit(0.0)) for name in factors]
    )
    probability = 1 / (1 + F.exp(-(F.lit(model.base).cast("double") + total_shift)))
    return joined_df.select(*incidents.columns, probability.alias("probability"))
