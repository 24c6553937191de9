"""Statistical functions as column expressions."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatledger.defaults import DECIMALS

_RANDOM_RESOLUTION = 1_000_000


def round_for_comparison(value: Column) -> Column:
    """Round to the precision used for comparing statistics."""
    return F.round(value, DECIMALS)


def random_bucket(n_buckets: Column | int, seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed bucket from 0 to ``n_buckets - 1``.

    Unlike ``rand``, this is deterministic across task retries and repartitioning.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(n_buckets))


def random_fraction(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a fraction in [0, 1); see ``random_bucket``."""
    return random_bucket(_RANDOM_RESOLUTION, seed, *keys) / _RANDOM_RESOLUTION


def sum_squared_deviations(value: Column) -> Column:
    """Aggregate: return the sum of squared deviations from the mean, exactly 0 if constant."""
    sum_of_squares = F.var_pop(value) * F.count(value)
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(sum_of_squares)


def pooled_t_statistic(
    mean_diff: Column, sum_of_squares: Column, n1: Column, n2: Column
) -> Column:
    """Compute Student's t-statistic for two independent samples with pooled variance.

    ``sum_of_squares`` is the total of both samples' squared deviations from their own means.
    Returns null if a sample is empty, there are fewer than three values or the variance is 0.
    """
    pooled_variance = F.try_divide(sum_of_squares, n1 + n2 - 2)
    scale = F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)
    return F.try_divide(mean_diff, F.sqrt(pooled_variance * scale))


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularised incomplete beta function using Spark's bundled Commons Math."""
    method = F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta")
    return F.try_reflect(*method, x, a, b).cast("double")


def two_sided_p(t: Column, dof: Column) -> Column:
    """Compute the two-sided p-value of Student's t with ``dof`` degrees of freedom.

    Uses the complement for small t, where ``dof / (dof + t * t)`` is too close to 1.
    """
    t_squared, half = t * t, F.lit(0.5)
    tail_prob = _incomplete_beta(F.try_divide(dof, dof + t_squared), dof / 2, half)
    central_prob = _incomplete_beta(
        F.try_divide(t_squared, dof + t_squared), half, dof / 2
    )
    return F.when(t_squared >= 1, tail_prob).when(t_squared < 1, 1 - central_prob)


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    return F.avg(F.pow(actual - predicted, 2))


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate: return the root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Aggregate: return the coefficient of determination; null if ``actual`` is constant."""
    variance = F.try_divide(sum_squared_deviations(actual), F.count(actual))
    return 1 - F.try_divide(_mean_squared_error(actual, predicted), variance)


def log_odds(probability: Column) -> Column:
    """Compute the logit of a probability strictly between 0 and 1."""
    return F.log(probability / (1 - probability))


def sum_columns(columns: list[Column]) -> Column:
    """Sum the columns row-wise; 0 for an empty list."""
    return reduce(add, columns, F.lit(0))


def array_sum(values: Column) -> Column:
    """Sum an array of counts."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def has_multiple_values(values: Column) -> Column:
    """Check whether an array contains at least two distinct values."""
    return F.array_min(values) < F.array_max(values)
