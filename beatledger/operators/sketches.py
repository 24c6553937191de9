"""Approximate aggregations that use fixed-size sketches to avoid shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A theta sketch keeps the 2 ** 14 lowest hashes, giving a standard error under 0.8%.
_LOG_SKETCH_SIZE = 14

# A frequent-items sketch that tracks m values overcounts by at most 3.5 * 0.75 * N / m.
_OVERCOUNT_FACTOR = 3.5 * 0.75

# Sketches are pre-merged in this many groups, so that no task merges one per input split.
_MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, col_name: str, min_share: float, max_error: float
) -> DataFrame:
    """Return ``col_name, approx_n, total`` for values found in at least ``min_share`` of the rows.

    There are no false negatives. Estimates never undercount, and overcount by at most
    ``max_error`` of the total, so values just below the threshold may also be returned.
    """
    if not 0 < 2 * max_error <= min_share:
        raise ValueError("max_error must be positive and at most half of min_share")
    max_items_tracked = F.lit(math.ceil(_OVERCOUNT_FACTOR / max_error))
    sketch = F.col("summary")
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(col_name), max_items_tracked
        ).alias("summary"),
        F.count("*").alias("n"),
    )
    # Without a grouping key, an empty partition makes Spark's merge function fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", sketch, max_items_tracked).alias(
            "summary"
        ),
        F.sum("n").alias("total"),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", sketch, max_items_tracked)
    )
    candidates = merged.select(estimates.alias(col_name, "approx_n"), "total")
    return candidates.where(F.col("approx_n") / F.col("total") >= min_share)


def build_theta_sketches(
    df: DataFrame, group_cols: Sequence[str], col_name: str
) -> DataFrame:
    """Return each group's row count ``n`` and a theta sketch of ``col_name`` as ``summary``.

    A theta sketch depends only on the set of values. A HyperLogLog estimate can also
    depend on their order, so it could change when rows are duplicated or repartitioned.
    Values are hashed first because the sketch would skip empty strings.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(col_name), _LOG_SKETCH_SIZE)
    return df.groupBy(*group_cols).agg(F.count("*").alias("n"), sketch.alias("summary"))


def estimate_distinct_count(sketch: Column) -> Column:
    """Aggregate sketches from ``build_theta_sketches`` into an approximate distinct count."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, _LOG_SKETCH_SIZE))
