"""Top-k selection and global row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.operators.joins import lookup_side
from beatledger.runtime import materialize

# Number of consecutive rows per window partition.
CHUNK_ROWS = 50_000

Order = Sequence[Column | str]


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``n``. Partial aggregation keeps hot keys from causing skew."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def order_by_count_desc(key: str) -> Order:
    """Order by ``n`` descending, breaking ties by ``key`` in code point order, nulls first."""
    return F.desc("n"), F.asc_nulls_first(key)


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits at most ``k`` rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position`` in the group.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the
    limit before the shuffle, so even a skewed group shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key."""
    return top_k_per_group(df, keys, [F.desc(version_col)], 1).drop("position")


def with_row_number(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Sort the rows and add a 1-based ``position`` that restarts for each ``within`` key.

    Each range partition is numbered independently and then offset by the row count of the
    preceding partitions. The broadcast offsets have one row per partition and ``within`` key,
    so those keys must have low cardinality, like the two incident classes.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_counter": F.monotonically_increasing_id(),
            }
        )
    )
    keys = [*within, "_range"]
    partition_stats = sorted_df.groupBy(keys).agg(
        F.count("*").alias("size"), F.max("_counter").alias("last")
    )
    last_position = F.sum("size").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = partition_stats.select(
        *keys, (last_position - F.col("last")).alias("_shift")
    )
    position = F.col("_counter") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets), keys).select(
        position.alias("position"), *df.columns
    )


def with_shares(ranked: DataFrame) -> DataFrame:
    """Add ``share`` and ``cumulative_share`` of ``n`` to rows numbered by descending ``n``.

    The running sum is computed over distinct counts rather than rows. Counts that sum to N
    have at most ``sqrt(2 * N)`` distinct values, which bounds the window size.
    """
    count_totals = ranked.groupBy("n").agg(
        F.sum("n").alias("held"), F.max("position").alias("last")
    )
    running_window = Window.orderBy(F.desc("n"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = count_totals.withColumns(
        {
            "through": F.sum("held").over(running_window),
            "total": F.sum("held").over(total_window),
        }
    )
    running_sum = F.col("through") - (F.col("last") - F.col("position")) * F.col("n")
    return ranked.join(lookup_side(running_totals), "n").select(
        *ranked.columns,
        (F.col("n") / F.col("total")).alias("share"),
        (running_sum / F.col("total")).alias("cumulative_share"),
    )


def with_running_minimum(
    ranked: DataFrame, output_col: str, value: Column, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add the running minimum of ``value`` in ``position`` order, computed in chunks."""
    chunked = ranked.withColumn("_chunk", F.floor(F.col("position") / chunk_rows))
    preceding_window = Window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_mins = (
        chunked.groupBy("_chunk")
        .agg(F.min(value).alias("lowest"))
        .select("_chunk", F.min("lowest").over(preceding_window).alias("_carried"))
    )
    chunk_running_min = F.min(value).over(
        Window.partitionBy("_chunk").orderBy("position")
    )
    return chunked.join(preceding_mins, "_chunk").select(
        *ranked.columns, F.least(chunk_running_min, F.col("_carried")).alias(output_col)
    )
