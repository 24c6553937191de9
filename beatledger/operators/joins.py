"""Join helpers for null or skewed keys, and for lookups whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.stats import sum_columns
from beatledger.runtime import materialize

MAX_BROADCAST_BYTES = 64 << 20

_CELL_OVERHEAD_BYTES = 16
_NUM_SALTS = 63


def estimate_table_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's size in bytes, erring high."""
    string_cols = [F.col(name).cast("string") for name in rows.columns]
    cell_bytes = [
        F.nvl(F.octet_length(col), F.lit(0)) + _CELL_OVERHEAD_BYTES
        for col in string_cols
    ]
    return F.coalesce(F.sum(sum_columns(cell_bytes)), F.lit(0))


def with_join_hint(
    df: DataFrame, n_bytes: int, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if a materialized table fits in ``max_bytes``, otherwise sort-merge."""
    return F.broadcast(df) if n_bytes <= max_bytes else df.hint("merge")


def lookup_side(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if it is small enough.

    Spark cannot estimate the size of an aggregate, and would start to shuffle the large
    side before that size is known. Above ``max_bytes`` the join does shuffle, and adaptive
    query execution splits the skewed partitions.
    """
    materialized = materialize(rows)
    return with_join_hint(
        materialized,
        materialized.agg(estimate_table_bytes(materialized)).first()[0],
        max_bytes,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping one copy of each join key."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salt(id_col: str) -> Column:
    """Return a ``salt`` column that spreads a skewed join key over ``_NUM_SALTS`` buckets."""
    return F.pmod(F.hash(id_col), F.lit(_NUM_SALTS)).alias("salt")


def salt_bitmask(row_salt: Column) -> Column:
    """Aggregate a key's non-null salts into a bitmask named ``salts``."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), row_salt)
    ).alias("salts")


def replicate_per_salt(rows: DataFrame) -> DataFrame:
    """Emit a row per ``salt`` in the ``salts`` bitmask, so single-salt keys are not replicated."""
    bitmask = F.col("salts")
    min_salt = F.bit_count(bitmask.bitwiseXOR(bitmask - 1)) - 1
    upper_bound = F.when(F.bit_count(bitmask) == 1, min_salt).otherwise(_NUM_SALTS - 1)
    replicated = rows.withColumn("salt", F.explode(F.sequence(min_salt, upper_bound)))
    return replicated.where(F.getbit(bitmask, "salt") == 1).drop("salts")


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, id_col: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join, which handles a skewed ``key`` without a broadcast."""
    salted = rows.select("*", salt(id_col))
    salts_by_key = salted.groupBy(key).agg(salt_bitmask(F.col("salt")))
    return salted.join(
        replicate_per_salt(salts_by_key.join(lookup, key)), [key, "salt"], how
    ).drop("salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    id_col: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join a lookup table, using a broadcast if it is small enough and salting otherwise.

    Salting reads ``rows`` twice, so it should be materialized first.
    """
    materialized = materialize(lookup)
    if materialized.agg(estimate_table_bytes(materialized)).first()[0] <= max_bytes:
        return rows.join(F.broadcast(materialized), key)
    return join_salted(rows, materialized, key, id_col)
