"""Skew-resistant aggregates, joins and running totals for groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 1_024


def compute_salt(*columns: str | Column) -> Column:
    """Hash ``columns`` to a salt in ``[0, NUM_SALTS)``, distributing distinct values evenly."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS))


def with_group_aggregates(
    rows: DataFrame, key: str, **aggregates: tuple[Callable[..., Column], str | Column]
) -> DataFrame:
    """Add a column per ``name=(agg_fn, column)``, aggregated over each non-null ``key``.

    ``agg_fn`` must be ``min``, ``max`` or ``sum``, and ``rows`` must have a ``salt`` column.
    Rows are shuffled by key and salt, so the final aggregation merges only one partial result
    per salt.
    """
    partial_aggs = rows.groupBy(key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_window = Window.partitionBy(key)
    final_cols = {
        name: agg_fn(name).over(group_window)
        for name, (agg_fn, _) in aggregates.items()
    }
    return rows.join(partial_aggs.withColumns(final_cols), [key, "salt"])


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on a skewed ``key``, replicating its lookup rows for each ``salt``."""
    salted_lookup = rows.select(key, "salt").distinct().join(lookup, key)
    return rows.join(salted_lookup, [key, "salt"])


def with_running_totals(
    rows: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add ``<value>_before`` (the exclusive running sum per key) and ``<value>_total``.

    Rows are ordered by their ``section`` column and then by ``order_by``. Sections are summed
    in parallel, and only their subtotals are combined across the group.
    """
    section_window = Window.partitionBy(*keys, "section").orderBy(*order_by)
    group_window = Window.partitionBy(*keys)
    preceding = (Window.unboundedPreceding, -1)
    subtotals = rows.groupBy(*keys, "section").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    section_cols, running_cols = {}, {}
    for name in value_cols:
        before_col = f"{name}_before"
        prior_sections_sum = F.sum(name).over(
            group_window.orderBy("section").rowsBetween(*preceding)
        )
        prior_rows_sum = F.sum(name).over(section_window.rowsBetween(*preceding))
        section_cols[before_col] = F.coalesce(prior_sections_sum, F.lit(0))
        section_cols[f"{name}_total"] = F.sum(name).over(group_window)
        running_cols[before_col] = F.col(before_col) + F.coalesce(
            prior_rows_sum, F.lit(0)
        )
    sections = subtotals.withColumns(section_cols).drop(*value_cols)
    return rows.join(sections, [*keys, "section"]).withColumns(running_cols)
