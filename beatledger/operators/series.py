"""Dense count series: one row per key, with its counts in an array.

Array length depends on the number of periods rather than the number of incidents, so row size
is unaffected by key skew. Filling gaps inside the array also avoids a cross join of keys
and periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.stats import has_multiple_values
from beatledger.operators.incidents import filter_by_years
from beatledger.operators.ranking import count_by
from beatledger.runtime import materialize


@dataclass(frozen=True)
class Series:
    """Rows of key columns and a ``counts`` array with one element per entry in ``periods``."""

    rows: DataFrame
    keys: Sequence[str]
    periods: Sequence[int]

    @property
    def length(self) -> int:
        """The number of counts in each series."""
        return len(self.periods)

    def varying(self) -> "Series":
        """Filter out constant series, whose correlation is undefined."""
        return replace(self, rows=self.rows.where(has_multiple_values(F.col("counts"))))

    def keyed(self) -> DataFrame:
        """Return the rows as ``key, counts``. Requires a single key column."""
        (key,) = self.keys
        return self.rows.select(F.col(key).alias("key"), "counts")

    def cells(self) -> DataFrame:
        """Explode to one row per key and period: keys, ``period``, 1-based ``step`` and ``n``."""
        exploded = self.rows.select(
            *self.keys, F.posexplode("counts").alias("slot", "n")
        )
        period = F.get(F.lit(list(self.periods)).cast("array<int>"), "slot")
        step = F.col("slot") + 1
        return exploded.select(
            *self.keys, period.alias("period"), step.alias("step"), "n"
        )


def build_yearly_series(incidents: DataFrame, key: str, years: Sequence[int]) -> Series:
    """Count incidents per key and stored year, omitting ``years`` with no incidents for any key."""
    year_cols = {year: f"in_{year}" for year in sorted(set(years))}
    count_exprs = [
        F.count_if(F.col("year") == year).alias(name)
        for year, name in year_cols.items()
    ]
    pivoted = materialize(
        filter_by_years(incidents, years).groupBy(key).agg(*count_exprs)
    )
    totals = pivoted.agg(*(F.sum(name) for name in year_cols.values())).first()
    observed_years = [year for year, total in zip(year_cols, totals) if total]
    counts = F.array([year_cols[year] for year in observed_years]).cast("array<bigint>")
    return Series(pivoted.select(key, counts.alias("counts")), [key], observed_years)


def count_by_period(
    df: DataFrame, keys: Sequence[str], period: Column
) -> tuple[DataFrame, range]:
    """Return ``keys, period, n`` counts by week or month number, and the period range they span."""
    counts = materialize(count_by(df, *keys, period.alias("period")))
    min_period, max_period = counts.agg(F.min("period"), F.max("period")).first()
    return counts, range(0) if min_period is None else range(min_period, max_period + 1)


def build_calendar_series(df: DataFrame, keys: Sequence[str], period: Column) -> Series:
    """Build a weekly or monthly count series per key, spanning the full period range of ``df``."""
    counts, periods = count_by_period(df, keys, period)
    return fill_gaps(counts, keys, periods)


def collect_observations(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's ``period, n`` pairs into an ``observed`` array sorted by period."""
    observed = F.sort_array(F.collect_list(F.struct("period", "n")))
    return counts.groupBy(*keys).agg(observed.alias("observed"))


def fill_gaps(counts: DataFrame, keys: Sequence[str], periods: range) -> Series:
    """Build zero-filled series from ``keys, period, n`` rows, which must lie within ``periods``."""
    observations = F.col("observed")
    zero = F.lit(0).cast("long")

    def prepend_zeros(observation: Column, index: Column) -> Column:
        prev_period = F.nvl(
            F.get(observations, index - 1)["period"], F.lit(periods.start - 1)
        )
        return F.concat(
            F.array_repeat(zero, observation["period"] - prev_period - 1),
            F.array(observation["n"]),
        )

    trailing_zeros = F.array_repeat(
        zero, periods.stop - 1 - F.element_at(observations, -1)["period"]
    )
    filled = F.concat(
        F.flatten(F.transform(observations, prepend_zeros)), trailing_zeros
    )
    return Series(
        collect_observations(counts, keys).select(*keys, filled.alias("counts")),
        keys,
        periods,
    )
