"""Compare incident rates before and after a cutoff date.

Each observation is a cell: a ward and calendar month with an incident in a period. A cell's
rate is its count divided by the number of event years in the whole period, which makes
periods of different length comparable. A null ward is treated as its own group.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.defaults import CUTOFF_DATE
from beatledger.functions import stats, times
from beatledger.operators.incidents import filter_valid_dates
from beatledger.operators.joins import lookup_side
from beatledger.operators.ranking import count_by, with_row_number, with_running_minimum
from beatledger.runtime import materialize


def count_before_after(
    incidents: DataFrame, cutoff: date | str = CUTOFF_DATE, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` per ``by`` columns, ``ward``, ``period``, event ``year`` and ``month``."""
    event_date = F.col("event_date")
    return count_by(
        filter_valid_dates(incidents),
        *by,
        "ward",
        times.period(event_date, cutoff).alias("period"),
        F.year(event_date).alias("year"),
        F.month(event_date).alias("month"),
    )


def count_years_per_period(counts: DataFrame) -> DataFrame:
    """Return ``period, years``. The cutoff year counts in full for each period it appears in."""
    return counts.groupBy("period").agg(
        F.size(F.collect_set("year")).cast("long").alias("years")
    )


def compute_paired_rates(
    incidents: DataFrame, cutoff: date | str = CUTOFF_DATE, by: Sequence[str] = ()
) -> DataFrame:
    """Return both periods' counts and rates per ward and month, and the ``diff`` of the rates.

    The difference is taken over a common denominator, so that equal differences are
    bit-identical and a t-test can detect zero variance.
    """
    counts = materialize(count_before_after(incidents, cutoff, by))
    years = {"before": 1, "after": 1, **dict(count_years_per_period(counts).collect())}
    n_before, n_after = (
        F.sum(F.when(F.col("period") == period, F.col("n"))) for period in years
    )
    diff_numerator = n_before * years["after"] - n_after * years["before"]
    return counts.groupBy(*by, "ward", "month").agg(
        F.nvl(n_before, F.lit(0)).alias("n_before"),
        F.nvl(n_after, F.lit(0)).alias("n_after"),
        (n_before / years["before"]).alias("rate_before"),
        (n_after / years["after"]).alias("rate_after"),
        (diff_numerator / (years["before"] * years["after"])).alias("diff"),
    )


def _with_p_value(test_results: DataFrame) -> DataFrame:
    return test_results.withColumn("p", stats.two_sided_p(F.col("t"), F.col("df")))


def unpaired_t_test(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run a pooled-variance Student's t-test on the rates before and after the cutoff.

    Returns ``n_before, n_after, mean_diff, t, df, p``. The mean difference covers only the
    cells present in both periods.
    """
    rate_before = F.col("rate_before")
    rate_after = F.col("rate_after")
    n_before = F.count(rate_before)
    n_after = F.count(rate_after)
    squared_deviations = stats.sum_squared_deviations(
        rate_before
    ) + stats.sum_squared_deviations(rate_after)
    test_results = rates.groupBy(*by).agg(
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        F.avg("diff").alias("mean_diff"),
        stats.pooled_t_statistic(
            F.avg(rate_before) - F.avg(rate_after),
            squared_deviations,
            n_before,
            n_after,
        ).alias("t"),
        (n_before + n_after - 2).alias("df"),
    )
    return _with_p_value(test_results)


def compare_periods(
    incidents: DataFrame, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Run the unpaired t-test over all wards and return a single row."""
    return unpaired_t_test(compute_paired_rates(incidents, cutoff))


def paired_t_test(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run a t-test on rates paired by cell and return ``n_pairs, mean_diff, t, df, p``."""
    diff = F.col("diff")
    n_pairs = F.count(diff)
    variance_of_mean = F.try_divide(
        stats.sum_squared_deviations(diff) / n_pairs, n_pairs - 1
    )
    test_results = (
        rates.where(diff.isNotNull())
        .groupBy(*by)
        .agg(
            n_pairs.alias("n_pairs"),
            F.avg(diff).alias("mean_diff"),
            F.try_divide(F.avg(diff), F.sqrt(variance_of_mean)).alias("t"),
            (n_pairs - 1).alias("df"),
        )
    )
    return _with_p_value(test_results)


def with_false_discovery_rate(test_results: DataFrame) -> DataFrame:
    """Add ``q``, the Benjamini-Hochberg adjustment of the non-null ``p`` values."""
    test_results = materialize(test_results)
    p = F.col("p")
    n_tests = test_results.where(p.isNotNull()).count()
    ranked = with_row_number(test_results, [p.desc_nulls_last()])
    scaled_p = F.try_divide(p * n_tests, n_tests + 1 - F.col("position"))
    adjusted = with_running_minimum(ranked, "q", scaled_p)
    return adjusted.select(
        *test_results.columns, F.when(p.isNotNull(), F.col("q")).alias("q")
    )


def _compute_monthly_deltas(incidents: DataFrame) -> DataFrame:
    """Compute the change in the t-test's sums as the cutoff advances past each month.

    Squares are summed as decimals: they are exact, and a BIGINT would overflow.
    """
    counts = count_by(
        filter_valid_dates(incidents), "ward", F.last_day("event_date").alias("cutoff")
    )
    cell_window = Window.partitionBy("ward", F.month("cutoff")).orderBy("cutoff")
    full_frame = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = F.col("n")
    before = F.col("before")
    after = F.col("after")
    period_counts = counts.withColumns(
        {
            "before": F.sum(n).over(cell_window),
            "after": F.sum(n).over(full_frame) - F.sum(n).over(cell_window),
        }
    )

    def square(count: Column) -> Column:
        return count.cast("decimal(18, 0)") * count.cast("decimal(18, 0)")

    return period_counts.groupBy("cutoff").agg(
        F.sum(n).alias("moved"),
        F.count_if(before == n).alias("cells_before"),
        F.count_if(after == 0).alias("cells_after"),
        F.sum(square(before) - square(before - n)).alias("squares_before"),
        F.sum(square(after + n) - square(after)).alias("squares_after"),
    )


def scan_cutoffs(incidents: DataFrame) -> DataFrame:
    """Run the unpaired t-test with each month end except the last as the cutoff.

    The test needs only each period's number of cells and years and its sums of counts and
    squared counts. These are running sums over months, so no cell is replicated per cutoff,
    and the only unpartitioned window holds one row per month.
    """
    time_window = Window.orderBy("cutoff")
    running_frame = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    year = F.year("cutoff")
    monthly_deltas = _compute_monthly_deltas(incidents).withColumns(
        {
            "total_before": F.col("moved"),
            "total_after": F.col("moved"),
            "years_before": (~F.lag(year).over(time_window).eqNullSafe(year)).cast(
                "int"
            ),
            "years_after": (~F.lead(year).over(time_window).eqNullSafe(year)).cast(
                "int"
            ),
        }
    )
    period_sums = {}
    for name in ("cells", "years", "total", "squares"):
        added = F.sum(f"{name}_before")
        removed = F.sum(f"{name}_after")
        period_sums[f"{name}_before"] = added.over(running_frame)
        period_sums[f"{name}_after"] = removed.over(full_frame) - removed.over(
            running_frame
        )

    def mean_rate(period: str) -> Column:
        return (
            F.col(f"total_{period}")
            / F.col(f"cells_{period}")
            / F.col(f"years_{period}")
        )

    def sum_squared_deviations(period: str) -> Column:
        n_cells = F.col(f"cells_{period}")
        total = F.col(f"total_{period}").cast("decimal(18, 0)")
        numerator = (n_cells * F.col(f"squares_{period}") - total * total).cast(
            "double"
        )
        return numerator / n_cells / F.pow(f"years_{period}", 2)

    n_before = F.col("cells_before")
    n_after = F.col("cells_after")
    t = stats.pooled_t_statistic(
        mean_rate("before") - mean_rate("after"),
        sum_squared_deviations("before") + sum_squared_deviations("after"),
        n_before,
        n_after,
    )
    test_results = (
        monthly_deltas.withColumns(period_sums)
        .where(n_after > 0)
        .select(
            "cutoff",
            n_before.alias("n_before"),
            n_after.alias("n_after"),
            t.alias("t"),
            (n_before + n_after - 2).alias("df"),
        )
    )
    return _with_p_value(test_results)


def bootstrap_wards(
    rates: DataFrame, n_resamples: int, confidence: float, seed: int
) -> DataFrame:
    """Return ``n_wards, mean_diff, ci_low, ci_high`` from a percentile bootstrap over wards.

    Each ward is first aggregated to the sum and count of its differences. Each resample then
    draws ``n_wards`` positions with replacement and joins them to those aggregates.
    """
    ward_totals = (
        rates.where(F.col("diff").isNotNull())
        .groupBy("ward")
        .agg(F.sum("diff").alias("total"), F.count("diff").alias("cells"))
    )
    wards = lookup_side(with_row_number(ward_totals, ["ward"]))
    mean_diff = F.try_divide(F.sum("total"), F.sum("cells"))
    n_wards, observed_diff = wards.agg(F.count("*"), mean_diff).first()
    sample_size = max(n_wards, 1)
    draws = rates.sparkSession.range(n_wards * n_resamples).select(
        F.floor(F.col("id") / sample_size).alias("resample"),
        (stats.random_bucket(sample_size, seed, "id") + 1).alias("position"),
    )
    resample_means = (
        draws.join(wards, "position").groupBy("resample").agg(mean_diff.alias("mean"))
    )
    tail_probability = (1 - confidence) / 2
    return resample_means.agg(
        F.lit(n_wards).cast("long").alias("n_wards"),
        F.lit(observed_diff).cast("double").alias("mean_diff"),
        F.percentile("mean", tail_probability).alias("ci_low"),
        F.percentile("mean", 1 - tail_probability).alias("ci_high"),
    )
