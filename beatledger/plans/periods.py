"""Test whether incident rates differ before and after a change of administration.

See ``beatledger.operators.comparison`` for how the ward-month groups and rates are defined.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.defaults import CUTOFF_DATE, SEED, VIOLENT_CODES
from beatledger.functions.stats import round_for_comparison
from beatledger.operators import comparison
from beatledger.operators.incidents import with_violent_flag
from beatledger.runtime import get_job_folder
from beatledger.sinks.reports import publish_figures
from beatledger.sources.tables import read_incidents, read_records

COMPARISON_LABELS = {
    "mean_diff": "Mean difference (before minus after)",
    "t": "t statistic",
    "p": "Two-sided p-value",
}


def period_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: date | str = CUTOFF_DATE,
) -> DataFrame:
    """Publish a t-test of annualised ward-month counts around the cutoff, from export lines."""
    t_test_df = comparison.compare_periods(
        read_records(spark, source, ["date_text", "ward"]), cutoff
    )
    return publish_figures(
        t_test_df, get_job_folder(spark, output, "period_comparison"), COMPARISON_LABELS
    )


def ward_month_rates(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Return the t-test input: paired before and after rates for each ward and month."""
    return comparison.compute_paired_rates(read_incidents(spark, source), cutoff)


def paired_period_test(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date | str = CUTOFF_DATE,
    codes: Sequence[str] = VIOLENT_CODES,
) -> DataFrame:
    """Run a paired t-test per offence class, controlling for differences between wards."""
    incidents_df = with_violent_flag(read_incidents(spark, source), codes)
    rates_df = comparison.compute_paired_rates(incidents_df, cutoff, by=["violent"])
    return comparison.paired_t_test(rates_df, by=["violent"])


def ward_period_tests(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Run the t-test per ward, with ``q`` as the p-value adjusted for multiple testing."""
    rates_df = comparison.compute_paired_rates(read_incidents(spark, source), cutoff)
    t_tests_df = comparison.unpaired_t_test(rates_df, by=["ward"]).withColumn(
        "t", round_for_comparison(F.col("t"))
    )
    return comparison.with_false_discovery_rate(t_tests_df.drop("mean_diff", "df"))


def cutoff_scan(spark: SparkSession, source: str) -> DataFrame:
    """Run the t-test with each month end as the cutoff to check whether any date stands out."""
    t_tests_df = comparison.scan_cutoffs(read_incidents(spark, source))
    return t_tests_df.withColumn("t", round_for_comparison(F.col("t"))).drop("df")


def period_bootstrap(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date | str = CUTOFF_DATE,
    resamples: int = 2_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the mean difference.

    Whole wards are resampled because months within a ward are correlated.
    """
    rates_df = comparison.compute_paired_rates(read_incidents(spark, source), cutoff)
    return comparison.bootstrap_wards(rates_df, resamples, confidence, seed)
