"""Intermediate tables of the standard reports, for tracing a result back to its source rows.

Each table is built with the same operators as the corresponding report.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.defaults import (
    CUTOFF_DATE,
    HOTSPOT_YEARS,
    TRAIN_FRACTION,
    TREND_YEARS,
    VIOLENT_CODES,
)
from beatledger.functions import stats, times
from beatledger.models import encoding
from beatledger.models.weekly import ModelSpec, fit_per_class, with_prediction
from beatledger.operators import comparison, correlation, incidents, records, weekly
from beatledger.operators.blocks import busiest_blocks
from beatledger.operators.columns import create_small_dataframe
from beatledger.operators.ranking import count_by, with_row_number
from beatledger.plans.exports import STANDARD_POSITIONS, export_files
from beatledger.plans.forecasts import split_features
from beatledger.plans.periods import COMPARISON_LABELS
from beatledger.runtime import get_job_folder, materialize
from beatledger.schema import TYPED_COLUMNS
from beatledger.sinks import reports
from beatledger.sources.exports import scan_lines
from beatledger.sources.tables import read_incidents, read_lines, read_table

# From export files to typed incidents


def export_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read all raw lines from the export files."""
    return scan_lines(spark, export_files(spark, source, output))


def lines_without_headers(spark: SparkSession, source: str) -> DataFrame:
    """Return the export lines with headers removed, including repeated headers."""
    return records.drop_headers(read_lines(spark, source))


def positional_fields(
    spark: SparkSession,
    source: str,
    *,
    positions: Mapping[str, int] = STANDARD_POSITIONS
) -> DataFrame:
    """Extract fields by zero-based position, along with the file name and line ID.

    Lines that lack the requested fields are dropped.
    """
    lines_df = records.with_positional_fields(
        records.drop_headers(read_lines(spark, source)), positions
    )
    return lines_df.where("reason is null").select("file_name", "line_id", "fields.*")


def event_times(spark: SparkSession, source: str) -> DataFrame:
    """Return each row's parsed timestamp and date; both are null if parsing fails."""
    return read_incidents(spark, source).select("incident_id", "ts", "event_date")


def complete_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Return typed incidents with no missing or unparseable values."""
    return read_incidents(spark, source).select(*TYPED_COLUMNS).dropna()


def arrest_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Return the incidents that count as arrests."""
    arrests_df = incidents.filter_arrests(read_incidents(spark, source))
    return arrests_df.select("incident_id", "ts", "year_text")


# Top blocks by incident count


def incidents_in_years(
    spark: SparkSession, source: str, *, years: Sequence[int] = HOTSPOT_YEARS
) -> DataFrame:
    """Return the incidents in the years used for the block ranking."""
    filtered_df = incidents.filter_by_years(read_incidents(spark, source), years)
    return filtered_df.select("incident_id", "block", "year")


def block_counts(
    spark: SparkSession, source: str, *, years: Sequence[int] = HOTSPOT_YEARS
) -> DataFrame:
    """Count incidents per block in the given years."""
    return count_by(incidents_in_years(spark, source, years=years), "block")


def leading_blocks(
    spark: SparkSession,
    source: str,
    *,
    years: Sequence[int] = HOTSPOT_YEARS,
    k: int = 10
) -> DataFrame:
    """Return the top ``k`` blocks in the incident table by incident count."""
    return busiest_blocks(read_incidents(spark, source), years, k)


def published_ranking(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the block ranking as CSV and read it back."""
    folder = get_job_folder(spark, output, "leading_blocks")
    ranking_df = reports.publish_csv(leading_blocks(spark, source), folder)
    return reports.read_csv_report(spark, folder, ranking_df.schema)


# Correlated beats


def numbered_beat_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Return the incidents with a numeric beat."""
    filtered_df = incidents.filter_numeric_beats(read_incidents(spark, source))
    return filtered_df.select("incident_id", "beat", "year_text", "year")


def beat_year_counts(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Count incidents per beat and year, without zero-filling missing years."""
    filtered_df = incidents.filter_by_years(
        numbered_beat_incidents(spark, source), years
    )
    return count_by(filtered_df, "beat", "year")


def observed_beats(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Return the distinct beats that have a yearly series."""
    filtered_df = incidents.filter_by_years(
        numbered_beat_incidents(spark, source), years
    )
    return filtered_df.select("beat").distinct()


def filled_beat_years(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Count incidents per beat and year, zero-filling missing years."""
    counts_df = correlation.build_yearly_beat_series(
        read_incidents(spark, source), years
    ).cells()
    return counts_df.select("beat", F.col("period").alias("year"), "n")


def beat_year_grid(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Return the Cartesian product of observed beats and observed years."""
    return filled_beat_years(spark, source, years=years).drop("n")


def beat_series(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Return each beat's yearly counts as a comma-separated string."""
    series = correlation.build_yearly_beat_series(read_incidents(spark, source), years)
    counts_csv = F.array_join(F.col("counts").cast("array<string>"), ",")
    return series.rows.select("beat", counts_csv.alias("series"))


def bordering_series(
    spark: SparkSession, source: str, *, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Return both yearly count series for each pair of adjacent beats."""
    borders_df = correlation.build_neighbour_pairs(
        read_table(spark, source, "beat_borders")
    )
    series_df = beat_series(spark, source, years=years).withColumnRenamed("beat", "key")
    pairs_df = correlation.with_both_series(
        borders_df.where(F.col("key_a") < F.col("key_b")), series_df
    )
    return correlation.as_beat_pairs(
        pairs_df.select("key_a", "key_b", "series_a", "series_b")
    )


def leading_beat_pairs(
    spark: SparkSession,
    source: str,
    *,
    years: Sequence[int] = TREND_YEARS,
    k: int = 300
) -> DataFrame:
    """Return the ``k`` most correlated beat pairs in the incident table."""
    return correlation.most_correlated_beats(read_incidents(spark, source), years, k)


# Period comparison


def incident_periods(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Label each incident as before or after the cutoff."""
    period = times.period(F.col("event_date"), cutoff).alias("period")
    valid_df = incidents.filter_valid_dates(read_incidents(spark, source))
    return valid_df.select("incident_id", "ward", "event_date", period)


def period_years(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Return the number of years used to annualise each period's counts."""
    counts_df = comparison.count_before_after(read_incidents(spark, source), cutoff)
    return comparison.count_years_per_period(counts_df)


def annual_rates(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Return the two t-test samples, with one annual rate per period, ward and month."""
    rates_df = comparison.compute_paired_rates(read_incidents(spark, source), cutoff)
    rate_columns = [
        F.col("rate_before").alias("before"),
        F.col("rate_after").alias("after"),
    ]
    return rates_df.unpivot(["ward", "month"], rate_columns, "period", "rate").dropna(
        subset="rate"
    )


def rate_difference(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Return the mean rate difference (before minus after) over ward-months with both rates."""
    return comparison.compare_periods(read_incidents(spark, source), cutoff).select(
        "mean_diff"
    )


def period_statistic(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Return the before-and-after t statistic, with its sample sizes and degrees of freedom."""
    return comparison.compare_periods(read_incidents(spark, source), cutoff).drop(
        "mean_diff", "p"
    )


def period_p_value(
    spark: SparkSession, source: str, *, cutoff: date | str = CUTOFF_DATE
) -> DataFrame:
    """Return the two-sided p-value of the before-and-after test on the incident table."""
    return comparison.compare_periods(read_incidents(spark, source), cutoff).select("p")


def published_figures(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the before-and-after test results as a text report and read them back."""
    folder = get_job_folder(spark, output, "period_figures")
    t_test_df = comparison.compare_periods(read_incidents(spark, source))
    reports.publish_figures(t_test_df, folder, COMPARISON_LABELS)
    return reports.read_figures(spark, folder)


# Weekly forecast


def incident_classes(
    spark: SparkSession, source: str, *, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Return each incident's offence code and the ``violent`` flag derived from it."""
    classified_df = incidents.with_violent_flag(read_incidents(spark, source), codes)
    return classified_df.select("incident_id", "iucr", "violent")


def incidents_of_class(
    spark: SparkSession,
    source: str,
    *,
    codes: Sequence[str] = VIOLENT_CODES,
    violent: int = 1
) -> DataFrame:
    """Filter incidents to one offence class (violent by default)."""
    return encoding.filter_by_class(
        incident_classes(spark, source, codes=codes), violent
    )


def incident_weeks(
    spark: SparkSession, source: str, *, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Return the weekly grouping keys for each incident."""
    keyed_df = weekly.with_week_keys(read_incidents(spark, source), codes)
    return keyed_df.select("incident_id", *weekly.WEEK_KEYS)


def weekly_timeline(
    spark: SparkSession, source: str, *, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Return all weekly counts, sorted and numbered by week, beat and class."""
    counts_df = weekly.count_by_week(read_incidents(spark, source), codes)
    return with_row_number(counts_df, ["week_start", "beat", "violent"])


def indexed_beats(spark: SparkSession, source: str) -> DataFrame:
    """Index the beats in each class by their frequency in the feature rows."""
    return encoding.build_beat_index(
        weekly.build_feature_rows(read_incidents(spark, source))
    )


def beat_slots(spark: SparkSession, source: str) -> DataFrame:
    """Return the one-hot vector index of each feature row's beat."""
    features_df = materialize(weekly.build_feature_rows(read_incidents(spark, source)))
    vectors_df = encoding.with_feature_vector(
        features_df, encoding.build_beat_index(features_df), numbers=[]
    )
    return encoding.explode_nonzero_features(vectors_df, weekly.WEEK_KEYS)


def forest_shapes(
    spark: SparkSession, source: str, *, model: ModelSpec = ModelSpec()
) -> DataFrame:
    """Return the number of encoded beats, trees and nodes in each class's fitted model."""
    features_df = split_features(spark, source, VIOLENT_CODES, TRAIN_FRACTION, model)
    model_sizes = []
    for violent, fitted_model in fit_per_class(
        weekly.filter_subset(features_df, "train"), model
    ).items():
        ensemble = fitted_model.ensemble
        model_sizes.append(
            (
                violent,
                fitted_model.codes.n_beats,
                len(ensemble.treeWeights),
                ensemble.totalNumNodes,
            )
        )
    return create_small_dataframe(
        spark, model_sizes, "violent INT, n_beats INT, n_trees INT, n_nodes INT"
    )


def held_out_predictions(
    spark: SparkSession, source: str, *, model: ModelSpec = ModelSpec()
) -> DataFrame:
    """Return the test set predictions used to evaluate forecast accuracy."""
    features_df = split_features(spark, source, VIOLENT_CODES, TRAIN_FRACTION, model)
    models = fit_per_class(weekly.filter_subset(features_df, "train"), model)
    scored_df = with_prediction(weekly.filter_subset(features_df, "test"), models)
    return scored_df.select(*weekly.WEEK_KEYS, "n", "prediction")


def last_count_rmse(spark: SparkSession, source: str) -> DataFrame:
    """Compute the RMSE of a naive lag-1 forecast of weekly counts, per class and beat."""
    grouped = weekly.build_feature_rows(read_incidents(spark, source)).groupBy(
        *weekly.SERIES_KEYS
    )
    return grouped.agg(stats.rmse(F.col("n"), F.col("lag_1")).alias("rmse"))


def last_count_r_squared(spark: SparkSession, source: str) -> DataFrame:
    """Compute the R-squared of a naive lag-1 forecast of weekly counts, per class and beat."""
    grouped = weekly.build_feature_rows(read_incidents(spark, source)).groupBy(
        *weekly.SERIES_KEYS
    )
    return grouped.agg(stats.r_squared(F.col("n"), F.col("lag_1")).alias("r2"))
