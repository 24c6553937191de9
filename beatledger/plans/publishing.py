"""Publish the standard reports in a single resumable run."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger import files
from beatledger.functions.fields import empty_as_null
from beatledger.operators import profiles
from beatledger.operators.blocks import busiest_blocks
from beatledger.operators.comparison import compare_periods
from beatledger.operators.correlation import most_correlated_beats
from beatledger.operators.incidents import with_typed_columns
from beatledger.plans.periods import COMPARISON_LABELS
from beatledger.runtime import run_concurrently, get_job_folder, materialize
from beatledger.schema import ANALYSIS_FIELDS, INCIDENT_FIELDS, require_columns
from beatledger.sinks.reports import write_csv, write_figures
from beatledger.sinks.tables import write_incident_table
from beatledger.sources import stored
from beatledger.sources.tables import find_table, read_raw_incidents
from beatledger.versions import compute_version_label, publish_if_changed

FIGURES_SCHEMA = "report STRING, position INT, label STRING, value DOUBLE"


@dataclass(frozen=True)
class Report:
    """The functions that define a report.

    ``compute`` builds the result, ``figures`` formats it as ``position, label, value`` rows,
    and ``write`` saves the human-readable output.
    """

    compute: Callable[..., DataFrame]
    figures: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame, str], None] = write_csv


def _make_average_formatter(
    bucket_column: str, average_column: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.select(
        bucket_column, F.lit(None).cast("string"), average_column
    )


def _format_block_figures(ranking: DataFrame) -> DataFrame:
    return ranking.select("position", "block", F.col("n").cast("double"))


def _format_pair_figures(ranking: DataFrame) -> DataFrame:
    return ranking.select("position", F.concat_ws("|", "beat_a", "beat_b"), "corr")


def _format_t_test_figures(test: DataFrame) -> DataFrame:
    metric_columns = list(COMPARISON_LABELS)
    position = F.array_position(F.lit(metric_columns), F.col("label")).cast("int")
    return test.unpivot([], metric_columns, "label", "value").select(
        position, "label", "value"
    )


REPORTS = {
    "monthly_average": Report(
        profiles.incidents_per_month, _make_average_formatter("month", "avg_incidents")
    ),
    "top_blocks": Report(busiest_blocks, _format_block_figures),
    "beat_correlations": Report(most_correlated_beats, _format_pair_figures),
    "period_comparison": Report(
        compare_periods,
        _format_t_test_figures,
        partial(write_figures, labels=COMPARISON_LABELS),
    ),
    "arrests_by_month": Report(
        profiles.arrests_per_month, _make_average_formatter("month", "avg_arrests")
    ),
    "arrests_by_weekday": Report(
        profiles.arrests_per_weekday, _make_average_formatter("weekday", "avg_arrests")
    ),
    "arrests_by_hour": Report(
        profiles.arrests_per_hour, _make_average_formatter("hour", "avg_arrests")
    ),
}


def _resolve_report_params(
    report_name: str, overrides: Mapping[str, Any]
) -> dict[str, Any]:
    """Return a report's parameters with defaults applied; raise on an unknown parameter."""
    bound_args = inspect.signature(REPORTS[report_name].compute).bind_partial(
        **overrides
    )
    bound_args.apply_defaults()
    return bound_args.arguments


def run_all_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    reports: Sequence[str] = tuple(REPORTS),
    parameters: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Load the incidents once, publish the selected reports and return all their figures.

    ``parameters`` maps a report's name to its arguments, as in ``{"top_blocks": {"k": 20}}``.
    Each step is published under a version label derived from the input files and its arguments.
    A rerun skips steps that already completed under that label and recomputes the rest.
    """
    parameters = parameters or {}
    if unknown_reports := {*reports, *parameters} - REPORTS.keys():
        raise ValueError(f"Unknown reports: {', '.join(sorted(unknown_reports))}")
    report_params = {
        name: _resolve_report_params(name, parameters.get(name, {})) for name in reports
    }
    raw_df = read_raw_incidents(spark, source)
    require_columns(raw_df, INCIDENT_FIELDS)

    output_root = get_job_folder(spark, output, "reports")
    fingerprint = files.fingerprint_path(
        spark, find_table(spark, source, "incidents") or source
    )
    cleaned_df = raw_df.withColumns(
        {name: empty_as_null(F.col(name)) for name in ANALYSIS_FIELDS}
    )
    write_incidents = partial(write_incident_table, with_typed_columns(cleaned_df))
    table_path = f"{output_root}/{stored.LOADED_TABLE}"
    publish_if_changed(
        spark, table_path, write_incidents, compute_version_label(fingerprint)
    )
    incidents_df = stored.read_loaded(spark, table_path)

    def write_report(name: str, path: str) -> None:
        report = REPORTS[name]
        result_df = materialize(report.compute(incidents_df, **report_params[name]))
        report.write(result_df, f"{path}/report")
        figures_df = report.figures(result_df).toDF("position", "label", "value")
        figures_df.withColumn("report", F.lit(name)).write.parquet(f"{path}/figures")

    def publish_report(name: str) -> str:
        version = compute_version_label(fingerprint, report_params[name])
        return (
            publish_if_changed(
                spark, f"{output_root}/{name}", partial(write_report, name), version
            )
            + "/figures"
        )

    return spark.read.schema(FIGURES_SCHEMA).parquet(
        *run_concurrently(spark, publish_report, report_params)
    )
