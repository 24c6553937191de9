"""Human-readable reports: CSV tables and labelled metrics as text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatledger.runtime import materialize
from beatledger.versions import get_current_path, publish

# Standard CSV: embedded quotes are doubled, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with a header. Sort order is preserved across part files."""
    rows.write.options(**CSV_DIALECT).csv(path)


def write_figures(
    rows: DataFrame, path: str, labels: Mapping[str, str], subject: Column | None = None
) -> None:
    """Write one text file with a ``label: value`` line per row and labelled column.

    ``rows`` should be a small summary; ``subject`` prefixes each line to identify its row.
    """
    prefix = F.lit("") if subject is None else F.concat(subject, F.lit(", "))
    lines = [
        F.concat(
            prefix,
            F.lit(f"{label}: "),
            F.nvl(F.col(name).cast("string"), F.lit("undefined")),
        )
        for name, label in labels.items()
    ]
    rows.coalesce(1).sortWithinPartitions(prefix).select(
        F.explode(F.array(lines))
    ).write.text(path)


def publish_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Publish a new version of the CSV report in ``folder`` and return the materialized rows."""
    result = materialize(rows)
    publish(rows.sparkSession, folder, lambda path: write_csv(result, path))
    return result


def publish_figures(
    rows: DataFrame,
    folder: str,
    labels: Mapping[str, str],
    subject: Column | None = None,
) -> DataFrame:
    """Publish a new version of the text report in ``folder`` and return the materialized rows."""
    result = materialize(rows)
    publish(
        rows.sparkSession,
        folder,
        lambda path: write_figures(result, path, labels, subject),
    )
    return result


def read_csv_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the current CSV report in ``folder``."""
    reader = spark.read.options(**CSV_DIALECT, multiLine=True).schema(schema)
    return reader.csv(get_current_path(spark, folder))


def read_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current text report in ``folder`` as ``label, value``; undefined values are null."""
    return spark.read.text(get_current_path(spark, folder)).select(
        F.substring_index("value", ": ", 1).alias("label"),
        F.substring_index("value", ": ", -1).try_cast("double").alias("value"),
    )
