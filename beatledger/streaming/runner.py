"""Open file streams and run streaming queries."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from beatledger import files
from beatledger.layouts import HEADER_ALIASES, STANDARD_HEADER, Layout
from beatledger.operators.records import parse_csv_line, parse_records, with_numeric_id
from beatledger.runtime import is_single_machine
from beatledger.schema import (
    INCIDENT_FIELDS,
    INPUT_SCHEMAS,
    BadInputError,
    require_columns,
    require_names,
)
from beatledger.sources.exports import has_known_titles, with_file_splits
from beatledger.sources.tables import find_table

BatchHandler = Callable[[DataFrame, int], None]

_HEADER_MISMATCH_MESSAGE = "The header is not the declared or standard header in "

# Without a watermark, state grows with the input, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch and the trigger interval, such as ``"1 minute"``.

    Without an interval, the query processes all available data and then stops.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


def read_input_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    trigger_config: TriggerConfig,
    header: str = STANDARD_HEADER,
) -> DataFrame:
    """Read an input table as a stream from its Parquet files or from CSV exports.

    Lines read from exports have a ``split`` column instead of ``line_id``, since only batch
    DataFrames can be numbered. Incidents in exports are parsed using the declared ``header``.
    """
    reader = spark.readStream.option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # Spark would otherwise ignore a file that is a week older than the newest one seen.
    reader = reader.option("maxFileAge", "36500d")
    if table_path := find_table(spark, source, table_name):
        stream = reader.schema(INPUT_SCHEMAS[table_name]).parquet(
            _as_stream_path(spark, table_path)
        )
        if _has_files(spark, table_path):
            require_columns(spark.read.parquet(table_path), stream.columns)
        return stream
    if table_name == "incident_revisions":
        raise FileNotFoundError(f"{source} holds no {table_name}.parquet")
    text_df = reader.text(_as_stream_path(spark, source), recursiveFileLookup=True)
    layout = Layout.of(header)
    lines = _with_header_check(
        with_file_splits(text_df.withColumnRenamed("value", "line_text")), layout
    )
    if table_name == "incident_lines":
        return lines
    return with_numeric_id(parse_records(lines, INCIDENT_FIELDS, layout))


def _with_header_check(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add a check that fails the stream on a header that conflicts with ``layout``.

    A file with another layout may arrive at any time, and all its records would be dropped or
    misparsed. A header that is only truncated or renames a column passes like any other line.
    """
    require_names(layout.names, INCIDENT_FIELDS)
    text = F.col("line_text")
    required_aliases = {
        title: name for title, name in HEADER_ALIASES.items() if name in INCIDENT_FIELDS
    }
    expected_positions = F.map_from_arrays(
        F.lit(list(required_aliases)),
        F.lit(list(map(layout.names.index, required_aliases.values()))),
    )
    titles = parse_csv_line(F.lower(text))
    position_matches = F.transform(
        titles, lambda title, index: expected_positions[title] == index
    )
    has_all_fields = F.size(F.array_compact(position_matches)) == len(INCIDENT_FIELDS)
    has_wrong_column_count = has_all_fields & (
        F.size(position_matches) != len(layout.names)
    )
    is_mismatch = has_known_titles(text) & (
        F.array_contains(position_matches, False) | has_wrong_column_count
    )
    header_error = F.raise_error(F.concat(F.lit(_HEADER_MISMATCH_MESSAGE), "file_name"))
    # No header field starts with a digit, so data rows can skip header parsing.
    is_data = text.rlike(r'(?:\A|,)"?\d')
    return lines.where(
        F.when(is_data, True).when(is_mismatch, header_error).otherwise(True)
    )


def _has_files(spark: SparkSession, path: str) -> bool:
    return files.is_file(spark, path) or files.exists(spark, f"{path}/[!._]*.*")


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob, since file streams require a directory or a glob."""
    if not files.is_file(spark, path):
        return path
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}"


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies them at startup.

    Adaptive query execution cannot coalesce state partitions, and Spark's default of 200 is
    far too many for a single machine.
    """
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run a query, checkpointing under ``folder``, until it catches up or is stopped."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _apply_state_settings(spark):
        query = (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if header_mismatch := re.search(
            rf"{_HEADER_MISMATCH_MESSAGE}\w+:\S+", str(error)
        ):
            raise BadInputError(header_mismatch[0]) from error
        raise
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    folder: str,
    trigger_config: TriggerConfig,
    mode: str = "update",
) -> None:
    """Call ``handler`` with each micro-batch and its ID. A restart may replay the last batch."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler)
    _run_stream(stream.sparkSession, writer, folder, trigger_config)
