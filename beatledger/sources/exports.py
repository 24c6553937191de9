"""Read export files as raw text lines or parse them using their headers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from beatledger.functions.fields import empty_as_null, is_blank
from beatledger.layouts import HEADER_ALIASES, STANDARD_HEADER, Layout
from beatledger.operators import records
from beatledger.operators.columns import with_column_evaluated_once
from beatledger.operators.joins import lookup_side
from beatledger.runtime import materialize, with_fixed_partitions
from beatledger.schema import EXPORT_FIELDS, BadInputError

MAX_HEADERS = 256

_MIN_KNOWN_TITLES = 2


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of the files under ``path``, keeping the hidden ``_metadata`` accessible.

    Records never span lines, so Spark can split a large file across tasks at any line break.
    """
    return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line_text"
    )


def with_file_splits(lines: DataFrame) -> DataFrame:
    """Select ``file_name, split, line_text`` from a scan, identifying splits by byte offset."""
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        "line_text",
    )


def with_line_numbers(df: DataFrame, **partition_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based line number, in file and line order, for each ``name=partition columns``.

    Each split is numbered within its task and then offset by the line count of preceding
    splits, so only one row per split is sorted. The input partitioning must be stable.
    """
    split_key = F.xxhash64("file_name", "split").alias("_split")
    lines = df.withColumn("_counter", F.monotonically_increasing_id())
    split_stats = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("n_lines"), F.max("_counter").alias("last_counter")
    )

    def compute_offset(name: str) -> Column:
        window = Window.partitionBy(*partition_cols[name]).orderBy("file_name", "split")
        return (F.sum("n_lines").over(window) - F.col("last_counter")).alias(name)

    offsets = lookup_side(
        split_stats.select(split_key, *map(compute_offset, partition_cols))
    )
    line_numbers = [
        (F.col("_counter") + F.col(name)).alias(name) for name in partition_cols
    ]
    joined = lines.select("*", split_key).join(offsets, "_split")
    return joined.select(*line_numbers, "file_name", "line_text")


def read_numbered_lines(
    spark: SparkSession, path: str, across_files: bool = False
) -> DataFrame:
    """Read ``line_id, file_name, line_text``, numbering lines per file or across all files."""
    # Round-trip through binary to preserve any invalid UTF-8.
    text = F.col("line_text")
    raw = with_file_splits(scan_lines(spark, path)).withColumn(
        "line_text", text.cast("binary")
    )
    lines = with_fixed_partitions(raw).withColumn("line_text", text.cast("string"))
    return with_line_numbers(lines, line_id=[] if across_files else ["file_name"])


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as ``file_name, header``."""
    first_splits = lines.where("split = 0").withColumn(
        "counter", F.monotonically_increasing_id()
    )
    # Including collect_set makes Spark use hash rather than sort aggregation for the strings.
    per_file = first_splits.groupBy(F.xxhash64("file_name")).agg(
        F.collect_set("file_name")[0].alias("file_name"),
        F.min_by("line_text", "counter").alias("header"),
    )
    return per_file.select("file_name", "header")


def has_known_titles(line: Column) -> Column:
    """Return whether the line has enough known incident column names to be a header."""
    known = F.array_intersect(
        records.parse_csv_line(F.lower(line)), F.lit(list(HEADER_ALIASES))
    )
    return F.array_size(known) >= _MIN_KNOWN_TITLES


def _index_headers(lines: DataFrame, headers: DataFrame) -> tuple[list[Row], DataFrame]:
    """Return distinct ``header, titles`` rows, widest first, and the lines with a header ``index``.

    Each header grows the query plan, so sources with more than ``MAX_HEADERS`` are rejected.
    """
    headers = materialize(headers)
    titles = records.parse_csv_line(F.col("header")).alias("titles")
    distinct = (
        headers.groupBy("header")
        .agg(F.min("file_name").alias("file"))
        .select("*", titles)
    )
    header_rows = distinct.orderBy(F.array_size("titles").desc(), "header").take(
        MAX_HEADERS + 1
    )
    if len(header_rows) > MAX_HEADERS:
        raise BadInputError(
            f"Over {MAX_HEADERS} different headers, among them {header_rows[-1].file}'s"
        )
    if len(header_rows) <= 1:
        return header_rows, lines.withColumn("index", F.lit(0))
    file_key = F.xxhash64("file_name").alias("_file")
    index = (
        F.array_position(F.lit([row.header for row in header_rows]), F.col("header"))
        - 1
    )
    index_lookup = lookup_side(
        headers.select(file_key, index.cast("int").alias("index"))
    )
    return header_rows, lines.select("*", file_key).join(index_lookup, "_file").drop(
        "_file"
    )


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers as 19 string columns by position, ignoring the header names."""
    lines = with_file_splits(scan_lines(spark, path))
    data_lines = records.drop_headers(lines.drop("split"), get_first_lines(lines))
    return records.with_fields(data_lines).where("is_record").select(*EXPORT_FIELDS)


def read_export_fields(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Read ``fields`` from all files, parsing each file strictly against its own header.

    Headerless files use the standard layout. A field missing from every file is omitted.
    A field missing from only some files raises an error when evaluated, naming one of those files.
    """
    lines = with_file_splits(scan_lines(spark, path))
    header = F.col("header")
    resolved_header = F.when(has_known_titles(header), header).otherwise(
        STANDARD_HEADER
    )
    header_rows, indexed = _index_headers(
        lines, get_first_lines(lines).withColumn("header", resolved_header)
    )
    layouts = list(
        map(Layout.of, [row.header for row in header_rows] or [STANDARD_HEADER])
    )
    output_fields = [
        name for name in fields if any(name in layout.names for layout in layouts)
    ]

    def read_layout(index: int, layout: Layout) -> DataFrame:
        layout_lines = indexed.where(F.col("index") == index).select("line_text")
        if years and layout.names == EXPORT_FIELDS:
            layout_lines = records.prefilter_lines_by_years(layout_lines, years)
        missing = {
            name: F.raise_error(
                f"{header_rows[index].file} lacks the column {name}"
            ).cast("string")
            for name in output_fields
            if name not in layout.names
        }
        present = [name for name in output_fields if name not in missing]
        return (
            records.parse_records(layout_lines, present, layout)
            .withColumns(missing)
            .select(*output_fields)
        )

    return reduce(
        DataFrame.union, (read_layout(*entry) for entry in enumerate(layouts))
    )


def _title_keys(titles: Sequence[str]) -> list[tuple[str, int]]:
    """Pair each header name with its zero-based occurrence index."""
    return [
        (title, titles[:position].count(title)) for position, title in enumerate(titles)
    ]


def _make_unique_column_names(titles: Sequence[str]) -> list[str]:
    """Append underscores to make header names non-empty and case-insensitively unique."""
    names: dict[str, str] = {}
    for name in titles:
        while not name or name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())


def read_titled_lines(spark: SparkSession, path: str) -> tuple[DataFrame, Column]:
    """Parse CSV files with arbitrary headers and return the lines and a ``record`` struct column.

    The lines include ``file_name``, ``line_text`` and ``reason``. Select ``record`` from them to
    get a string field for every header name in the folder, null where a file lacks it.
    ``reason`` is null for a valid record, otherwise ``malformed``, ``wrong_width`` or, if the
    file's header is itself malformed, ``bad_header``. Headers and blank lines are dropped.
    """
    lines = with_file_splits(scan_lines(spark, path))
    header_rows, indexed = _index_headers(lines, get_first_lines(lines))
    if not header_rows:
        raise BadInputError(f"{path} holds no file with a header")
    layouts = [_title_keys(row.titles or []) for row in header_rows]
    columns = list(dict.fromkeys(key for layout in layouts for key in layout)) or [
        ("", 0)
    ]

    def lookup_by_header(choices: list) -> Column:
        return F.get(F.array(*map(F.lit, choices)), "index")

    def extract_field(key: tuple[str, int], name: str) -> Column:
        position = lookup_by_header(
            [layout.index(key) if key in layout else -1 for layout in layouts]
        )
        return empty_as_null(F.get("values", position)).alias(name)

    text = F.col("line_text")
    num_fields = lookup_by_header(list(map(len, layouts)))
    data_lines = indexed.where(
        (text != lookup_by_header([row.header for row in header_rows]))
        & ~is_blank(text)
    )
    reason = (
        F.when(num_fields == 0, "bad_header")
        .when(F.isnull("values"), "malformed")
        .when(F.array_size("values") != num_fields, "wrong_width")
    )
    record = F.struct(
        *map(
            extract_field,
            columns,
            _make_unique_column_names([title for title, _ in columns]),
        )
    )
    parsed = with_column_evaluated_once(
        data_lines, "values", records.parse_csv_line(text)
    )
    return parsed.withColumn("reason", reason), record.alias("record")
