"""Parse export lines into records and classify invalid lines.

A record is a single line with the number of comma-separated fields its layout defines. A field
either contains no commas or double quotes, or is fully quoted with inner quotes doubled. Spark's
CSV reader tolerates stray and unclosed quotes, so lines with quotes go through a regex that
validates them and extracts the requested fields in one pass. Lines without quotes are just split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions import times
from beatledger.functions.fields import empty_as_null, is_blank, parse_record_id
from beatledger.layouts import STANDARD_LAYOUT, Layout
from beatledger.operators.columns import with_column_evaluated_once
from beatledger.operators.joins import lookup_side
from beatledger.runtime import materialize
from beatledger.schema import EXPORT_FIELDS, require_names

ERROR_STATUSES = ("malformed", "bad_id", "bad_time")

# The possessive quantifier avoids a regex stack overflow on long notes with many quotes.
_FIELD_PATTERN = r'"[^"\r\n]*(?:""[^"\r\n]*)*+"|[^,"\r\n]*'
# Matches an opening quote, or any other quote together with the quote it escapes.
_UNQUOTE_PATTERN = r'"(?:(?<![^\n]")|("?))'


def _extract_raw_fields(
    line: Column, n_fields: int, positions: Sequence[int]
) -> Column:
    """Extract the fields at ``positions``, still quoted, as a newline-delimited string.

    Records never contain newlines. Other fields are left empty; malformed lines are unchanged.
    """
    selected = sorted(set(positions))
    groups = [
        f"({_FIELD_PATTERN})" if i in selected else f"(?:{_FIELD_PATTERN})"
        for i in range(n_fields)
    ]
    backrefs = [
        f"${selected.index(i) + 1}" if i in selected else "" for i in range(n_fields)
    ]
    return F.regexp_replace(line, rf"\A{','.join(groups)}\z", "\n".join(backrefs))


def _needs_regex_parsing(line: Column) -> Column:
    return line.contains('"') | line.contains("\n") | line.contains("\r")


def _unquote_and_split(raw_fields: Column) -> Column:
    unquoted = F.when(
        raw_fields.contains('"'), F.regexp_replace(raw_fields, _UNQUOTE_PATTERN, "$1")
    ).otherwise(raw_fields)
    return F.split(unquoted, "\n")


def parse_csv_line(line: Column) -> Column:
    """Parse a line with any number of fields into an array, or null if it is malformed."""
    is_well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    raw_fields = F.regexp_replace(line, rf"\G({_FIELD_PATTERN}),", "$1\n")
    return F.when(~_needs_regex_parsing(line), F.split(line, ",")).when(
        is_well_formed, _unquote_and_split(raw_fields)
    )


def with_fields(
    lines: DataFrame,
    field_names: Sequence[str] = EXPORT_FIELDS,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Add ``is_record`` and the named fields parsed from ``line_text``; empty fields are null."""
    require_names(layout.names, field_names)
    line = F.col("line_text")
    raw_fields = F.col("_cut")
    values = F.col("_values")
    n_fields = len(layout.names)
    positions = [layout.names.index(name) for name in field_names]
    if n_fields == 1:
        parsed = with_column_evaluated_once(lines, "_values", parse_csv_line(line))
    else:
        extract_expr = F.when(
            _needs_regex_parsing(line), _extract_raw_fields(line, n_fields, positions)
        )
        split_expr = F.when(raw_fields.isNull(), F.split(line, ",")).when(
            raw_fields != line, _unquote_and_split(raw_fields)
        )
        parsed = with_column_evaluated_once(
            with_column_evaluated_once(lines, "_cut", extract_expr),
            "_values",
            split_expr,
        )
    is_record = F.array_size(values).eqNullSafe(n_fields)
    fields = [
        F.when(is_record, empty_as_null(F.get(values, position))).alias(name)
        for name, position in zip(field_names, positions)
    ]
    return parsed.select(*lines.columns, is_record.alias("is_record"), *fields)


def with_positional_fields(lines: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Add ``n_fields``, a ``fields`` struct of the given 0-based positions, and a ``reason``.

    Lines may have any number of fields. The reason is ``malformed`` or ``too_short`` when the
    requested fields cannot all be extracted, and null otherwise.
    """
    if min(positions.values(), default=-1) < 0:
        raise ValueError("Name at least one field, and count the positions from 0")
    n_fields = F.array_size("_values")
    fields = [
        empty_as_null(F.get("_values", i)).alias(name) for name, i in positions.items()
    ]
    is_too_short = n_fields <= max(positions.values())
    return with_column_evaluated_once(
        lines, "_values", parse_csv_line(F.col("line_text"))
    ).select(
        *lines.columns,
        n_fields.alias("n_fields"),
        F.struct(fields).alias("fields"),
        F.when(n_fields.isNull(), "malformed")
        .when(is_too_short, "too_short")
        .alias("reason"),
    )


def prefilter_lines_by_years(lines: DataFrame, years: Sequence[int]) -> DataFrame:
    """Drop standard-layout lines whose stored year cannot be in ``years``, without parsing.

    The year is the second-to-last field, so it lies between the last two commas. Lines whose
    last field is quoted are always kept, because that field may contain commas.
    """
    line = F.col("line_text")
    year_text = F.substring_index(F.substring_index(line, ",", -2), ",", 1)
    year_literals = [
        f"{quote}{year:04d}{quote}" for year in years for quote in ("", '"')
    ]
    return lines.where(year_text.isin(year_literals) | line.endswith('"'))


def parse_records(
    lines: DataFrame,
    field_names: Sequence[str] = EXPORT_FIELDS,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Add the named fields to each line, dropping headers and malformed lines."""
    data_lines = lines.where(~layout.is_header(F.col("line_text")))
    return (
        with_fields(data_lines, field_names, layout)
        .where("is_record")
        .drop("is_record")
    )


def with_numeric_id(records: DataFrame) -> DataFrame:
    """Parse the ``incident_id`` column, if present, as a number; invalid ids become null."""
    if "incident_id" not in records.columns:
        return records
    return records.withColumn("incident_id", parse_record_id(F.col("incident_id")))


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name, header``, where the header is the file's line with the lowest id.

    The minimum ids are computed first and joined back, which avoids sorting the other lines.
    """
    min_ids = materialize(
        lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    )
    candidates = materialize(
        lines.join(lookup_side(min_ids.select("line_id").distinct()), "line_id")
    )
    first_lines = candidates.join(min_ids, ["file_name", "line_id"])
    return first_lines.select("file_name", F.col("line_text").alias("header"))


def with_header_flag(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Add ``is_header``: whether the line equals the first line of its file.

    There are many files but few distinct headers. Only lines matching a header are joined by
    file name, and none are if all files share one. Pass ``headers`` to avoid recomputing them.
    """
    headers = materialize(
        (headers or get_file_headers(lines)).select("file_name", "header")
    )
    header_lookup = headers.toDF("file_name", "line_text").withColumn(
        "_hit", F.lit(True)
    )
    distinct_headers = lookup_side(header_lookup.drop("file_name").distinct())
    if distinct_headers.count() <= 1:
        flagged = lines.join(distinct_headers, "line_text", "left")
    else:
        candidates = materialize(lines.join(distinct_headers, "line_text", "left_semi"))
        flagged = candidates.join(
            header_lookup, ["file_name", "line_text"], "left"
        ).unionByName(
            lines.join(distinct_headers, "line_text", "left_anti"),
            allowMissingColumns=True,
        )
    return flagged.select(*lines.columns, F.isnotnull("_hit").alias("is_header"))


def drop_headers(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Drop each file's first line and any duplicates of it in that file."""
    return with_header_flag(lines, headers).where(~F.col("is_header")).drop("is_header")


def line_status(is_header: Column, check_time: bool = True) -> Column:
    """Return the first matching status: ``header``, ``blank``, one of ``ERROR_STATUSES`` or ``ok``.

    Requires the ``incident_id`` and ``date_text`` columns added by ``with_fields``.
    """
    status = (
        F.when(is_header, "header")
        .when(is_blank(F.col("line_text")), "blank")
        .when(~F.col("is_record"), "malformed")
        .when(parse_record_id(F.col("incident_id")).isNull(), "bad_id")
    )
    if check_time:
        status = status.when(
            times.parse_event_date(F.col("date_text")).isNull(), "bad_time"
        )
    return status.otherwise("ok")
