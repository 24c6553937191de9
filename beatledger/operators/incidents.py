"""Parse raw incident fields into typed columns and filter incidents for analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.defaults import VIOLENT_CODES
from beatledger.functions import fields, times
from beatledger.operators.columns import with_column_evaluated_once


def with_typed_columns(raw_df: DataFrame) -> DataFrame:
    """Add typed columns for whichever raw fields are present. Invalid values become null.

    ``date_text`` is parsed into ``ts`` and the cheaper ``event_date``, ``year_text`` into the
    stored ``year``, and ``arrest`` into a boolean. Spark prunes the columns that are unused.
    Input that is already typed passes through unchanged.
    """
    dtypes = dict(raw_df.dtypes)
    typed_cols = {}
    if "date_text" in dtypes:
        typed_cols["event_date"] = times.parse_event_date(F.col("date_text"))
        typed_cols["ts"] = times.make_local_timestamp(
            typed_cols["event_date"], times.parse_seconds_of_day(F.col("date_text"))
        )
    if "year_text" in dtypes and "year" not in dtypes:
        typed_cols["year"] = fields.parse_year(F.col("year_text"))
    if dtypes.get("arrest") == "string":
        typed_cols["arrest"] = fields.flag(F.col("arrest"))
    return raw_df.withColumns(typed_cols)


def with_violent_flag(
    incidents: DataFrame, codes: Sequence[str] = VIOLENT_CODES
) -> DataFrame:
    """Add ``violent``: 1 if the offence code is in ``codes``, otherwise 0."""
    return incidents.withColumn("violent", fields.violent_label(F.col("iucr"), codes))


def _filter_not_null(incidents: DataFrame, col_name: str) -> DataFrame:
    return with_column_evaluated_once(incidents, col_name, F.col(col_name)).where(
        F.col(col_name).isNotNull()
    )


def filter_valid_dates(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a valid event time, for analyses that need only ``event_date``."""
    return _filter_not_null(incidents, "event_date")


def filter_valid_times(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a valid time, adding ``clock`` (seconds since midnight) and ``hour``.

    Analyses use these numeric columns because timestamp operations are expensive.
    """
    is_raw = "date_text" in incidents.columns
    seconds_of_day = (
        times.parse_seconds_of_day(F.col("date_text"))
        if is_raw
        else times.seconds_of_day(F.col("ts"))
    )
    return filter_valid_dates(incidents).withColumns(
        {"clock": seconds_of_day, "hour": times.hour_from_seconds(seconds_of_day)}
    )


def filter_valid_stored_year(incidents: DataFrame) -> DataFrame:
    """Keep incidents whose stored year is four digits."""
    return _filter_not_null(incidents, "year")


def filter_by_years(incidents: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep incidents whose stored year is in ``years``.

    The two predicates are equivalent. The one on ``year_text`` is pushed down to the scan of
    a raw table, and the one on ``year`` prunes the partitions of the stored table.
    """
    year_strings = [f"{year:04d}" for year in years]
    return incidents.where(
        F.col("year_text").isin(year_strings) & F.col("year").isin(*years)
    )


def filter_known_location(incidents: DataFrame, location_col: str) -> DataFrame:
    """Keep incidents whose ``location_col``, such as the block or the beat, is not null."""
    return incidents.where(F.col(location_col).isNotNull())


def filter_numeric_beats(incidents: DataFrame) -> DataFrame:
    """Keep incidents whose beat is all digits, which excludes malformed beats."""
    return incidents.where(fields.is_digits(F.col("beat")))


def filter_arrests(incidents: DataFrame) -> DataFrame:
    """Keep incidents known to have led to an arrest."""
    return incidents.where(F.col("arrest"))
