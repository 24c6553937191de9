"""Incident data schemas and input validation errors."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

# Standard export fields in file order, mapped to their header names. All are strings.
EXPORT_TITLES = {
    "incident_id": "ID",
    "case_number": "Case Number",
    "date_text": "Date",
    "block": "Block",
    "iucr": "IUCR",
    "primary_type": "Primary Type",
    "description": "Description",
    "location_description": "Location Description",
    "arrest": "Arrest",
    "domestic": "Domestic",
    "beat": "Beat",
    "district": "District",
    "ward": "Ward",
    "community_area": "Community Area",
    "class_code": "Class Code",
    "x_coordinate": "X Coordinate",
    "y_coordinate": "Y Coordinate",
    "year_text": "Year",
    "updated_on": "Updated On",
}
EXPORT_FIELDS = tuple(EXPORT_TITLES)

# The raw fields that the analyses depend on.
ANALYSIS_FIELDS = ("date_text", "block", "iucr", "arrest", "beat", "ward", "year_text")
INCIDENT_FIELDS = ("incident_id", *ANALYSIS_FIELDS)

# Incident columns after type conversion.
TYPED_COLUMNS = ("incident_id", "ts", "block", "iucr", "arrest", "beat", "ward", "year")

# The stored incident table also keeps the raw year string, used for monthly arrest averages.
STORED_TABLE_SCHEMA = (
    "incident_id BIGINT, ts TIMESTAMP_NTZ, block STRING, iucr STRING, arrest BOOLEAN, "
    "beat STRING, ward STRING, year_text STRING, year INT"
)

ANALYSIS_SCHEMA = ", ".join(f"{name} STRING" for name in ANALYSIS_FIELDS)

# Read schemas for streaming sources, which need a schema before any file exists.
INPUT_SCHEMAS = {
    "incidents": f"incident_id BIGINT, {ANALYSIS_SCHEMA}",
    "incident_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "incident_revisions": (
        "revision_id BIGINT, change_kind STRING, received_at TIMESTAMP_NTZ, "
        f"incident_id BIGINT, {ANALYSIS_SCHEMA}"
    ),
}


class MissingColumnError(ValueError):
    """The input is missing a required column."""


class BadInputError(ValueError):
    """The input has an invalid layout, or a value or line that strict mode rejects."""


def require_names(available: Collection[str | None], required: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any ``required`` names that are not in ``available``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(f"The input lacks the columns: {', '.join(missing)}")


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` unless ``df`` has all the ``required`` columns."""
    require_names(df.columns, required)
