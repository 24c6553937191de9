"""Helpers for building small input tables and comparing results. All test data is synthetic."""

import csv
import io
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatledger.crosscheck import get_equivalent_sql
from beatledger.schema import EXPORT_FIELDS

HEADER = (
    "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,"
    "Domestic,Beat,District,Ward,Community Area,Class Code,X Coordinate,Y Coordinate,Year,"
    "Updated On"
)

# Force multiple partitions and shuffle joins so that small inputs execute like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}

_STRING_TYPE = pa.string()
_INCIDENT_FIELDS = [
    ("incident_id", pa.int64()),
    *((name, _STRING_TYPE) for name in EXPORT_FIELDS[1:]),
]
SCHEMAS = {
    "incidents": _INCIDENT_FIELDS,
    "incident_lines": [
        ("line_id", pa.int64()),
        ("file_name", _STRING_TYPE),
        ("line_text", _STRING_TYPE),
    ],
    "incident_revisions": [
        ("revision_id", pa.int64()),
        ("change_kind", _STRING_TYPE),
        ("received_at", pa.timestamp("us")),
        *_INCIDENT_FIELDS,
    ],
    "offence_codes": [("iucr", _STRING_TYPE), ("primary_type", _STRING_TYPE)],
    "beats": [
        ("beat", _STRING_TYPE),
        ("district", _STRING_TYPE),
        ("residents", pa.int32()),
    ],
    "beat_borders": [("beat", _STRING_TYPE), ("neighbour", _STRING_TYPE)],
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def format_export_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the 12-hour format used by the export files."""
    am_pm = "AM" if timestamp.hour < 12 else "PM"
    return f"{timestamp:%m/%d}/{timestamp.year:04d} {timestamp:%I:%M:%S} {am_pm}"


def incident(incident_id, when="2018-06-04 10:00", **fields):
    """Build an incident record at the ISO timestamp ``when``; ``fields`` overrides the defaults."""
    timestamp = datetime.fromisoformat(str(when))
    return {
        "incident_id": incident_id,
        "case_number": f"C{incident_id}",
        "date_text": format_export_timestamp(timestamp),
        "block": "001XX N OAK ST",
        "iucr": "9001",
        "arrest": "false",
        "beat": "0111",
        "ward": "1",
        "year_text": str(timestamp.year),
        **fields,
    }


def make_revision(revision_id, change_kind, record, received="2020-06-01"):
    """Build a revision row from ``record``. A withdrawal keeps only the record's incident ID."""
    fields = (
        {"incident_id": record["incident_id"]} if change_kind == "withdraw" else record
    )
    received_at = datetime.fromisoformat(str(received))
    return {
        "revision_id": revision_id,
        "change_kind": change_kind,
        "received_at": received_at,
        **fields,
    }


def to_csv_line(record, quoting=csv.QUOTE_MINIMAL):
    """Serialize a record as one CSV line in export column order."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        record.get(name) for name in EXPORT_FIELDS
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_line_rows(**files):
    """Build ``incident_lines`` rows from a mapping of file name to lines."""
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    return [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in enumerate(file_lines, 1)
    ]


def append_table_file(folder, table_name, rows):
    """Append rows to a table in a data folder as a new Parquet part file."""
    table_path = Path(folder, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):05d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), part_path
    )


def write_tables(folder, **tables):
    """Write a data folder, splitting each table's rows round-robin across up to three files."""
    for table_name in SCHEMAS:
        rows = list(tables.get(table_name, []))
        for offset in range(min(len(rows), 3) or 1):
            append_table_file(folder, table_name, rows[offset::3])
    return str(folder)


def read_rows(folder, table_name):
    """Read a table from a data folder as a list of dictionaries."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, query) -> pa.Table:
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{folder}/{table_name}.parquet")
            )
        return connection.sql(query).to_arrow_table()


def expected_rows(job, folder):
    """Run an exact job's equivalent SQL and return the expected rows as a pandas DataFrame."""
    return run_sql(folder, get_equivalent_sql(job)).to_pandas()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows(actual, expected):
    """Assert that rows match in any order, comparing floats to about nine digits."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=2e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def assert_same_table(actual, expected: pa.Table):
    """Assert that column names, column types and rows all match."""
    actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)
