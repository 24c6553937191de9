"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatledger.crosscheck import get_equivalent_sql

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row salt size tokens digest node first start end part block words hash item label "
    "draw section spans kept ranges rest guess n number copy id rank segment shift a.b"
).split()


def generate_text(seed, n_words, syllables="ka lo mi su ne ta ri po ve da"):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    """Add columns whose names conflict with the operators' internal columns."""
    extra_columns = [
        f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def assert_conflicts_preserved(rows, but=()):
    """Assert that collected rows retain the values added by ``with_conflicting_columns``."""
    assert {
        row[name] for row in rows for name in CONFLICTING_COLUMNS if name not in but
    } == {"mine"}


def run_reference_sql(job, folder):
    """Run a job's reference SQL on a data folder in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(get_equivalent_sql(job)).to_arrow_table()
