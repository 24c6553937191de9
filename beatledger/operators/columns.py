"""Helpers for adding columns and building small DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column so that later filters do not re-evaluate it.

    Spark inlines a column's expression into every filter on it, which doubles the cost of
    parsing. It does not do so for a generator's output. Filters on other columns are still
    pushed down to the scan, and the step stays inside whole-stage code generation.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def build_cartesian_product(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Return one row per combination of a few dimension values, as a report's fixed row set."""
    df = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df.select(*dimensions)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
