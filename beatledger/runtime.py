"""Utilities for the Spark session, shared storage and concurrent Spark actions."""

import os
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from beatledger import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the cluster configuration.

    The jobs rely on adaptive query execution to coalesce small shuffle partitions and split
    skewed join partitions. Streaming and iterative jobs need a larger codegen cache than the
    default. No job adds custom classes or uses the Spark UI, so artifact isolation and
    formatted plan descriptions are disabled to reduce per-query overhead.
    """
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@cache
def _require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if executors cannot see a probe file that the driver writes to a ``file:`` folder."""
    local_path = files.to_local_path(spark, folder)
    if local_path is None:
        return
    probe = f"probe-{uuid.uuid4().hex}"
    files.create_marker(spark, f"{folder}/{probe}")

    def emit_if_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch for batch in batches if not os.path.exists(f"{local_path}/{probe}")
        )

    cores = spark.sparkContext.defaultParallelism
    if (
        spark.range(cores, numPartitions=cores)
        .mapInArrow(emit_if_missing, "id long")
        .count()
    ):
        raise RuntimeError(
            f"{SHARED_FOLDER_SETTING} is {folder}, which the executors cannot see"
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss.

    If none is configured, fall back to a temporary folder in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        if not is_single_machine(spark):
            _require_shared_storage(spark, folder)
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatledger-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and order.

    Used on aggregates that feed several branches. Each branch would otherwise rescan the
    incidents, as would a cached DataFrame after executor loss.
    """
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def with_fixed_partitions(rows: DataFrame) -> DataFrame:
    """Pin a scan's current file partitioning without persisting any rows.

    Spark replans file splits for each query, and they change when the cluster scales up or
    down. A lost partition is reread from the source.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def observed(rows: DataFrame, observation: Observation, metric: Column) -> DataFrame:
    """Apply ``rows.observe`` in a cloned session with the same configuration.

    In Spark 4.1 an observation makes its session unserializable, along with any fitted model
    that references the session.
    """
    spark = rows.sparkSession
    clone = spark._jsparkSession.cloneSession()
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        clone, rows._jdf.logicalPlan()
    )
    return DataFrame(jdf, spark).observe(observation, metric)


def get_job_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path of ``name`` under ``output``, which defaults to a unique shared folder."""
    root = output or f"{get_shared_folder(spark)}/beatledger-{uuid.uuid4().hex}"
    return f"{root.rstrip('/')}/{name}"


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that call them.

    Executors then need NumPy and PyArrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
