"""Checkpoint intermediate DataFrames to shared storage so they survive executor loss."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatledger import files
from beatledger.runtime import get_job_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can hold megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_active_writers: Counter[SparkSession] = Counter()
_active_writers_lock = threading.Lock()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at garbage collection.

    The setting stays enabled while any thread is writing. A value already set on the session
    is left unchanged.
    """
    with _active_writers_lock:
        manages_conf = (
            spark in _active_writers
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_conf:
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            if manages_conf:
                _active_writers[spark] -= 1
            if manages_conf and not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


class CheckpointStore:
    """A new directory of Parquet checkpoints that truncate lineage between an operator's steps."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = get_job_folder(spark, None, "scratch")
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to shared storage and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _eager_shuffle_cleanup(self._spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        checkpoint = self._spark.read.schema(df.schema).parquet(path)
        self._paths[checkpoint] = path
        return checkpoint

    def discard(self, *checkpoints: DataFrame) -> None:
        """Delete checkpoints returned by ``store``. They must not be read afterwards."""
        for checkpoint in checkpoints:
            fs, path = files.resolve_hadoop_path(
                self._spark, self._paths.pop(checkpoint)
            )
            fs.delete(path, True)
