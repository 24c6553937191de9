"""Merge-on-read Parquet tables with upsert support."""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatledger import files
from beatledger.operators.joins import join_null_safe, lookup_side
from beatledger.operators.ranking import latest_per_key
from beatledger.runtime import materialize
from beatledger.versions import list_versions, get_current_version, publish

TOMBSTONE_COLUMN = "_removed"

_SEQUENCE_COLUMN = "_sequence"
_PARTITION_COLUMN = "part"
_STATE_FILE = "_STATE"
_ID_RANGE_BITS = 22
_NUM_ID_PARTITIONS = 1_024


def id_range_partition(record_id: Column) -> Column:
    """Assign mostly increasing ids to partitions round-robin, in ranges of about four million."""
    return F.pmod(F.shiftright(record_id, _ID_RANGE_BITS), F.lit(_NUM_ID_PARTITIONS))


@dataclass(frozen=True)
class _TableState:
    """Table metadata as of a version. ``layers`` maps partitions to version names, oldest first."""

    sequence: int = 0
    batch_id: int | None = None
    origin: str | None = None
    layers: dict[str, list[str]] = field(default_factory=dict)


class KeyedTable:
    """A Parquet table with one row per key and atomic upserts.

    ``partition_expr`` is a non-null, low-cardinality integer derived from the keys, such as a year.
    An upsert appends a delta layer to each affected partition. Once a partition has more than
    ``max_pending`` layers, its next upsert compacts them into one. Other partitions are not read.

    A write may include a streaming batch id. The table skips a replay of the last committed
    batch, which makes writes idempotent across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
        max_pending: int = 8,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.part = (F.lit(0) if partition_expr is None else partition_expr).cast(
            "long"
        )
        self.max_pending = max_pending

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return get_current_version(self.spark, self.folder) is not None

    def origin(self) -> str | None:
        """Return the source identifier last recorded by the writer."""
        return self._state().origin

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.select(self.part).distinct().collect()}

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read a snapshot of some or all partitions; later writes do not change the result.

        ``key_filter`` may filter rows by key and is applied before the layers are merged.
        """
        layer_paths = {
            partition: [
                f"{self.folder}/{name}/{_PARTITION_COLUMN}={partition}"
                for name in versions
            ]
            for partition, versions in self._state().layers.items()
            if partitions is None or int(partition) in partitions
        }
        base = key_filter(
            self._scan(paths[0] for paths in layer_paths.values())
        ).select(self.schema.names)
        delta_paths = [path for paths in layer_paths.values() for path in paths[1:]]
        if not delta_paths:
            return base
        changes = key_filter(self._scan(delta_paths))
        unchanged = join_null_safe(
            base, changes.select(self.keys), self.keys, "left_anti"
        )
        if max(map(len, layer_paths.values())) > 2:
            changes = latest_per_key(changes, self.keys, _SEQUENCE_COLUMN)
        return unchanged.unionByName(
            changes.where(~F.col(TOMBSTONE_COLUMN)).select(base.columns)
        )

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read stored rows matching the keys in ``rows``. Small batches do not shuffle the table.

        Files are sorted, so a range filter on the first key also skips data within a partition.
        """
        if not self.exists():
            return self.read()
        keys_df = lookup_side(rows.select(self.keys).distinct())
        first_key = F.col(self.keys[0])
        partitions, *bounds = keys_df.agg(
            F.collect_set(self.part), F.min(first_key), F.max(first_key)
        ).first()
        in_range = first_key.between(*bounds)
        return self.read(
            partitions, lambda df: df.where(in_range).join(keys_df, self.keys, "semi")
        )

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, origin: str | None = None
    ) -> None:
        """Replace the entire contents of the table with ``rows``."""
        if not self._has_taken(batch_id):
            self._publish(
                rows.withColumn(TOMBSTONE_COLUMN, F.lit(False)), {}, batch_id, origin
            )

    def upsert(
        self, changes: DataFrame, batch_id: int | None = None, origin: str | None = None
    ) -> None:
        """Insert or update one row per key, or delete it where ``TOMBSTONE_COLUMN`` is true."""
        if self._has_taken(batch_id):
            return
        state = self._state()
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes.columns
            else F.lit(False)
        )
        changes = changes.select(*self.schema.names, is_deleted.alias(TOMBSTONE_COLUMN))
        to_compact = {
            int(partition)
            for partition, versions in state.layers.items()
            if len(versions) > self.max_pending
        }
        if to_compact:
            changes = materialize(changes)
            to_compact &= self.parts_of(changes)
            unchanged = join_null_safe(
                self.read(to_compact), changes.select(self.keys), self.keys, "left_anti"
            )
            changes = changes.unionByName(
                unchanged.withColumn(TOMBSTONE_COLUMN, F.lit(False))
            )
        retained_layers = {
            partition: versions
            for partition, versions in state.layers.items()
            if int(partition) not in to_compact
        }
        rows = changes.where(
            ~F.col(TOMBSTONE_COLUMN) | self.part.isin(*map(int, retained_layers))
        )
        self._publish(rows, retained_layers, batch_id, origin or state.origin)

    def superseded_paths(self) -> list[str]:
        """List version paths that no new reader needs, for the cluster's retention job to delete."""
        current = get_current_version(self.spark, self.folder)
        layers = self._state().layers.values()
        active_paths = {
            f"{self.folder}/{name}" for versions in layers for name in versions
        }
        return [
            version.path
            for version in list_versions(self.spark, self.folder)
            if current
            and version.number < current.number
            and version.path not in active_paths
        ]

    def _state(self) -> _TableState:
        current = get_current_version(self.spark, self.folder)
        if current is None:
            return _TableState()
        return _TableState(
            **json.loads(
                files.read_text_file(self.spark, f"{current.path}/{_STATE_FILE}")
            )
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        file_schema = (
            StructType(list(self.schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(_SEQUENCE_COLUMN, "integer")
        )
        return self.spark.read.schema(file_schema).parquet(*paths)

    def _has_taken(self, batch_id: int | None) -> bool:
        return batch_id is not None and self._state().batch_id == batch_id

    def _publish(
        self,
        rows: DataFrame,
        retained_layers: dict[str, list[str]],
        batch_id: int | None,
        origin: str | None,
    ) -> None:
        """Commit ``rows`` as a new layer on top of ``retained_layers``."""
        sequence = self._state().sequence + 1
        output_df = rows.select(
            *self.schema.names,
            TOMBSTONE_COLUMN,
            F.lit(sequence).alias(_SEQUENCE_COLUMN),
            self.part.alias(_PARTITION_COLUMN),
        )
        sorted_df = output_df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
            _PARTITION_COLUMN, *self.keys
        )

        def write_version(path: str) -> None:
            sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
            layers = dict(retained_layers)
            for entry in files.list_directory(self.spark, path):
                if partition := entry.partition(f"{_PARTITION_COLUMN}=")[2]:
                    layers[partition] = [
                        *retained_layers.get(partition, []),
                        PurePosixPath(path).name,
                    ]
            state = _TableState(sequence, batch_id, origin, layers)
            files.write_text_file(
                self.spark, f"{path}/{_STATE_FILE}", json.dumps(asdict(state))
            )

        publish(
            self.spark,
            self.folder,
            write_version,
            "changes" if retained_layers else "full",
        )
