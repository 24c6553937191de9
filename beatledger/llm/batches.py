"""Arrow batches inside tasks: slices of bounded size, raw bytes and plain rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

_OUTPUT_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 128


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets from 0 and the joined bytes of non-null texts, without copying the bytes."""
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def iter_bounded_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Cut the items between ``offsets`` into runs within ``size``; a larger item stands alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut non-null texts into runs within ``max_bytes``, where even an empty one takes room."""
    offsets = get_string_buffers(texts)[0]
    return iter_bounded_slices(
        offsets + _ROW_OVERHEAD_BYTES * np.arange(len(offsets)), max_bytes
    )


def flatten_words(split: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The non-empty words of split texts in order, preceded by the index of each one's text."""
    words = split.flatten()
    present = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(split).filter(present).to_numpy(), words.filter(
        present
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as Python values, converted one at a time because each may be large."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += _ROW_OVERHEAD_BYTES + sum(
            len(v) for v in row if isinstance(v, (str, bytes))
        )
        if size >= _OUTPUT_BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)


def map_partition_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass each partition through a generator of tuples, moving bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: _to_record_batches(function(iter_rows(batches)), arrow_schema),
        schema,
    )
