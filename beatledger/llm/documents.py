"""Shared helpers for document tables, which have an integer ``doc_id`` and a ``text`` column.

Neither column has to be unique or non-null. Input columns are nested in a struct during
processing to avoid name collisions with an operator's intermediate columns.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.batches import iter_text_slices
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

MISSING_ID = 2**63 - 1
KEY_TYPE = "struct<id: long, hash: long>"


class TextBlock(NamedTuple):
    """A batch of complete texts processed by one task, with the id and hash of each key."""

    number: int
    ids: np.ndarray
    hashes: np.ndarray
    texts: pa.Array


def keyed(documents: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct and add a composite ``key``.

    Rows with the same id and text share a key. Null ids sort last.
    """
    doc_id = F.col("doc_id").cast("long")
    key = F.struct(
        F.coalesce(doc_id, F.lit(MISSING_ID)).alias("id"),
        F.xxhash64(doc_id.isNull(), "text").alias("hash"),
    )
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def make_key_array(ids: np.ndarray, hashes: np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array of document keys from ids and hashes."""
    return pa.StructArray.from_arrays([pa.array(ids), pa.array(hashes)], ["id", "hash"])


def unnest_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    new_cols = {name: column.alias(name) for name, column in result_cols.items()}
    field_names = rows.schema["row"].dataType.names
    row_cols = [
        new_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in field_names
    ]
    return rows.select(*row_cols, *new_cols.values())


def sanitize_utf8(text: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction for exact integer comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def map_text_blocks(
    documents: DataFrame,
    block_fn: Callable[[TextBlock], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``block_fn`` to uniquely numbered blocks of about ``block_bytes`` of text.

    Null texts are treated as empty. Each partition is sorted first, so a task retried after
    executor loss produces the same blocks with the same numbers.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_number = TaskContext.get().partitionId() << 32
        blocks = (
            batch[span]
            for batch in batches
            for span in iter_text_slices(batch["text"], block_bytes)
        )
        for block_number, block in enumerate(blocks, first_block_number):
            ids, hashes, texts = block.columns
            yield block_fn(
                TextBlock(block_number, ids.to_numpy(), hashes.to_numpy(), texts)
            )

    texts = keyed(documents).select(
        "key.*", F.coalesce("row.text", F.lit("")).alias("text")
    )
    return texts.sortWithinPartitions("id", "hash").mapInArrow(
        process_partition, schema
    )
