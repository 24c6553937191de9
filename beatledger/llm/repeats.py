"""Exact substring deduplication: remove long repeated byte strings using a suffix array.

``anchors`` filters out known duplicates and text that cannot repeat, ``suffixes`` sorts the
remaining suffixes, and this module maps adjacent matches to byte ranges to remove.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from beatledger.llm.anchors import (
    KNOWN_DUPLICATE,
    find_candidate_passages,
    find_shared_ranges,
)
from beatledger.llm.arrays import (
    merge_ranges,
    pack_arrays,
    segment_positions,
    unpack_arrays,
)
from beatledger.llm.batches import iter_rows, get_string_buffers
from beatledger.llm.documents import KEY_TYPE, make_key_array, keyed, unnest_rows
from beatledger.llm.scratch import CheckpointStore
from beatledger.llm.suffixes import BLOCK_SCHEMA, SuffixSort, make_block_row
from beatledger.runtime import run_concurrently, register_module_by_value

register_module_by_value(__name__)

_SPAN_COLUMNS = ["key", "start", "end"]
_SPAN_SCHEMA = f"key {KEY_TYPE}, start long, end long"
_REMAINDER_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _build_block(length: int, passages: pa.Table) -> pa.Table:
    """Concatenate passages into one suffix sort block, recording each one's source location."""
    offsets, data = get_string_buffers(passages["content"].combine_chunks())
    sizes = np.diff(offsets)
    is_window_start = segment_positions(sizes) <= np.repeat(sizes - length, sizes)
    row = make_block_row(
        passages["block"][0].as_py(), data.astype(np.int16) + 1, is_window_start
    )
    origins = pack_arrays(
        offsets, *(passages[name].to_numpy() for name in ("id", "hash", "start"))
    )
    return pa.Table.from_batches([row.append_column("origins", pa.array([origins]))])


def _to_document_ranges(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each block's repeated windows to byte ranges in the source documents."""
    for origins, packed_windows in iter_rows(batches):
        offsets, ids, hashes, starts = unpack_arrays(origins)
        [windows] = unpack_arrays(packed_windows)
        passage_idx = np.searchsorted(offsets, windows, "right") - 1
        first, last = merge_ranges(passage_idx, windows, windows + length)
        passage_idx = passage_idx[first]
        shift = starts[passage_idx] - offsets[passage_idx]
        keys = make_key_array(ids[passage_idx], hashes[passage_idx])
        ranges = [windows[first] + shift, windows[last] + length + shift]
        yield pa.record_batch([keys, *ranges], _SPAN_COLUMNS)


def _find_repeats_by_suffix_sort(
    passages: DataFrame, n_bytes: int, length: int, block_bytes: int
) -> DataFrame:
    """Suffix-sort passages totalling ``n_bytes`` and return their repeated ranges."""
    checkpoints = CheckpointStore(passages.sparkSession)
    n_blocks = math.ceil(n_bytes / block_bytes)
    bucketed = passages.withColumn(
        "block", F.pmod(F.xxhash64("id", "hash", "start"), F.lit(n_blocks))
    )

    def concat_passages(group: pa.Table) -> pa.Table:
        return _build_block(length, group)

    packed = bucketed.groupBy("block").applyInArrow(
        concat_passages, f"{BLOCK_SCHEMA}, origins binary"
    )
    blocks = checkpoints.store(packed)
    repeats = SuffixSort(checkpoints, n_blocks, n_bytes).repeated_windows(
        blocks.drop("origins"), length
    )
    joined = blocks.drop("packed").join(repeats.hint("merge"), "block").drop("block")
    spans = checkpoints.store(
        joined.mapInArrow(partial(_to_document_ranges, length), _SPAN_SCHEMA)
    )
    checkpoints.discard(blocks, repeats)
    return spans


def _trim_passages(passages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Slice passages to the given ranges, returning one passage per range."""
    offset = F.col("skipped")
    content = F.substring(
        "content", (offset + 1).cast("int"), F.col("size").cast("int")
    )
    return passages.join(ranges.hint("merge"), "number").select(
        "id", "hash", (F.col("start") + offset).alias("start"), content.alias("content")
    )


def _find_repeated_ranges(
    documents: DataFrame, length: int, block_bytes: int, part_bytes: int
) -> DataFrame:
    """Return ``key, start, end`` ranges covering all repeated windows. Ranges may overlap."""
    spark = documents.sparkSession
    checkpoints = CheckpointStore(spark)
    candidates = checkpoints.store(
        find_candidate_passages(documents, length, part_bytes)
    )
    sortable = candidates.where(F.col("part") != KNOWN_DUPLICATE)
    texts = keyed(documents).select(
        "key", F.col("row.text").cast("binary").alias("text")
    )
    size = F.col("end") - F.col("start")
    content = F.substring("text", (F.col("start") + 1).cast("int"), size.cast("int"))
    joined = texts.join(sortable, "key")
    excerpts = joined.select("part", "key.*", "start", content.alias("content"))
    sorted_by_part = excerpts.sortWithinPartitions("part")
    passages = checkpoints.store(
        sorted_by_part.withColumn("number", F.monotonically_increasing_id())
    )

    def find_repeats_in_part(part: Row) -> DataFrame:
        part_passages = passages.where(F.col("part") == part.part)
        shared_ranges = checkpoints.store(
            find_shared_ranges(part_passages, part.n_bytes, length)
        )
        n_bytes = shared_ranges.agg(F.sum("size")).first()[0] or 1
        spans = _find_repeats_by_suffix_sort(
            _trim_passages(part_passages, shared_ranges), n_bytes, length, block_bytes
        )
        checkpoints.discard(shared_ranges)
        return spans

    parts = (
        passages.groupBy("part")
        .agg(F.sum(F.length("content")).alias("n_bytes"))
        .collect()
    )
    part_spans = run_concurrently(spark, find_repeats_in_part, parts)
    checkpoints.discard(passages)
    known_duplicates = candidates.where(F.col("part") == KNOWN_DUPLICATE).select(
        _SPAN_COLUMNS
    )
    return reduce(DataFrame.unionByName, part_spans, known_duplicates)


def _compute_remainders(
    drop_partial_chars: bool, texts: pa.Array, ranges: pa.Array
) -> pa.Array:
    all_spans, remainders = [], []
    for text, text_ranges in zip(texts, ranges):
        spans = []
        for start, end in sorted(
            (r["start"], r["end"]) for r in text_ranges.as_py() or ()
        ):
            if spans and start <= spans[-1][1]:
                start, end = spans[-1][0], max(end, spans.pop()[1])
            spans.append((start, end))
        data = text.as_py() or b""
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        segments = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        if drop_partial_chars:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        all_spans.append(spans)
        remainders.append(b"".join(segments))
    columns = [pa.array(all_spans, _SPAN_LIST_TYPE), pa.array(remainders, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _remove_ranges(
    documents: DataFrame, ranges: DataFrame, drop_partial_chars: bool
) -> DataFrame:
    """Remove ``ranges`` and return ``row, spans, kept``. Only affected texts are sent to Python."""

    @F.arrow_udf(_REMAINDER_SCHEMA)
    def remainder_udf(texts: pa.Array, text_ranges: pa.Array) -> pa.Array:
        return _compute_remainders(drop_partial_chars, texts, text_ranges)

    ranges_by_key = ranges.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    data = F.coalesce("row.text", F.lit("")).cast("binary")
    has_ranges = F.isnotnull("ranges")
    joined = keyed(documents).join(ranges_by_key, "key", "left")
    return joined.withColumn(
        "rest", remainder_udf(F.when(has_ranges, data), "ranges")
    ).select(
        "row",
        "rest.spans",
        F.when(has_ranges, F.col("rest.kept")).otherwise(data).alias("kept"),
    )


def find_repeats(
    documents: DataFrame,
    length: int = 200,
    block_bytes: int = 1 << 19,
    part_bytes: int = 32 << 30,
) -> DataFrame:
    """Add or replace ``spans`` (maximal repeated byte ranges) and ``kept`` (the remaining bytes).

    A byte is repeated if it lies in a ``length``-byte substring that also occurs at another
    position in the same or any other document. Occurrences may overlap but never cross document
    boundaries. All occurrences are removed, so no tie-breaking is needed. Duplicate rows count
    as repeats of each other. Null texts are treated as empty, null ids are allowed, long texts
    are not truncated, and other columns pass through. Empty input returns no rows.

    Each task sorts about ``block_bytes`` suffixes. Each sort covers ``part_bytes`` of the corpus,
    which bounds its number of splitters. Neither setting changes the result.
    """
    ranges = _find_repeated_ranges(documents, length, block_bytes, part_bytes)
    return unnest_rows(
        _remove_ranges(documents, ranges, False),
        spans=F.col("spans"),
        kept=F.col("kept"),
    )


def remove_repeats(
    documents: DataFrame,
    length: int = 200,
    block_bytes: int = 1 << 19,
    part_bytes: int = 32 << 30,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats``, keeping the input columns.

    Multi-byte characters split by a span are removed entirely, and documents left with only
    whitespace are dropped. Documents without repeats, including null texts, are unchanged.
    """
    df = _remove_ranges(
        documents,
        _find_repeated_ranges(documents, length, block_bytes, part_bytes),
        True,
    )
    is_unchanged = F.size("spans") == 0
    remainder = F.col("kept").cast("string")
    # Explode instead of filtering so Spark does not evaluate the UDF again for the predicate.
    text = F.when(is_unchanged, F.array("row.text")).when(
        remainder.rlike(r"\S"), F.array(remainder)
    )
    return unnest_rows(df.withColumn("text", F.explode(text)), text=F.col("text"))
