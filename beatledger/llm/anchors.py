"""Lossless prefilter that selects the passages a duplicate substring search needs to sort.

A window's anchor is its minimizer: the k-gram with the smallest hash, where k is two thirds of the
window length. Identical windows therefore have identical anchors. Consecutive windows with the same
anchor form a chunk. Corpus-wide anchor and chunk counts show what the suffix sort can skip:

- all but one copy of a duplicated chunk, whose windows are known duplicates;
- a chunk whose anchor appears in no other chunk, since its windows can have no further matches.

Many of the remaining windows extend past the end of a duplicate, or share a substring that is too
short. A second pass, with anchors nearly as long as a window, filters out most of those. It yields
several times as many chunks per byte, so it is only worth running on the remaining passages.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatledger.llm.arrays import (
    SubstringHasher,
    distinct_rows,
    merge_ranges,
    run_offsets,
    mix64,
    composite_sort_key,
)
from beatledger.llm.batches import get_string_buffers
from beatledger.llm.documents import (
    KEY_TYPE,
    TextBlock,
    make_key_array,
    map_text_blocks,
    total_text_bytes,
)
from beatledger.llm.parcels import MESSAGE_SCHEMA, encode_requests, exchange_requests
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

KNOWN_DUPLICATE = -1

_PASSAGE_SCHEMA = f"key {KEY_TYPE}, start long, end long, part long"
_SHARED_RANGE_SCHEMA = "number long, skipped long, size long"
# Divisors for the two passes: an anchor is ``length // divisor`` bytes shorter than its window.
_COARSE, _FINE = 3, 16
# Approximate cost of sorting one window, measured in bytes that do not start a window.
_BYTES_PER_WINDOW = 4
_WINDOWS_PER_BATCH = 1 << 16
_CHUNKS_PER_BLOCK = 100_000
_MAX_BLOCK_BYTES = 8 << 20
_BLOCKS_PER_REDUCER = 2
_REQUEST_WIDTHS = (8, 4)
_RESPONSE_WIDTH = 6
_POSITION_MASK = np.uint64(2**24 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _pieces(
    offsets: np.ndarray, data: np.ndarray, length: int, divisor: int
) -> Iterator[list[np.ndarray]]:
    """Yield chunk starts, ends, anchor hashes and chunk hashes in cache-sized batches."""
    anchor_length = length - length // divisor
    yield [np.zeros(0, np.int64)] * 4
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        batch = data[base : base + _WINDOWS_PER_BATCH + length - 1]
        hasher = SubstringHasher(batch)
        kgram_hashes = hasher.of(
            slice(len(batch) - anchor_length + 1), slice(anchor_length, None)
        )
        tagged = (kgram_hashes & ~_POSITION_MASK) | np.arange(
            len(kgram_hashes), dtype=np.uint64
        )
        anchor_pos = (
            _sliding_minimum(tagged, length - anchor_length + 1) & _POSITION_MASK
        ).view(np.int64)
        first, last = np.searchsorted(offsets, [base, base + len(batch)])
        for boundary in (offsets[first:last] - base).tolist():
            anchor_pos[max(0, boundary - length + 1) : boundary] = -1
        runs = run_offsets(anchor_pos)
        is_valid = anchor_pos[runs[:-1]] >= 0
        starts = runs[:-1][is_valid]
        ends = runs[1:][is_valid] + length - 1
        hashes = kgram_hashes[anchor_pos[starts]], hasher.of(starts, ends)
        yield [
            base + starts,
            base + ends,
            *(values.view(np.int64) for values in hashes),
        ]


def _split_anchored_chunks(
    block: TextBlock, length: int, divisor: int
) -> list[np.ndarray]:
    """Return each chunk's anchor hash, chunk hash, text index, delta-encoded start and size."""
    offsets, data = get_string_buffers(block.texts)
    chunks = _pieces(offsets, data, length, divisor)
    starts, ends, anchors, chunk_hashes = map(np.concatenate, zip(*chunks))
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    return [
        anchors,
        chunk_hashes,
        text_idx,
        np.diff(starts - offsets[text_idx], prepend=0),
        ends - starts,
    ]


def _reach(ends: np.ndarray, length: int) -> np.ndarray:
    """Return the largest start at which the next chunk is cheaper to merge than to sort separately.

    Merged chunks share their overlapping bytes, but the windows between them must be sorted too.
    """
    return ends - length + 1 + length // _BYTES_PER_WINDOW


def _plan_partitions(n_bytes: int, length: int, divisor: int) -> tuple[int, int]:
    """Return the block size in bytes and the number of reducers (key owners)."""
    # The anchor changes about twice every ``length / divisor`` bytes (window minus anchor length).
    block_bytes = min(
        _CHUNKS_PER_BLOCK * math.ceil(length / (2 * divisor)), _MAX_BLOCK_BYTES
    )
    return block_bytes, math.ceil(n_bytes / block_bytes / _BLOCKS_PER_REDUCER)


def _build_count_request(
    length: int, n_owners: int, n_parts: int, block: TextBlock
) -> pa.RecordBatch:
    """Build requests for the global counts of the block's anchors and chunks."""
    anchors, chunk_hashes, text_idx, *extents = _split_anchored_chunks(
        block, length, _COARSE
    )
    keys = np.concatenate([anchors, ~chunk_hashes])
    # Include the anchor in a chunk's partition key, so the hash collision probability
    # depends on the size of a reducer's partition rather than the size of the corpus.
    reducer_ids = (
        mix64(np.concatenate([anchors, anchors + chunk_hashes])) % n_owners
    ).view(np.int64)
    first_idx, inverse = distinct_rows(reducer_ids, keys)
    part_ids = (mix64(~anchors) % n_parts).view(np.int64)
    memo = [block.ids, block.hashes, inverse, text_idx, part_ids, *extents]
    requests = [keys[first_idx], np.bincount(inverse)]
    return encode_requests(
        block.number, reducer_ids[first_idx], requests, _REQUEST_WIDTHS, memo
    )


def _aggregate_key_counts(
    owner: int, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum counts by key, encoded as ``2 * total`` with the low bit set for a key's first block."""
    first_idx, inverse = distinct_rows(keys)
    answers = 2 * np.bincount(inverse, counts).astype(np.int64)[inverse]
    answers[first_idx] += 1
    return answers


def _build_passages(
    length: int, block: int, answers: np.ndarray, *memo: np.ndarray
) -> pa.RecordBatch:
    """Merge duplicate chunks and sort candidates into separate passages of bounded length."""
    ids, hashes, inverse, text_idx, part_ids, start_deltas, sizes = memo
    starts = np.cumsum(start_deltas)
    totals, is_first_block = np.divmod(answers, 2)
    anchor_key_idx, chunk_key_idx = np.split(inverse, 2)
    duplicates = np.flatnonzero(totals[chunk_key_idx] > 1)
    first_idx = distinct_rows(chunk_key_idx)[0]
    is_candidate = (is_first_block[chunk_key_idx] == 1) & (
        totals[anchor_key_idx] > totals[chunk_key_idx]
    )
    candidates = first_idx[is_candidate[first_idx]]
    candidates = candidates[np.lexsort([candidates, part_ids[candidates]])]
    selected = np.concatenate([duplicates, candidates])
    part_ids = np.concatenate(
        [np.full(len(duplicates), KNOWN_DUPLICATE), part_ids[candidates]]
    )
    text_idx, starts, ends = (
        text_idx[selected],
        starts[selected],
        (starts + sizes)[selected],
    )
    merge_limits = np.where(part_ids == KNOWN_DUPLICATE, ends, _reach(ends, length))
    first, last = merge_ranges(
        composite_sort_key(part_ids, text_idx, starts // _WINDOWS_PER_BATCH),
        starts,
        merge_limits,
    )
    keys = make_key_array(ids[text_idx[first]], hashes[text_idx[first]])
    columns = [keys, starts[first], ends[last], part_ids[first]]
    return pa.record_batch(columns, ["key", "start", "end", "part"])


def find_candidate_passages(
    documents_df: DataFrame, length: int, part_bytes: int
) -> DataFrame:
    """Return ``key, start, end, part`` byte ranges covering every duplicate window of ``length``.

    ``part`` is ``KNOWN_DUPLICATE`` for ranges known to be fully duplicated. Other ranges are
    partitioned by anchor, one part per ``part_bytes`` of corpus, so identical windows share a part.
    """
    n_bytes = max(1, total_text_bytes(documents_df))
    block_bytes, n_owners = _plan_partitions(n_bytes, length, _COARSE)
    build_request = partial(
        _build_count_request, length, n_owners, math.ceil(n_bytes / part_bytes)
    )
    requests_df = map_text_blocks(
        documents_df, build_request, MESSAGE_SCHEMA, block_bytes
    )
    build_result = partial(_build_passages, length)
    return exchange_requests(
        requests_df,
        _REQUEST_WIDTHS,
        _aggregate_key_counts,
        _RESPONSE_WIDTH,
        build_result,
        _PASSAGE_SCHEMA,
    )


def _build_long_anchor_request(
    length: int, n_owners: int, block: TextBlock
) -> pa.RecordBatch:
    """Build requests for the global counts of the block's long anchors."""
    anchors, _, *extents = _split_anchored_chunks(block, length, _FINE)
    reducer_ids = (mix64(anchors) % n_owners).view(np.int64)
    first_idx, inverse = distinct_rows(reducer_ids, anchors)
    requests = [anchors[first_idx], np.bincount(inverse)]
    memo = [block.ids, inverse, *extents]
    return encode_requests(
        block.number, reducer_ids[first_idx], requests, _REQUEST_WIDTHS, memo
    )


def _stretches(
    length: int, block: int, answers: np.ndarray, *memo: np.ndarray
) -> pa.RecordBatch:
    """Merge chunks whose anchor occurs more than once into byte ranges."""
    ids, inverse, text_idx, start_deltas, sizes = memo
    is_shared = answers[inverse] // 2 > 1
    text_idx = text_idx[is_shared]
    starts = np.cumsum(start_deltas)[is_shared]
    ends = starts + sizes[is_shared]
    first, last = merge_ranges(text_idx, starts, _reach(ends, length))
    columns = [ids[text_idx[first]], starts[first], ends[last] - starts[first]]
    return pa.record_batch(columns, ["number", "skipped", "size"])


def find_shared_ranges(passages_df: DataFrame, n_bytes: int, length: int) -> DataFrame:
    """Return ``number, skipped, size`` ranges covering every window duplicated among the passages.

    Passages must have a unique ``number``, and ``n_bytes`` is their total ``content`` size. No
    window appears in two ranges. The ranges are only candidates; the sort confirms duplicates.
    """
    block_bytes, n_owners = _plan_partitions(n_bytes, length, _FINE)
    build_request = partial(_build_long_anchor_request, length, n_owners)
    texts_df = passages_df.select("number", passages_df["content"].cast("string")).toDF(
        "doc_id", "text"
    )
    requests_df = map_text_blocks(texts_df, build_request, MESSAGE_SCHEMA, block_bytes)
    build_result = partial(_stretches, length)
    return exchange_requests(
        requests_df,
        _REQUEST_WIDTHS,
        _aggregate_key_counts,
        _RESPONSE_WIDTH,
        build_result,
        _SHARED_RANGE_SCHEMA,
    )
