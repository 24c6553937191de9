"""Find repeated windows with a distributed DC3 (difference cover modulo 3) suffix sort.

The algorithm is from Kärkkäinen and Sanders, "Simple Linear Work Suffix Array Construction"
(2003), with the sample sorts of Kulla and Sanders, "Scalable Parallel Suffix Array
Construction" (2007). The text is a DataFrame of blocks, and every sort is a Spark shuffle over
all of them:

1. Triples at the sampled positions (not divisible by 3) are sorted and given lexicographic names.
2. Each block's names form a string two thirds as long, whose suffixes are ranked recursively.
3. Those ranks are used to merge the remaining suffixes with the sampled ones.
4. At the top level, the prefixes of adjacent suffixes are compared.

Matching fixed-length windows allows two optimizations. Suffixes only need sorting up to the
window length, and each level triples the bytes a symbol covers, so the recursion ends after a
few levels. Also, only suffixes in the ``wanted`` mask are ranked: those that start a window and
those needed to compare them.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.llm.arrays import (
    SubstringHasher,
    count_less_or_equal,
    distinct_rows,
    pack_arrays,
    composite_sort_key,
    unpack_arrays,
)
from beatledger.llm.batches import iter_rows, map_partition_rows
from beatledger.llm.parcels import (
    MESSAGE_SCHEMA,
    encode_requests,
    encode_messages,
    shuffle_messages,
    exchange_requests,
    byte_width,
)
from beatledger.llm.scratch import CheckpointStore
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

BLOCK_SCHEMA = "block long, packed binary"

_DIRECT_SORT_DEPTH = 8
_POSITION_WIDTH = 4
_PREFIX_WIDTH = 8
_SAMPLES_PER_BUCKET = 64
_MIN_SAMPLED_BLOCKS = 4
_BLOCKS_PER_SAMPLED_BLOCK = 256

Columns = list[np.ndarray]


def make_block_row(block: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack ``columns`` into a single-row batch matching ``BLOCK_SCHEMA``."""
    return pa.record_batch(
        {"block": pa.array([block], pa.int64()), "packed": [pack_arrays(*columns)]}
    )


def _symbols_at(symbols: np.ndarray, positions: np.ndarray, count: int) -> Columns:
    """Return ``count`` symbols starting at each position, zero-padded. Real symbols are positive."""
    padded = np.pad(symbols, (0, count))
    return [padded[positions + offset] for offset in range(count)]


def _sampled_positions(length: int) -> np.ndarray:
    """Return positions 1 mod 3, then 2 mod 3. The first group always ends in a padded triple."""
    return np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])


def _triples(symbols: np.ndarray, wanted: np.ndarray) -> Columns:
    return _symbols_at(symbols, _sampled_positions(len(symbols)), 3)


def _required_sample_mask(wanted: np.ndarray) -> np.ndarray:
    """Flag the sampled suffixes that start at most two positions after a ``wanted`` suffix."""
    flags = np.pad(wanted.astype(bool), (2, 1))
    return (flags[2:] | flags[1:-1] | flags[:-2])[_sampled_positions(len(wanted))]


def _build_merge_records(
    symbols: np.ndarray, wanted: np.ndarray, ranks: np.ndarray
) -> Columns:
    """Return each ``wanted`` suffix's position, first two symbols and next two sample ranks.

    This is enough to compare any two suffixes, since both reach sampled positions at a common
    offset of at most two.
    """
    rank_at = np.zeros(len(symbols) + 3, np.int64)
    rank_at[_sampled_positions(len(symbols))[_required_sample_mask(wanted)]] = ranks
    positions = np.flatnonzero(wanted)
    residues = positions % 3
    rank1 = rank_at[positions + (residues == 0)]
    rank2 = rank_at[positions + 2 - (residues == 1)]
    return [positions, *_symbols_at(symbols, positions, 2), rank1, rank2]


def _assign_merge_buckets(splitters: Columns, records: Columns) -> np.ndarray:
    """Assign each suffix to a range bucket. All splitters must be at positions 1 mod 3."""
    _, splitter_symbol1, _, splitter_rank1, splitter_rank2, *_ = splitters
    positions, symbol1, _, rank1, *_ = records
    buckets = np.searchsorted(splitter_rank1, rank1, "right")
    is_mod0 = positions % 3 == 0
    buckets[is_mod0] = count_less_or_equal(
        [splitter_symbol1, splitter_rank2], [symbol1[is_mod0], rank1[is_mod0]]
    )
    return buckets


def _merged_order(records: Columns) -> np.ndarray:
    """Return the indices that sort a bucket, merging its unsampled and sampled suffixes."""
    positions, symbol1, symbol2, rank1, rank2, *_ = records
    residues = positions % 3
    mod0, mod1, mod2 = (np.flatnonzero(residues == residue) for residue in range(3))
    sampled = np.concatenate([mod1, mod2])
    mod0 = mod0[np.argsort(composite_sort_key(symbol1[mod0], rank1[mod0]))]
    insert_idx = count_less_or_equal(
        [symbol1[mod1], rank2[mod1]], [symbol1[mod0], rank1[mod0]]
    )
    insert_idx += count_less_or_equal(
        *([symbol1[rows], symbol2[rows], rank2[rows]] for rows in (mod2, mod0))
    )
    # Suffixes equal up to the sort depth may compare either way; keep insertion points monotonic.
    return np.insert(
        sampled[np.argsort(rank1[sampled])], np.maximum.accumulate(insert_idx), mod0
    )


def _flag_matching_neighbours(
    blocks: np.ndarray, positions: np.ndarray, prefixes: np.ndarray
):
    """Flag sorted suffixes whose prefix hash matches that of an adjacent, distinct suffix."""
    is_distinct = (blocks[1:] != blocks[:-1]) | (positions[1:] != positions[:-1])
    matches = is_distinct & (prefixes[1:] == prefixes[:-1])
    return np.append(matches, False) | np.append(False, matches)


def _unpack_blocks(rows: Iterator[tuple]) -> Iterator[tuple[int, Columns]]:
    for block, *packed in rows:
        yield block, [column for value in packed for column in unpack_arrays(value)]


def _emit_messages(
    blocks: DataFrame, encode_fn: Callable[..., pa.RecordBatch]
) -> DataFrame:
    """Return the messages produced by calling ``encode_fn(block, *columns)`` on each block."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            encode_fn(block, *columns)
            for block, columns in _unpack_blocks(iter_rows(batches))
        )

    return blocks.mapInArrow(encode_partition, MESSAGE_SCHEMA)


def _gather_by_block(messages: DataFrame, widths: list[int]) -> DataFrame:
    """Group records by destination block and return their last field, sorted by the first."""

    def gather(block: int, senders: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        return make_block_row(block, columns[-1][np.argsort(columns[0])])

    return shuffle_messages(messages, widths, gather, BLOCK_SCHEMA)


class _RecursionLevel(NamedTuple):
    """Blocks of symbols and ``wanted`` masks, whose suffixes are sorted to ``depth`` symbols."""

    blocks: DataFrame
    symbol_width: int
    depth: int


class SuffixSort:
    """Suffix sort of a text of ``n_symbols``, partitioned evenly over blocks ``[0, n_blocks)``.

    There are as many buckets as blocks. Lexicographic names and ranks are ``bucket * stride``
    plus the rank within the bucket, which preserves order without needing other buckets' sizes.
    """

    def __init__(self, checkpoints: CheckpointStore, n_blocks: int, n_symbols: int):
        self._scratch = checkpoints
        self._n_buckets = n_blocks
        self._stride = n_symbols + n_blocks + 1
        self._rank_width = byte_width(self._stride * n_blocks)

    def _splitters(
        self,
        blocks: DataFrame,
        records: Callable[..., Columns],
        n_columns: int,
        key: slice,
    ) -> Columns:
        """Sample a few blocks to choose balanced range boundaries on the ``key`` columns."""
        n_sampled_blocks = max(
            _MIN_SAMPLED_BLOCKS, self._n_buckets // _BLOCKS_PER_SAMPLED_BLOCK
        )
        samples_per_block = _SAMPLES_PER_BUCKET * self._n_buckets // n_sampled_blocks

        def sample_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            for block, arrays in _unpack_blocks(rows):
                columns = records(block, *arrays)
                indices = np.random.default_rng(block).permutation(len(columns[0]))[
                    :samples_per_block
                ]
                yield (pack_arrays(*(column[indices] for column in columns)),)

        samples = [[np.zeros(0, np.int64)] * n_columns]
        if self._n_buckets > 1:
            packed_samples = map_partition_rows(
                blocks.where(F.col("block") < n_sampled_blocks),
                sample_records,
                "packed binary",
            )
            samples += [
                unpack_arrays(row.packed) for row in sorted(packed_samples.collect())
            ]
        sample = list(map(np.concatenate, zip(*samples, strict=True)))
        order = np.argsort(composite_sort_key(*sample[key]))
        split_idx = (
            np.arange(1, self._n_buckets if len(order) else 1)
            * len(order)
            // self._n_buckets
        )
        return [column[order[split_idx]] for column in sample]

    def _named(self, level: _RecursionLevel) -> _RecursionLevel:
        """Build the next recursion level from the lexicographic names of the sampled triples."""
        splitters = self._splitters(
            level.blocks, lambda _, *arrays: _triples(*arrays), 3, slice(3)
        )
        widths = [level.symbol_width] * 3
        stride = self._stride

        def build_request(
            block: int, symbols: np.ndarray, wanted: np.ndarray
        ) -> pa.RecordBatch:
            triples = _triples(symbols, wanted)
            first_idx, inverse = distinct_rows(*triples)
            distinct = [column[first_idx] for column in triples]
            buckets = count_less_or_equal(splitters, distinct)
            return encode_requests(
                block,
                buckets,
                distinct,
                widths,
                [inverse, _required_sample_mask(wanted)],
            )

        def assign_names(bucket: int, *triples: np.ndarray) -> np.ndarray:
            return bucket * stride + distinct_rows(*triples)[1] + 1

        def build_reduced_block(
            block: int, names: np.ndarray, inverse: np.ndarray, wanted: np.ndarray
        ):
            return make_block_row(block, names[inverse], wanted)

        requests = _emit_messages(level.blocks, build_request)
        reduced = exchange_requests(
            requests,
            widths,
            assign_names,
            self._rank_width,
            build_reduced_block,
            BLOCK_SCHEMA,
        )
        return _RecursionLevel(
            self._scratch.store(reduced), self._rank_width, math.ceil(level.depth / 3)
        )

    def _ranks_from(
        self,
        messages: DataFrame,
        widths: list[int],
        argsort_fn: Callable[[Columns], np.ndarray],
    ) -> DataFrame:
        """Rank each bucket's records (position field first) and regroup the ranks by block."""
        reply_widths = [_POSITION_WIDTH, self._rank_width]
        stride = self._stride

        def rank_bucket(
            bucket: int, blocks: np.ndarray, *records: np.ndarray
        ) -> pa.RecordBatch:
            ranks = np.empty_like(blocks)
            ranks[argsort_fn(records)] = bucket * stride + np.arange(len(blocks)) + 1
            return encode_messages(bucket, blocks, [records[0], ranks], reply_widths)

        return self._scratch.store(
            _gather_by_block(
                shuffle_messages(messages, widths, rank_bucket, MESSAGE_SCHEMA),
                reply_widths,
            )
        )

    def _direct_ranks(self, level: _RecursionLevel) -> DataFrame:
        """Rank suffixes directly by their first ``depth`` symbols (the recursion's base case)."""
        depth = level.depth
        widths = [_POSITION_WIDTH, *[level.symbol_width] * depth]

        def build_sort_keys(
            block: int, symbols: np.ndarray, wanted: np.ndarray
        ) -> Columns:
            # Break ties by position to spread frequent passages across buckets and avoid skew.
            positions = np.flatnonzero(wanted)
            return [*_symbols_at(symbols, positions, depth), positions]

        splitters = self._splitters(
            level.blocks, build_sort_keys, depth + 1, slice(None)
        )

        def encode_block(block: int, *arrays: np.ndarray) -> pa.RecordBatch:
            *symbols, positions = columns = build_sort_keys(block, *arrays)
            return encode_messages(
                block,
                count_less_or_equal(splitters, columns),
                [positions, *symbols],
                widths,
            )

        messages = _emit_messages(level.blocks, encode_block)
        return self._ranks_from(
            messages, widths, lambda fields: np.argsort(composite_sort_key(*fields[1:]))
        )

    def _sample_ranks(self, level: _RecursionLevel) -> DataFrame:
        """Rank the sampled suffixes by recursing on their lexicographic names."""
        next_level = self._named(level)
        if next_level.depth <= _DIRECT_SORT_DEPTH:
            ranks = self._direct_ranks(next_level)
        else:
            next_level_ranks = self._sample_ranks(next_level)
            messages, widths, _ = self._merging(
                next_level, next_level_ranks, _build_merge_records, []
            )
            ranks = self._ranks_from(messages, widths, _merged_order)
            self._scratch.discard(next_level_ranks)
        self._scratch.discard(next_level.blocks)
        return ranks

    def _merging(
        self,
        level: _RecursionLevel,
        ranks: DataFrame,
        records: Callable[..., Columns],
        extra_widths: list[int],
    ) -> tuple[DataFrame, list[int], Columns]:
        """Return bucketed merge messages, their field widths, and splitters with block ids."""
        blocks = level.blocks.join(ranks.toDF("block", "ranks").hint("merge"), "block")
        widths = [
            _POSITION_WIDTH,
            *[level.symbol_width] * 2,
            *[self._rank_width] * 2,
            *extra_widths,
        ]

        def get_splitter_candidates(block: int, *arrays: np.ndarray) -> Columns:
            columns = records(*arrays)
            rows = np.flatnonzero(columns[0] % 3 == 1)
            return [*(column[rows] for column in columns), np.full(len(rows), block)]

        splitters = self._splitters(
            blocks, get_splitter_candidates, len(widths) + 1, slice(3, 4)
        )

        def encode_block(block: int, *arrays: np.ndarray) -> pa.RecordBatch:
            columns = records(*arrays)
            return encode_messages(
                block, _assign_merge_buckets(splitters, columns), columns, widths
            )

        return _emit_messages(blocks, encode_block), widths, splitters

    def repeated_windows(self, blocks: DataFrame, length: int) -> DataFrame:
        """Return, per block, the start positions of ``length``-symbol windows that repeat.

        Each block packs its byte values plus 1 and a mask that is set only where a full window
        starts. Prefixes are compared by 64-bit fingerprint, and only between adjacent suffixes.
        """
        level = _RecursionLevel(blocks, byte_width(256), length)

        def build_hashed_records(symbols: np.ndarray, *arrays: np.ndarray) -> Columns:
            records = _build_merge_records(symbols, *arrays)
            prefixes = SubstringHasher(symbols - 1).of(records[0], records[0] + length)
            return [*records, prefixes.view(np.int64)]

        ranks = self._sample_ranks(level)
        messages, widths, splitters = self._merging(
            level, ranks, build_hashed_records, [_PREFIX_WIDTH]
        )
        boundaries = [splitters[-1], splitters[0], splitters[-2]]

        def find_bucket_repeats(
            bucket: int, senders: np.ndarray, *records: np.ndarray
        ) -> pa.RecordBatch:
            # Equal windows only span buckets when the splitter between them has the same window,
            # so checking the two boundary splitters covers matches in adjacent buckets.
            order = _merged_order(records)
            block_ids, positions, prefixes = (
                np.concatenate(
                    [boundary[:bucket][-1:], column[order], boundary[bucket:][:1]]
                )
                for boundary, column in zip(
                    boundaries, [senders, records[0], records[-1]]
                )
            )
            is_repeated = _flag_matching_neighbours(block_ids, positions, prefixes)
            return encode_messages(
                bucket,
                block_ids[is_repeated],
                [positions[is_repeated]],
                [_POSITION_WIDTH],
            )

        repeats = _gather_by_block(
            shuffle_messages(messages, widths, find_bucket_repeats, MESSAGE_SCHEMA),
            [_POSITION_WIDTH],
        )
        checkpoint = self._scratch.store(repeats)
        self._scratch.discard(ranks)
        return checkpoint
