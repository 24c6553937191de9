"""Build word shingle sets, sorted in one global order of ascending document frequency.

A shingle unique to one set adds to its size but not to any intersection. Most documents have so
many unique shingles that counting one hash range proves they cannot match any other document.
The rest are counted in full, once per distinct set, and keep their shared shingles as tokens.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from beatledger.llm.arrays import (
    distinct_rows,
    sizes_to_offsets,
    segment_positions,
    run_offsets,
    mix64,
)
from beatledger.llm.batches import get_string_buffers, iter_text_slices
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

_SCREENED_SCHEMA = f"key {KEY_TYPE}, size long, digest binary"
_SET_SCHEMA = f"key {KEY_TYPE}, size long, tokens array<long>"
_BLOCK_BYTES = 3 << 20
_SHINGLES_PER_REDUCER = 1 << 19

# Screening samples this multiple of the fraction of a set that a match may lack (1 - threshold).
# A collision between its short fingerprints only passes a set on to the full count.
_SCREEN_MARGIN = Fraction(7, 4)
_SCREEN_WIDTH = 4

# A shingle is identified by its owner (reducer) and 48 more hash bits. The reducer count scales
# with the corpus, so the collision probability per shingle stays near 1 in 500 million.
_FINGERPRINT_WIDTH = 6
_REQUEST_WIDTHS = (_FINGERPRINT_WIDTH, 2)
_TOKEN_WIDTH = 8
_TOKEN_ID_BITS = 48
_FREQUENCY_BINS_PER_DOUBLING = 512

# Hash texts in small batches so that intermediate arrays stay in the CPU cache.
_CACHED_BYTES = 96 << 10
_CHUNK_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and every word's hash, computed in 8-byte chunks."""
    offsets, data = get_string_buffers(pc.ascii_lower(texts))
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    # Words never contain spaces, so mapping space to zero keeps a zero-padded short chunk
    # distinct from every longer one.
    padded = np.pad(data ^ ord(" "), (0, 8))
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(chunks[starts] & _CHUNK_MASKS.take(lengths, mode="clip"))
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_chunks)
    chunk_offsets = 8 * (segment_positions(n_tail_chunks) + 1)
    masks = _CHUNK_MASKS.take(lengths[word_idx] - chunk_offsets, mode="clip")
    tail_chunks = chunks[starts[word_idx] + chunk_offsets] & masks
    np.add.at(hashes, word_idx, mix64(tail_chunks ^ mix64(chunk_offsets)))
    return np.diff(np.searchsorted(starts, offsets)), hashes


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles, sorted by text and hash.

    A text of fewer than ``width`` words is a single shingle.
    """
    hashes_by_text = []
    for batch in iter_text_slices(texts, _CACHED_BYTES):
        word_counts, word_hashes = _hash_words(texts[batch])
        pad_offsets = width * np.arange(len(word_counts))
        padded = np.zeros(len(word_hashes) + width * (len(word_counts) + 1), np.uint64)
        padded[np.arange(len(word_hashes)) + np.repeat(pad_offsets, word_counts)] = (
            word_hashes
        )
        hashes = np.zeros(len(padded) - width, np.uint64)
        for step in range(width):
            hashes = mix64(hashes ^ padded[step : step - width])
        starts = sizes_to_offsets(word_counts)[:-1] + pad_offsets
        ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
        hashes_by_text += [
            np.sort(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    hashes = np.concatenate(hashes_by_text)
    text_idx = np.repeat(
        np.arange(len(hashes_by_text), dtype=np.int32), list(map(len, hashes_by_text))
    )
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_first], hashes[is_first]


def _can_reach_threshold(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )


def _build_screening_request(
    width: int, n_owners: int, share: Fraction, block: TextBlock
) -> pa.RecordBatch:
    """Build cross-block duplicate lookups for shingles in the lowest ``share`` of hash values."""
    text_idx, hashes = _hash_shingles(block.texts, width)
    offsets = np.searchsorted(
        text_idx, np.arange(len(block.ids) + 1, dtype=text_idx.dtype)
    )
    digests = b"".join(
        hashlib.blake2b(shingles, digest_size=16).digest()
        for shingles in np.split(hashes, offsets[1:-1])
    )
    sampled = np.flatnonzero(hashes < np.uint64(int(share * (2**64 - 1))))
    text_idx, hashes = text_idx[sampled], hashes[sampled]
    owners = ((hashes >> 8 * _SCREEN_WIDTH) % n_owners).view(np.int64)
    fingerprints = (hashes & _CHUNK_MASKS[_SCREEN_WIDTH]).view(np.int64)
    first_idx, inverse = distinct_rows(owners, fingerprints)
    sole_text_idx = np.where(
        np.bincount(inverse) == 1, text_idx[first_idx], len(block.ids)
    )
    memo = [
        block.ids,
        block.hashes,
        np.diff(offsets),
        np.frombuffer(digests, "<i8"),
        sole_text_idx,
    ]
    return encode_requests(
        block.number,
        owners[first_idx],
        [fingerprints[first_idx]],
        [_SCREEN_WIDTH],
        memo,
    )


def _flag_duplicate_fingerprints(owner: int, prints: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(prints, return_inverse=True, return_counts=True)
    return (counts > 1)[inverse]


def _build_screened_batch(
    threshold: Fraction, block: int, answers: np.ndarray, *memo
) -> pa.RecordBatch:
    ids, hashes, sizes, digests, sole_text_idx = memo
    n_unshared = np.bincount(sole_text_idx[answers == 0], minlength=len(ids))[
        : len(ids)
    ]
    is_pruned = ~_can_reach_threshold(sizes, sizes - n_unshared, threshold)
    digests = pa.array(digests.view("V16").tolist(), pa.binary(), mask=is_pruned)
    return pa.record_batch(
        [make_key_array(ids, hashes), sizes, digests], ["key", "size", "digest"]
    )


def screen_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``key, size, digest`` for each document's full shingle set.

    Words are split on ASCII whitespace, with A-Z lowercased. Equal sets have equal digests. The
    digest is null if a set provably shares too few shingles to reach ``threshold``. Shingles
    outside the sampled hash range are assumed shared, so there are no false negatives.
    """
    sample_fraction = min(Fraction(1), _SCREEN_MARGIN * (1 - threshold))
    n_owners = max(
        1, math.ceil(total_text_bytes(documents) * sample_fraction / _BLOCK_BYTES)
    )
    build_request = partial(_build_screening_request, width, n_owners, sample_fraction)
    requests = map_text_blocks(documents, build_request, MESSAGE_SCHEMA, _BLOCK_BYTES)
    build_result = partial(_build_screened_batch, threshold)
    return exchange_requests(
        requests,
        [_SCREEN_WIDTH],
        _flag_duplicate_fingerprints,
        1,
        build_result,
        _SCREENED_SCHEMA,
    )


def _build_token_request(width: int, n_owners: int, block: TextBlock) -> pa.RecordBatch:
    """Build a token request per distinct shingle, with its document frequency in the block."""
    text_idx, hashes = _hash_shingles(block.texts, width)
    owners = (mix64(hashes) % n_owners).view(np.int64)
    fingerprints = (hashes >> (64 - 8 * _FINGERPRINT_WIDTH)).view(np.int64)
    first_idx, inverse = distinct_rows(owners, fingerprints)
    pairs = np.sort(inverse * len(block.texts) + text_idx)
    inverse, text_idx = np.divmod(pairs[run_offsets(pairs)[:-1]], len(block.texts))
    counts = np.bincount(inverse)
    memo = [block.ids, block.hashes, counts, text_idx]
    return encode_requests(
        block.number,
        owners[first_idx],
        [fingerprints[first_idx], counts],
        _REQUEST_WIDTHS,
        memo,
    )


def _assign_token_ids(
    n_owners: int, owner: int, prints: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Assign each shingle a unique id that increases with frequency; 0 if only one text has it."""
    _, inverse = distinct_rows(prints)
    frequency = np.bincount(inverse, counts)
    frequency_bins = (np.log2(frequency) * _FREQUENCY_BINS_PER_DOUBLING).astype(
        np.int64
    )
    shingle_ids = np.arange(len(frequency)) * n_owners + owner
    return np.where(frequency > 1, (frequency_bins << _TOKEN_ID_BITS) | shingle_ids, 0)[
        inverse
    ]


def _sets(
    threshold: Fraction, block: int, answers: np.ndarray, *memo
) -> pa.RecordBatch:
    ids, hashes, counts, text_idx = memo
    tokens = np.repeat(answers, counts)
    sizes = np.bincount(text_idx, minlength=len(ids))
    n_shared = np.bincount(text_idx[tokens > 0], minlength=len(ids))
    is_candidate = _can_reach_threshold(sizes, n_shared, threshold)
    token_mask = (tokens > 0) & is_candidate[text_idx]
    tokens = tokens[token_mask]
    text_idx = text_idx[token_mask]
    tokens = tokens[np.argsort(text_idx.astype(np.uint16), kind="stable")]
    offsets = sizes_to_offsets(n_shared * is_candidate)
    for i in np.flatnonzero(is_candidate):
        tokens[offsets[i] : offsets[i + 1]].sort()
    token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
    return pa.record_batch(
        [make_key_array(ids, hashes), sizes, token_lists], ["key", "size", "tokens"]
    )


def build_ordered_sets(
    documents: DataFrame, width: int, threshold: Fraction, n_shingles: int
) -> DataFrame:
    """Return ``key, size, tokens`` per document, with its shared shingles as ascending ``tokens``.

    A set that shares too few shingles to reach ``threshold`` has no tokens. ``n_shingles``, the
    total size of all sets, determines the number of reducers used for counting.
    """
    n_owners = max(1, math.ceil(n_shingles / _SHINGLES_PER_REDUCER))
    build_request = partial(_build_token_request, width, n_owners)
    assign_ids = partial(_assign_token_ids, n_owners)
    requests = map_text_blocks(documents, build_request, MESSAGE_SCHEMA, _BLOCK_BYTES)
    build_result = partial(_sets, threshold)
    return exchange_requests(
        requests, _REQUEST_WIDTHS, assign_ids, _TOKEN_WIDTH, build_result, _SET_SCHEMA
    )
