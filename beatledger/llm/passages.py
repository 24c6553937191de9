"""Split texts into bags of passages and extract stylistic, topic-independent features."""

import string

import numpy as np
import pyarrow as pa

from beatledger.llm.arrays import (
    SubstringHasher,
    sizes_to_offsets,
    segment_positions,
    run_offsets,
)
from beatledger.llm.batches import iter_bounded_slices, get_string_buffers
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

PASSAGE_BYTES = 400

# Byte classes used for features. Any other ASCII byte falls into a final symbol class.
_BYTE_CLASSES = (
    b" \t",
    b"\n\r",
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"'\"()-",
)
_N_WHITESPACE_CLASSES = 2
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_N_WORD_LENGTHS = 16
_BYTES_PER_BATCH = 1 << 17

N_FEATURES = _N_BYTE_CLASSES**2 + _N_WORD_LENGTHS + 3


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    lookup = np.full(256, _N_BYTE_CLASSES - 1, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        lookup[list(members)] = class_id
    return lookup.take(data)


def _histograms(
    passage_ids: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        passage_ids * shape[1] + values, minlength=shape[0] * shape[1]
    ).reshape(shape)


def _compute_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute byte-class bigram, word length, word repetition and size features per passage."""
    sizes = np.diff(offsets)
    n_passages = len(sizes)
    passage_ids = np.repeat(np.arange(n_passages), sizes)
    classes = _classify_bytes(data)
    prev_class = np.roll(classes, 1)
    next_class = np.roll(classes, -1)
    prev_class[offsets[:-1]] = next_class[offsets[1:] - 1] = 0
    bigrams = _histograms(
        passage_ids,
        prev_class * _N_BYTE_CLASSES + classes,
        (n_passages, _N_BYTE_CLASSES**2),
    )

    in_word = classes >= _N_WHITESPACE_CLASSES
    starts = np.flatnonzero(in_word & (prev_class < _N_WHITESPACE_CLASSES))
    ends = np.flatnonzero(in_word & (next_class < _N_WHITESPACE_CLASSES)) + 1
    word_passage_ids = passage_ids[starts]
    length_bins = np.minimum(ends - starts, _N_WORD_LENGTHS) - 1
    length_counts = _histograms(
        word_passage_ids, length_bins, (n_passages, _N_WORD_LENGTHS)
    )
    n_words = length_counts.sum(axis=1)
    word_keys = (word_passage_ids << 40) | (
        SubstringHasher(data).of(starts, ends) >> 24
    ).view(np.int64)
    repeat_counts = [
        n_words
        - np.bincount(word_passage_ids[run_offsets(keys)[:-1]], minlength=n_passages)
        for keys in (word_keys, np.sort(word_keys))
    ]
    word_ratios = (
        np.column_stack([length_counts, *repeat_counts])
        / np.maximum(n_words, 1)[:, None]
    )
    ratios = np.column_stack(
        [bigrams / sizes[:, None], word_ratios, sizes / PASSAGE_BYTES]
    )
    return np.sqrt(ratios, dtype=np.float32)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage count of each text and the features of all passages in order.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``; empty texts have none.
    """
    offsets, data = get_string_buffers(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // PASSAGE_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = (
        offsets[text_indices]
        + segment_positions(counts) * sizes[text_indices] // counts[text_indices]
    )
    passage_offsets = np.append(starts, len(data))
    features = np.empty((len(starts), N_FEATURES), np.float32)
    for chunk in iter_bounded_slices(passage_offsets, _BYTES_PER_BATCH):
        bounds = passage_offsets[chunk.start : chunk.stop + 1]
        features[chunk] = _compute_features(
            data[bounds[0] : bounds[-1]], sizes_to_offsets(np.diff(bounds))
        )
    return counts, features
