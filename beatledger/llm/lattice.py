"""Lattices that sum, in log space, over all segmentations of words into vocabulary pieces."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from beatledger.llm.arrays import sizes_to_offsets, segment_positions, run_offsets
from beatledger.llm.batches import iter_bounded_slices, get_string_buffers
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

# Words are split into segments of at most this many bytes, and no piece crosses a boundary. Text
# without spaces is still scored in full, but as independent segments that can be vectorised.
MAX_SEGMENT_BYTES = 255

_LATTICE_BYTES = 1 << 16


class PieceTrie:
    """Trie for matching pieces at many positions at once. Every single byte must be a piece."""

    def __init__(self, pieces: Sequence[bytes]):
        states = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        self.n_pieces = len(pieces)
        self._steps = pd.Index(
            [states[path[:-1]] * 256 + path[-1] for path in states if path]
        )
        self._piece_at = np.full(len(states), -1)
        self._piece_at[[states[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, length and ID of each match of at most ``max_lengths[start]`` bytes."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            length = len(matches) + 1
            states = (
                self._steps.get_indexer(states * 256 + data[starts + length - 1]) + 1
            )
            pieces = self._piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            matches.append(
                [starts[matched], np.full(len(matched), length), pieces[matched]]
            )
            can_extend = (states > 0) & (max_lengths[starts] > length)
            starts = starts[can_extend]
            states = states[can_extend]
        return list(map(np.concatenate, zip(*matches)))


class Lattice:
    """Lattice over byte segments, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, trie: PieceTrie, data: np.ndarray, sizes: np.ndarray):
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        depths = segment_positions(sizes)
        starts, self._lengths, self._pieces = trie.occurrences(
            data, sizes[segment_ids] - depths
        )
        self._stretches = segment_ids[starts]
        self._depths = depths[starts]
        self._tails = starts + self._stretches
        self._heads = self._tails + self._lengths
        self._firsts = sizes_to_offsets(sizes + 1)[:-1]
        self._lasts = self._firsts + sizes

    def _sweep(self, log_probs: np.ndarray, backward: bool) -> np.ndarray:
        """Return the log of the total probability of all paths reaching each node, per model."""
        scores = np.full((self._lasts[-1] + 1, log_probs.shape[1]), -np.inf)
        scores[self._lasts if backward else self._firsts] = 0.0
        sources, targets = (
            (self._heads, self._tails) if backward else (self._tails, self._heads)
        )
        # Edges with the same depth and length have distinct targets, so update them in one step.
        edge_keys = (self._depths * (MAX_SEGMENT_BYTES + 1) + self._lengths).astype(
            np.uint16
        )
        order = np.argsort(edge_keys, kind="stable")[:: -1 if backward else 1]
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        for start, stop in pairwise(run_offsets(edge_keys[order])):
            nodes = targets[start:stop]
            incoming = scores.take(sources[start:stop], 0) + log_probs.take(
                pieces[start:stop], 0
            )
            scores[nodes] = np.logaddexp(scores.take(nodes, 0), incoming)
        return scores

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Score each segment under each column of ``log_probs`` using the forward algorithm."""
        return self._sweep(log_probs, backward=False)[self._lasts]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one model's expected piece counts, given segment frequencies ``weights``."""
        alpha, beta = (
            self._sweep(log_probs[:, None], backward)[:, 0]
            for backward in (False, True)
        )
        edge_scores = alpha[self._tails] + log_probs[self._pieces] + beta[self._heads]
        posterior = np.exp(edge_scores - alpha[self._lasts][self._stretches])
        return np.bincount(
            self._pieces, posterior * weights[self._stretches], len(log_probs)
        )


def build_word_lattices(
    trie: PieceTrie, words: pa.Array
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word index per segment, lattice) for size-bounded chunks of space-prefixed words."""
    offsets, data = get_string_buffers(pc.binary_replace_slice(words, 0, 0, " "))
    counts = -(-np.diff(offsets) // MAX_SEGMENT_BYTES)
    word_ids = np.repeat(np.arange(len(words)), counts)
    segment_offsets = np.append(
        offsets[word_ids] + segment_positions(counts) * MAX_SEGMENT_BYTES, len(data)
    )
    for chunk in iter_bounded_slices(segment_offsets, _LATTICE_BYTES):
        bounds = segment_offsets[chunk.start : chunk.stop + 1]
        yield word_ids[chunk], Lattice(
            trie, data[bounds[0] : bounds[-1]], np.diff(bounds)
        )
