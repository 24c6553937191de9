"""A prefix tree of sorted token sets for batched Jaccard similarity search."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from beatledger.llm.arrays import sizes_to_offsets
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

_INITIAL_STRIDE = 64
_MAX_TABLE_CELLS = 32 << 20


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.argmax(np.append(a[:length] != b[:length], True)))


class _ProbeIndex:
    """Token membership index for probe sets. Tokens outside the tree's vocabulary cannot match."""

    def __init__(self, vocabulary: np.ndarray, sets: list[np.ndarray]):
        tokens = np.concatenate(sets)
        codes = np.searchsorted(vocabulary, tokens).clip(max=len(vocabulary) - 1)
        in_vocabulary = vocabulary[codes] == tokens
        probe_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[in_vocabulary]
        self._has = np.zeros((len(vocabulary), len(sets)), np.uint8)
        self._has[codes[in_vocabulary], probe_ids] = 1
        self._entries = probe_ids * len(vocabulary) + codes[in_vocabulary]
        self._ends = np.cumsum(np.bincount(probe_ids, minlength=len(sets)))

    def overlap(self, probe_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Count how many of the tokens in ``codes`` each probe contains."""
        return self._has[codes].sum(axis=0, dtype=np.int32)[probe_ids]

    def remaining(self, probe_ids: np.ndarray, code: int) -> np.ndarray:
        """Count the tokens in each probe that sort after ``code``."""
        positions = np.searchsorted(
            self._entries, probe_ids * len(self._has) + code, "right"
        )
        return self._ends[probe_ids] - positions


class PrefixTree:
    """Prefix tree over non-empty token sets, each sorted in ascending order.

    Paths are stored in lexicographic order, so a node is a range of paths at a given depth, and it
    branches where the common prefix of adjacent paths ends. A set's size may exceed its path
    length, since tokens unique to that set can be omitted.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self._vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
        paths = np.split(codes, sizes_to_offsets(list(map(len, sets)))[1:-1])
        order = sorted(
            range(len(sets)), key=lambda index: paths[index].astype(">u4").tobytes()
        )
        self._members = np.array(order)
        self._paths = [paths[index] for index in order]
        self._sizes = sizes[order]
        self._lengths = np.array(list(map(len, self._paths)))
        self._shared = np.array(
            [_common_prefix_length(a, b) for a, b in pairwise(self._paths)], int
        )

    def matches(
        self, sets: list[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) with Jaccard similarity >= ``threshold``."""
        step = max(1, _MAX_TABLE_CELLS // len(self._vocabulary))
        for start in range(0, len(sets), step):
            probes = _ProbeIndex(self._vocabulary, sets[start : start + step])
            for set_id, probe_ids in self._traverse(
                probes, sizes[start : start + step], threshold
            ):
                yield set_id, start + probe_ids

    def _traverse(
        self, probes: _ProbeIndex, sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse depth-first, tracking each active probe's overlap with the shared prefix."""
        numer = threshold.numerator
        denom = threshold.numerator + threshold.denominator
        stack = [
            (0, len(self._paths), 0, np.arange(len(sizes)), np.zeros(len(sizes), int))
        ]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            path = self._paths[low]
            prefix_lengths = self._shared[low : high - 1]
            branch_depth = prefix_lengths.min(initial=len(path))
            # Traverse long edges in increasing strides to prune non-matching probes early.
            stop = min(branch_depth, 4 * depth + _INITIAL_STRIDE)
            overlap = overlap + probes.overlap(active, path[depth:stop])

            subtree_remaining = self._lengths[low:high].max() - stop
            probe_remaining = probes.remaining(active, path[stop - 1] if stop else -1)
            max_overlap = overlap + np.minimum(probe_remaining, subtree_remaining)
            can_match = (
                max_overlap * denom
                >= (sizes[active] + self._sizes[low:high].min()) * numer
            )
            active, overlap = active[can_match], overlap[can_match]

            if len(active) == 0:
                continue
            if stop < branch_depth:
                stack.append((low, high, stop, active, overlap))
            elif high - low == 1:
                yield self._members[low], active
            else:
                branches = [
                    low,
                    *(low + 1 + np.flatnonzero(prefix_lengths == branch_depth)),
                    high,
                ]
                stack.extend(
                    (*branch, stop, active, overlap) for branch in pairwise(branches)
                )
