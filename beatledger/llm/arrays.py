"""Sorting, hashing and packing of integer arrays inside tasks."""

import numpy as np
import zstandard

from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


class SubstringHasher:
    """64-bit polynomial fingerprints of any substrings of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(data), base, np.uint64))

        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            mix64(np.arange(256)).take(data) * powers(_GOLDEN), out=self._sums[1:]
        )
        self._inverses = powers(pow(_GOLDEN, -1, 2**64))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """The fingerprint of each non-empty range."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, int]:
    present, ranks = np.unique(values, return_inverse=True)
    return ranks, len(present)


def composite_sort_key(*columns: np.ndarray) -> np.ndarray:
    """One integer per row that compares as the rows do; far faster to sort than the columns."""
    key, size = np.zeros(len(columns[0]), np.int64), 1
    for column in columns if len(key) else ():
        low = column.min()
        span = int(column.max()) - int(low) + 1
        if size > len(key) and size * span >= 2**63:
            key, size = _dense_rank(key)
        if size * span >= 2**63:
            (column, span), low = _dense_rank(column), 0
        key = key * span + (column - low).astype(np.int64, copy=False)
        size *= span
    return key


def distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row first occurs, in sorted order, and each row's place in that list."""
    places, count = _dense_rank(composite_sort_key(*columns))
    firsts = np.full(count, len(places))
    np.minimum.at(firsts, places, np.arange(len(places)))
    return firsts, places


def count_less_or_equal(others: list[np.ndarray], rows: list[np.ndarray]) -> np.ndarray:
    """For each row, the number of ``others`` that are smaller or equal. Both are columns."""
    keys = composite_sort_key(*map(np.concatenate, zip(others, rows)))
    n_others = len(others[0])
    return np.searchsorted(np.sort(keys[:n_others]), keys[n_others:], "right")


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts, followed by the array's length."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    return np.flatnonzero(changes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when joined, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... up to each size in turn."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def merge_ranges(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first and last index of each chain of one owner's ranges that overlap or touch.

    An owner's ranges lie together, with rising starts and rising ends.
    """
    breaks = np.ones(len(owners) + 1, bool)
    breaks[1:-1] = (owners[1:] != owners[:-1]) | (starts[1:] > ends[:-1])
    chains = np.flatnonzero(breaks)
    return chains[:-1], chains[1:] - 1


def pack_arrays(*columns: np.ndarray) -> bytes:
    """Integer arrays of any lengths as one value. Bytes of like significance compress together."""
    header = [len(columns), *map(len, columns)]
    values = np.concatenate([header, *columns], dtype="<i8", casting="unsafe")
    return zstandard.compress(
        np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), 1
    )


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """The arrays given to ``pack``, as signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    values = np.stack(list(planes), axis=1).view("<i8").ravel()
    lengths, body = np.split(values[1:], [values[0]])
    return np.split(body, np.cumsum(lengths)[:-1])
