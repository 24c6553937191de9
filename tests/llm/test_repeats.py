"""Test repeated substring detection against a brute-force count of every byte window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from beatledger.llm.arrays import pack_arrays, unpack_arrays
from beatledger.llm.jobs import repeated_bytes
from beatledger.llm.repeats import find_repeats, remove_repeats
from beatledger.llm.scratch import CheckpointStore
from beatledger.llm.suffixes import BLOCK_SCHEMA, SuffixSort
from tests.llm.corpus import (
    assert_conflicts_preserved,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.tables import assert_rows, read_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def brute_force_repeats(texts, length):
    """Yield the repeated spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)] for data in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(texts, windows):
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", repeat_mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(actual, rows, length):
    expected = brute_force_repeats([text for _, text in rows], length)
    assert_rows(
        [
            (row.doc_id, row.text, list(map(tuple, row.spans)), row.kept)
            for row in actual
        ],
        [(*row, *result) for row, result in zip(rows, expected)],
    )


@pytest.mark.parametrize("length", [2, 25, 200])
def test_suffix_sort_finds_duplicate_windows_across_blocks_and_buckets(spark, length):
    rng = np.random.default_rng(length)
    pattern = rng.integers(1, 3, 700)
    blocks = []
    for block in range(7):
        symbols = np.concatenate(
            [np.ones(300 + block, int), np.tile(pattern, 2)[block * 5 :]]
        )
        symbols[rng.integers(len(symbols), size=4)] = rng.integers(1, 257, 4)
        in_bounds = np.arange(len(symbols)) <= len(symbols) - length
        blocks.append((symbols, in_bounds & (rng.random(len(symbols)) < 0.3)))
    windows = {
        (block, start): symbols[start : start + length].tobytes()
        for block, (symbols, candidate_mask) in enumerate(blocks)
        for start in np.flatnonzero(candidate_mask)
    }
    counts = Counter(windows.values())

    # Use far more buckets than copies of a window, so many duplicates cross a bucket boundary.
    sorter = SuffixSort(
        CheckpointStore(spark), 150, sum(len(symbols) for symbols, _ in blocks)
    )
    rows = [(block, pack_arrays(*columns)) for block, columns in enumerate(blocks)]
    repeat_rows = sorter.repeated_windows(
        table(spark, rows, BLOCK_SCHEMA), length
    ).collect()

    actual = {
        (row.block, start)
        for row in repeat_rows
        for start in unpack_arrays(row.packed)[0]
    }
    assert actual == {
        position for position, window in windows.items() if counts[window] > 1
    }


def test_boundaries_and_edge_case_rows(spark):
    exact = generate_text(1, 80)[:200]
    short = generate_text(2, 80)[:199]
    split = generate_text(3, 80)[:240]
    long_text = generate_text(4, 40_000)
    rows = [
        (1, f"A{exact}B"),
        (2, f"C{exact}D"),
        (3, f"E{short}F"),
        (4, f"G{short}H"),
        (5, split[:120]),
        (6, split[120:]),
        (7, split),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, None),
        (11, ""),
        (12, generate_text(5, 70)),
        (12, generate_text(5, 70)),
        (12, generate_text(6, 70)),
        (None, "é" * 101),
        (None, generate_text(7, 70)),
        (13, long_text),
        (14, long_text[65_000:66_000] + "#" + long_text[-200:]),
    ]
    actual = find_repeats(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert_matches_brute_force(actual, rows, 200)
    assert_conflicts_preserved(actual, but=["spans", "kept"])
    assert {row.doc_id for row in actual if row.spans} == {1, 2, 9, 12, 13, 14, None}


def test_matches_brute_force_across_blocks_and_partitions(spark, like_a_cluster):
    rng = random.Random(0)
    passages = [generate_text(seed, 40, "a b ab é") for seed in range(6)]

    def sample_excerpt():
        start = rng.randrange(100)
        return rng.choice(passages)[start : start + rng.randrange(90)]

    rows = [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randrange(6))))
        for doc_id in range(120)
    ]
    result_df = find_repeats(
        make_documents(spark, rows), length=30, block_bytes=1_500, part_bytes=10_000
    )
    assert_matches_brute_force(result_df.collect(), rows, 30)


def test_non_candidate_windows_are_pruned_before_ranking(spark, monkeypatch):
    candidate_counts = []
    original_repeated_windows = SuffixSort.repeated_windows

    def repeated_windows_spy(sorter, blocks_df, length):
        candidate_counts.extend(
            unpack_arrays(row.packed)[1].sum() for row in blocks_df.collect()
        )
        return original_repeated_windows(sorter, blocks_df, length)

    monkeypatch.setattr(SuffixSort, "repeated_windows", repeated_windows_spy)
    # Each pair of texts shares either 170 bytes (below the minimum repeat length) or 400.
    shared = [
        generate_text(pair, 100)[: 170 if pair % 2 else 400] for pair in range(40)
    ]
    rows = [
        (i, f"{generate_text(100 + i, 50)}{shared[i // 2]}{generate_text(200 + i, 50)}")
        for i in range(80)
    ]
    assert_matches_brute_force(
        find_repeats(make_documents(spark, rows)).collect(), rows, 200
    )
    assert 0 < sum(candidate_counts) < 40 * len(rows)


def test_short_overlaps_and_edge_case_rows_with_no_sort_candidates(spark):
    overlap = generate_text(1, 100)[:180]
    rows = [
        (None, f"{'<' * 9}{generate_text(2, 50)}({overlap})"),
        (None, f"[{overlap}]{generate_text(3, 50)}"),
    ]
    rows += [
        (1, f"{generate_text(4, 50)}+{overlap}-{generate_text(5, 50)}"),
        (1, None),
        (2, ""),
    ]
    rows += [(3, generate_text(6, 70))] * 3
    assert_matches_brute_force(
        find_repeats(make_documents(spark, rows)).collect(), rows, 200
    )


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    shared = generate_text(1, 10)
    rows = [(1, f"one:{shared}é!"), (2, f"two;{shared}è?"), (3, f"\n{shared} ")]
    rows += [(4, None), (5, " ")]
    deduplicated_df = remove_repeats(make_documents(spark, rows), length=20)
    assert_rows(deduplicated_df, [(1, "one:!"), (2, "two;?"), (4, None), (5, " ")])


def test_empty_table(spark):
    assert find_repeats(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_data):
    rows = read_rows(small_data, "documents")
    expected = []
    for row, (spans, retained) in zip(
        rows, brute_force_repeats([row["text"] for row in rows], 200)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(retained).hexdigest()
        expected.append((row["doc_id"], size, size - len(retained), len(spans), digest))
    assert_rows(repeated_bytes(spark, small_data), expected)
