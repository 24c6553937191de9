"""Tests for benchmark contamination detection, checked against brute-force shingle containment."""

import random
import re

import pytest

from beatledger.llm.contamination import drop_contaminated, find_leaks
from tests.llm.corpus import (
    assert_conflicts_preserved,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.tables import assert_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

BENCHMARK_SCHEMA = "item_id long, text string"


def shingle_set(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_overlaps(rows, items):
    for doc_id, text in set(rows):
        doc_shingles = shingle_set(text)
        for item_id, item in set(items):
            n_shingles = len(shingle_set(item))
            n_shared = len(shingle_set(item) & doc_shingles)
            if n_shingles and 5 * n_shared >= 4 * n_shingles:
                yield doc_id, item_id, n_shingles, n_shared, n_shared / n_shingles


def test_finds_all_leaks_across_item_sizes_and_overlap_ratios(spark, like_a_cluster):
    rng = random.Random(0)
    items = [
        (n, generate_text(n, n)) for n in (5, 6, 9, 12, 13, 20, 21, 39, 68, 69, 300)
    ]
    rows = []
    for _, item in items:
        words = item.split()
        for prefix_length in range(len(words) * 7 // 10, len(words) + 1):
            before, after = (
                generate_text(rng.random(), rng.choice([0, 40])) for _ in range(2)
            )
            rows.append((len(rows), " ".join([before, *words[:prefix_length], after])))
    leaks = find_leaks(
        make_documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows(leaks, brute_force_overlaps(rows, items))
    assert "Python" not in leaks._jdf.queryExecution().executedPlan().toString()


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [
        (n, " ".join(f"w{n}x{position}" for position in range(24)))
        for n in range(10_000)
    ]
    docs = make_documents(spark, [(7, " ".join(item for _, item in items))])
    leaks = find_leaks(docs, table(spark, items, BENCHMARK_SCHEMA))
    assert_rows(leaks, [(7, item_id, 20, 20, 1.0) for item_id, _ in items])


def test_edge_case_rows(spark):
    item = generate_text(1, 40)
    other_item = generate_text(2, 20)
    words = item.split()
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        (3, None),
        (4, "too short to tell"),
    ]
    contaminated_rows = [
        (1, f"{generate_text(3, 100_000)} {item}"),
        (2, item.upper().replace(" ", ",\n")),
        (2, item.upper().replace(" ", ",\n")),
        (3, " ".join([*words[20:], generate_text(4, 500), *words[:20]])),
        (None, other_item),
    ]
    clean_rows = [
        (1, generate_text(5, 50)),
        (None, None),
        (4, ""),
        *[(5, "too short to tell")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, contaminated_rows + clean_rows)
    )
    benchmark = with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))

    assert_rows(
        find_leaks(docs, benchmark), brute_force_overlaps(contaminated_rows, items)
    )
    result = drop_contaminated(docs, benchmark).collect()
    assert_rows([(row.doc_id, row.text) for row in result], clean_rows)
    assert_conflicts_preserved(result)


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_leaks(
            make_documents(spark, []), table(spark, rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert_rows(
        drop_contaminated(
            make_documents(spark, rows), table(spark, [], BENCHMARK_SCHEMA)
        ),
        rows,
    )
