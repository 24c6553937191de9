"""Test language identification: lattice scores against brute force, and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from beatledger.llm.jobs import document_languages
from beatledger.llm.language import fit_language_model, identify_languages
from beatledger.llm.lattice import MAX_SEGMENT_BYTES, PieceTrie, build_word_lattices
from tests.llm.corpus import (
    assert_conflicts_preserved,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.tables import read_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"abab",
    "é".encode(),
]
WORDS = ["a", "ababab", "baéab", "xyz"]

# Syllables for two synthetic languages.
SOFT = "la mi no su ei"
HARSH = "krz tsch ögg wurk"


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def test_lattice_sums_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    weights = np.array([1, 2, 3, 4])
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(WORDS, weights):
        paths = list(segmentations(f" {word}".encode()))
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(counts, path, weight * probs[path, 0].prod() / likelihoods[-1][0])

    [(_, lattice)] = build_word_lattices(PieceTrie(PIECES), pa.array(WORDS))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), weights) == pytest.approx(
        counts
    )


def test_long_word_is_scored_without_truncation():
    length = 1_000 * MAX_SEGMENT_BYTES
    log_probs = np.full((len(PIECES), 1), math.log(0.01))
    lattices = build_word_lattices(PieceTrie(PIECES), pa.array(["x" * length]))
    total = sum(lattice.log_likelihoods(log_probs).sum() for _, lattice in lattices)
    assert total == pytest.approx((length + 1) * math.log(0.01))


def test_edge_case_rows(spark):
    training_rows = [
        (generate_text(1, 300, SOFT), "soft"),
        (generate_text(1, 300, SOFT), "twin"),
    ] * 2 + [
        (generate_text(2, 300, HARSH), "harsh"),
        (generate_text(3, 300, HARSH), None),
        (None, "silent"),
        ("12 34", "numbers"),
    ]
    model = fit_language_model(
        with_conflicting_columns(
            table(spark, training_rows, "text string, lang string")
        )
    )
    assert model.languages == ["harsh", "soft", "twin"]

    expected = {
        generate_text(4, 20, SOFT): ("soft", 0.5),
        generate_text(5, 20, HARSH).upper(): ("harsh", 1.0),
        generate_text(6, 5_000, SOFT)
        + " "
        + generate_text(7, 50_000, HARSH): ("harsh", 1.0),
        None: ("und", 0.0),
        "": ("und", 0.0),
        "42 ?!": ("und", 0.0),
    }
    documents_df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in expected] * 2)
    )
    actual = identify_languages(documents_df, model).collect()
    assert [(row.lang_pred, round(row.score, 6)) for row in actual] == [
        *expected.values()
    ] * 2
    assert_conflicts_preserved(actual)
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], "text string, lang string"))
    [row] = identify_languages(make_documents(spark, [(1, "word")]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_held_out_accuracy(spark, data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data, "documents")}
    actual = document_languages(spark, data).collect()
    assert len(actual) == len(labels)
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )
