"""Test the quality classifier's gradients, attention weights and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from beatledger.llm.attention import AttentionModel, fit_attention
from beatledger.llm.jobs import document_quality
from beatledger.llm.passages import PASSAGE_BYTES, extract_passage_features
from beatledger.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import (
    assert_conflicts_preserved,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.tables import read_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

LABEL_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed, n_words):
    """Generate synthetic low-quality text."""
    return generate_text(seed, n_words).upper().replace(" ", "!!! ")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 4, 3])
    features = rng.normal(size=(8, 5))
    labels = np.array([1, 0, 0.5])
    model = AttentionModel.untrained(features, rng)
    model.weights["output"] += rng.normal(size=len(model.weights["output"]))

    def perturbed_loss(weights, delta):
        weights += delta
        scores = model.forward(sizes, features).scores
        weights -= delta
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(sizes, features, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_diff = perturbed_loss(model.weights[name], step) - perturbed_loss(
            model.weights[name], -step
        )
        assert loss_diff / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_identifies_key_instance():
    rng = np.random.default_rng(0)
    bags = rng.normal(size=(600, 20, 4))
    labels = np.arange(600) % 2
    bags[labels == 0, 7, 0] = 5
    model = fit_attention(list(bags[:500]), labels[:500], 4, steps=400, seed=0)
    held_out = model.forward(np.full(100, 20), bags[500:].reshape(-1, 4))
    assert np.mean((held_out.scores > 0.5) == labels[500:]) > 0.95
    assert np.mean(held_out.attention.reshape(100, 20)[::2].argmax(axis=1) == 7) > 0.95


def test_passage_features_cover_each_text_and_are_batch_independent():
    texts = ["a" * (PASSAGE_BYTES + 1), "", " ", generate_text(1, 40_000), "é"]
    counts, batch_features = extract_passage_features(pa.array(texts))
    assert list(counts) == [-(-len(text.encode()) // PASSAGE_BYTES) for text in texts]
    per_text_features = [
        extract_passage_features(pa.array([text]))[1] for text in texts
    ]
    assert np.array_equal(batch_features, np.concatenate(per_text_features))


def test_edge_case_rows(spark):
    clean_rows = [(i, generate_text(i, 50 + 10 * i)) for i in range(30)]
    spam_rows = [
        (i, f"{generate_text(i, 10 * i)} {make_spam_text(i, 80)}")
        for i in range(30, 60)
    ]
    edge_cases = [(None, generate_text(0, 50)), (70, None), (71, ""), clean_rows[0]]
    labels = [(i, int(i < 30)) for i in range(72)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 1),
    ]
    train_df = with_conflicting_columns(
        make_documents(spark, clean_rows + spam_rows + edge_cases)
    )
    model = fit_quality_model(
        train_df, with_conflicting_columns(table(spark, labels, LABEL_SCHEMA))
    )

    partial_spam = f"{generate_text(100, 5_000)} {make_spam_text(101, 2_000)}"
    rows = [
        (None, generate_text(102, 90_000)),
        (2, partial_spam),
        (2, partial_spam),
        (3, None),
        (4, ""),
    ]
    test_df = with_conflicting_columns(make_documents(spark, rows))
    actual = score_quality(test_df, model).collect()
    scores = [row.score for row in actual]
    assert scores[0] > 0.7 and scores[1] == scores[2] < 0.3 and scores[3:] == [0, 0]
    assert_conflicts_preserved(actual)
    assert drop_low_quality(test_df, model).collect() == test_df.take(1)


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        "beatledger.llm.quality.fit_attention", lambda bags, *_: len(bags)
    )
    documents_df = make_documents(spark, [(i, f"{i:0100d}") for i in range(20)])
    labels_df = table(spark, [(i, 1) for i in range(40)], LABEL_SCHEMA)
    assert fit_quality_model(documents_df, labels_df, max_documents=7) == 7
    assert fit_quality_model(documents_df, labels_df, max_bytes=550) == 5


def test_empty_tables(spark):
    model = fit_quality_model(make_documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        score_quality(make_documents(spark, [(1, "word")]), model).first().score == 0.5
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data, "labels")}
    actual = document_quality(spark, data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    for label in (0, 1):
        predictions = [
            r.predicted for r in actual if r.held_out and labels.get(r.doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) > 0.9
