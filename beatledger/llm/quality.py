"""Document quality classification with attention-based multiple-instance learning.

Labels apply to whole documents, but quality problems are often local. Every passage is therefore
encoded, and learned attention weights determine its contribution to the document's score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.llm.attention import AttentionModel, fit_attention
from beatledger.llm.batches import map_partition_rows, iter_text_slices
from beatledger.llm.documents import keyed, unnest_rows
from beatledger.llm.passages import N_FEATURES, extract_passage_features
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_SCORE = 0.3

_SLICE_BYTES = 4 << 20


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample labelled documents as ``draw, label, text``, in seeded order up to either limit."""
    valid_labels_df = labels.where(F.col("quality").isin(0, 1))
    targets_df = valid_labels_df.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    keyed_df = keyed(documents)
    sizes_df = keyed_df.select(
        "key", "row.doc_id", F.octet_length("row.text").alias("size")
    )
    eligible_df = (
        sizes_df.where(F.col("size").between(1, max_bytes))
        .distinct()
        .join(targets_df, "doc_id")
    )
    hashed_df = eligible_df.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    sample_df = (
        hashed_df.orderBy("draw")
        .limit(max_documents)
        .withColumn("spent", F.sum("size").over(Window.orderBy("draw")))
        .where(F.col("spent") <= max_bytes)
    )
    return (
        keyed_df.join(F.broadcast(sample_df), "key")
        .select("draw", "label", "row.text")
        .distinct()
    )


def _build_feature_bags(rows: Iterator[tuple]) -> Iterator[tuple]:
    for sort_key, label, text in rows:
        yield sort_key, label, extract_passage_features(pa.array([text]))[1].tobytes()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> AttentionModel:
    """Fit a model to predict ``labels.quality`` (0 or 1) from full texts, joined on ``doc_id``.

    The model is fitted on a sample of at most ``max_documents`` labelled documents and
    ``max_bytes`` of text, whose features take about as many bytes. Null labels, IDs and texts and
    empty texts are ignored, rows are deduplicated, and conflicting labels are averaged.
    With no training examples, the model scores every text 0.5.
    """
    sample_df = _sample_training_data(documents, labels, max_documents, max_bytes, seed)
    encoded_df = sample_df.withColumn("text", F.col("text").cast("binary"))
    examples = sorted(
        map_partition_rows(
            encoded_df, _build_feature_bags, "draw long, label double, bag binary"
        ).collect()
    )
    bags = [
        np.frombuffer(row.bag, np.float32).reshape(-1, N_FEATURES) for row in examples
    ]
    return fit_attention(
        bags, np.array([row.label for row in examples]), N_FEATURES, steps, seed
    )


def _score_column(model: AttentionModel) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in iter_text_slices(texts, _SLICE_BYTES):
            bag_sizes, features = extract_passage_features(texts[chunk])
            scores[chunk][bag_sizes > 0] = model.forward(
                bag_sizes[bag_sizes > 0], features
            ).scores
        return pa.array(scores)

    return score(F.coalesce("text", F.lit("")))


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add or replace ``score``, the probability of good quality, using all passages of ``text``.

    Null and empty texts have no passages and score 0. Identical texts and duplicate rows get the
    same score, other columns pass through unchanged, and empty input returns no rows.
    """
    score = _score_column(model).alias("score")
    return unnest_rows(
        documents.select(F.struct("*").alias("row"), score), score=F.col("score")
    )


def drop_low_quality(
    documents: DataFrame, model: AttentionModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    return documents.where(_score_column(model) >= min_score)
