"""Language identification with unigram models marginalised over all segmentations.

Each language has a probability for each subword piece of a fixed public vocabulary. A text's
likelihood is the sum over every segmentation of its words into pieces, computed with the
forward algorithm. The probabilities are learned by expectation maximisation, as in Kudo,
"Subword Regularization" (2018), from the words of all labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.llm.batches import flatten_words, iter_text_slices
from beatledger.llm.documents import sanitize_utf8, unnest_rows
from beatledger.llm.lattice import PieceTrie, build_word_lattices
from beatledger.llm.scratch import CheckpointStore
from beatledger.llm.vocabulary import MULTILINGUAL_RANKS_FILE, read_ranks
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SLICE_BYTES = 12 << 20
_SMOOTHING_WEIGHT = 1e-3


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each lowercased word's text index and word ID, plus the distinct words."""
    text_indices, words = flatten_words(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    encoded = words.dictionary_encode()
    return text_indices, encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with a log prior and a column of piece log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie: PieceTrie

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language log-likelihood matrix, scoring each distinct word once."""
        text_indices, word_ids, words = _tokenize(texts)
        word_scores = np.zeros((len(words), len(self.languages)))
        for segment_word_ids, lattice in build_word_lattices(self.trie, words):
            np.add.at(
                word_scores, segment_word_ids, lattice.log_likelihoods(self.log_probs)
            )
        columns = [
            np.bincount(text_indices, col[word_ids], len(texts))
            for col in word_scores.T
        ]
        return np.stack(columns, axis=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely ``language`` and its posterior probability ``score``."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for chunk in iter_text_slices(texts, _SLICE_BYTES) if self.languages else ():
            joint = self.log_likelihoods(texts[chunk]) + self.log_priors
            has_letter = np.array(pc.match_substring_regex(texts[chunk], r"\p{L}"))
            predicted = np.array(self.languages, object)[joint.argmax(axis=1)]
            languages[chunk] = np.where(has_letter, predicted, UNDETERMINED)
            scores[chunk] = has_letter / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["language", "score"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_text_slices(texts, _SLICE_BYTES):
                _, word_ids, words = _tokenize(texts[chunk])
                columns = [
                    pa.repeat(language, len(words)),
                    words,
                    np.bincount(word_ids),
                ]
                yield pa.record_batch(columns, ["language", "word", "n"])


def _expected_counts(
    words_df: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in each language's words (the E-step)."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["language"], language))
                lang_log_probs = log_probs[:, language].copy()
                word_counts = group["n"].to_numpy()
                for segment_word_ids, lattice in build_word_lattices(
                    trie, group["word"]
                ):
                    counts = lattice.expected_counts(
                        lang_log_probs, word_counts[segment_word_ids]
                    )
                    totals[language] = totals.get(language, 0) + counts
        for language, counts in totals.items():
            pieces = np.flatnonzero(counts)
            columns = [pieces, np.full(len(pieces), language), counts[pieces]]
            yield pa.record_batch(columns, ["piece", "language", "n"])

    partial_counts_df = words_df.mapInArrow(
        count_pieces, "piece long, language long, n double"
    )
    total_counts = partial_counts_df.groupBy("piece", "language").sum("n").toArrow()
    pieces, languages, values = (column.to_numpy() for column in total_counts.columns)
    counts = np.zeros(log_probs.shape)
    counts[pieces, languages] = values
    return counts


def fit_language_model(
    documents: DataFrame, ranks_file: str = MULTILINGUAL_RANKS_FILE, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row that has a ``lang`` and at least one letter.

    Duplicate rows are counted separately. With no eligible rows, the model has no languages. The
    model is shipped to every task, so more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    trie = PieceTrie(list(read_ranks(ranks_file)))
    labelled_df = documents.select("lang", sanitize_utf8().alias("text")).where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = (
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents have more than {MAX_LANGUAGES} different languages"
        )
    languages = [row[0] for row in lang_counts]
    n_docs = np.array([row[1] for row in lang_counts])
    log_probs = np.full(
        (trie.n_pieces, len(languages)), -np.log(trie.n_pieces), np.float32
    )
    if languages:
        checkpoints = CheckpointStore(documents.sparkSession)
        language_id = F.array_position(F.lit(languages), F.col("lang")) - 1
        texts_df = labelled_df.select(language_id.alias("language"), "text")
        counts_df = texts_df.mapInArrow(
            _count_words, "language long, word string, n long"
        )
        words_df = checkpoints.store(
            counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            counts = _expected_counts(words_df, trie, log_probs)
            scaled_probs = (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(axis=0)
            log_probs = np.log(scaled_probs + _SMOOTHING_WEIGHT / trie.n_pieces).astype(
                np.float32
            )
        checkpoints.discard(words_df)
    return LanguageModel(languages, np.log(n_docs / n_docs.sum()), log_probs, trie)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior probability ``score``, using only ``text``.

    Texts are not truncated. A null text or one with no letters gets ``und`` and 0, as does every
    text if the model has no languages. Ties are broken by language name, ascending. Duplicate rows
    get the same result, other columns pass through, and empty input returns no rows.
    """

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    scored_df = documents.select(
        F.struct("*").alias("row"), predict(sanitize_utf8()).alias("guess")
    )
    return unnest_rows(
        scored_df, lang_pred=F.col("guess.language"), score=F.col("guess.score")
    )
