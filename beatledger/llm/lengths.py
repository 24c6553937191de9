"""Corpus token statistics derived from an exact histogram of document lengths.

The corpus is tokenized once. Suffix sums over the histogram then give totals, quantiles
and the tokens retained under any context limit, without rescanning the texts.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.documents import sanitize_utf8
from beatledger.llm.groups import with_running_totals
from beatledger.llm.scratch import CheckpointStore
from beatledger.llm.vocabulary import GENERAL_RANKS_FILE, TokenCounter, read_ranks

_LENGTHS_PER_SECTION = 256


def length_histogram(
    documents: DataFrame, ranks_file: str = GENERAL_RANKS_FILE
) -> DataFrame:
    """Return one row per distinct token count ``n_tokens`` of the ``text`` column.

    - ``n_docs``: number of documents of exactly this length;
    - ``docs_at_least``, ``tokens_at_least``: number of documents of at least this length, and
      their tokens; for the shortest length these are the corpus totals;
    - ``share_at_most``: fraction of documents of at most this length;
    - ``truncated_tokens``: total corpus tokens if every document is truncated to this length.

    Null and empty texts have length 0, long texts are tokenized in full, duplicate rows are
    counted separately, other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = TokenCounter(ranks.value)
        for batch in batches:
            lengths = [count_tokens(text.as_py()) for text in batch.column(0)]
            yield pa.record_batch({"n_tokens": pa.array(lengths, pa.int64())})

    length = F.col("n_tokens")
    lengths = documents.select(sanitize_utf8()).mapInArrow(
        compute_lengths, "n_tokens long"
    )
    counts_df = CheckpointStore(spark).store(
        lengths.groupBy(length).agg(F.count("*").alias("docs"))
    )
    bucketed_df = counts_df.withColumns(
        {
            "tokens": length * F.col("docs"),
            "section": -F.floor(length / _LENGTHS_PER_SECTION),
        }
    )
    cumulative_df = with_running_totals(
        bucketed_df, ["docs", "tokens"], [], [length.desc()]
    )
    dropped_tokens = F.col("tokens_before") - length * F.col("docs_before")
    return cumulative_df.select(
        length,
        F.col("docs").alias("n_docs"),
        (F.col("docs_before") + F.col("docs")).alias("docs_at_least"),
        (F.col("tokens_before") + F.col("tokens")).alias("tokens_at_least"),
        (1 - F.col("docs_before") / F.col("docs_total")).alias("share_at_most"),
        (F.col("tokens_total") - dropped_tokens).alias("truncated_tokens"),
    )


def _suffix_sum(col_name: str, bound: int) -> Column:
    """Return the suffix sum over lengths above ``bound``, which need not be in the histogram."""
    return F.coalesce(
        F.max(F.when(F.col("n_tokens") > bound, F.col(col_name))), F.lit(0)
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut, tokens_kept, tokens_cut`` per ``context_limit``; zeros for empty input."""

    def build_stats(limit: int) -> Column:
        truncated_docs = _suffix_sum("docs_at_least", limit)
        dropped_tokens = _suffix_sum("tokens_at_least", limit) - limit * truncated_docs
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            truncated_docs.alias("docs_cut"),
            (_suffix_sum("tokens_at_least", -1) - dropped_tokens).alias("tokens_kept"),
            dropped_tokens.alias("tokens_cut"),
        )

    return histogram.agg(F.array(*map(build_stats, limits)).alias("rows")).select(
        F.inline("rows")
    )


def length_quantiles(histogram: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Return the exact length quantile for each probability as ``share, n_tokens``.

    ``n_tokens`` is the smallest length that covers that fraction of documents, or null if none does.
    """
    n_docs = histogram.agg(_suffix_sum("docs_at_least", -1)).first()[0]
    cumulative_docs = n_docs - F.col("docs_at_least") + F.col("n_docs")

    def quantile(prob: float) -> Column:
        candidate = F.when(
            cumulative_docs >= Decimal(str(prob)) * n_docs, F.col("n_tokens")
        )
        return F.struct(
            F.lit(float(prob)).alias("share"), F.min(candidate).alias("n_tokens")
        )

    return histogram.agg(F.array(*map(quantile, probs)).alias("rows")).select(
        F.inline("rows")
    )
