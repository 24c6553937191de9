"""Test the token length histogram against tokenizing and truncating each document directly."""

import math
from collections import Counter

import tiktoken

from beatledger.llm.jobs import token_lengths
from beatledger.llm.lengths import length_histogram, length_quantiles, truncation_stats
from beatledger.llm.vocabulary import GENERAL_RANKS_FILE, TokenCounter, read_ranks
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from tests.tables import assert_rows, read_rows

# Pre-tokenization regex published with the vocabulary.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def sorted_token_lengths(texts):
    ranks = read_ranks(GENERAL_RANKS_FILE)
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return sorted(len(encoding.encode_ordinary(text or "")) for text in texts)


def brute_force_histogram(lengths):
    for length, count in Counter(lengths).items():
        tail = [n for n in lengths if n >= length]
        cdf = sum(n <= length for n in lengths) / len(lengths)
        yield length, count, len(tail), sum(tail), cdf, sum(
            min(n, length) for n in lengths
        )


def test_histogram_truncation_and_quantiles_with_edge_case_rows(spark):
    whitespace_text = (
        generate_text(1, 30_000) + " " * 500 + "x" + "\n" * 301 + "y\x1c" + " \n" * 99
    )
    texts = [None, "", "<|endoftext|>", "same", "same", whitespace_text]
    texts += [generate_text(i, i * 90) for i in range(44)]
    lengths = sorted_token_lengths(texts)
    histogram_df = length_histogram(
        with_conflicting_columns(make_documents(spark, [(None, t) for t in texts]))
    )
    assert_rows(histogram_df, brute_force_histogram(lengths))

    limits = [0, 1, 500, lengths[20], 10**9]
    quantiles = [0.14, 0.5, 0.99, 1.0]
    retained = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert_rows(
        truncation_stats(histogram_df, limits),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                retained[limit],
                sum(lengths) - retained[limit],
            )
            for limit in limits
        ],
    )
    ranks = [math.ceil(round(quantile * len(lengths), 9)) for quantile in quantiles]
    assert_rows(
        length_quantiles(histogram_df, quantiles),
        zip(quantiles, (lengths[r - 1] for r in ranks)),
    )


def test_token_counter_handles_long_whitespace_run():
    assert (
        TokenCounter(read_ranks(GENERAL_RANKS_FILE))(" " * 2_000_000 + "x") == 2_000_000
    )


def test_empty_table(spark):
    histogram_df = length_histogram(make_documents(spark, []))
    assert histogram_df.collect() == []
    assert_rows(truncation_stats(histogram_df, [8]), [(8, 0, 0, 0)])
    assert_rows(length_quantiles(histogram_df, [0.5]), [(0.5, None)])


def test_job_matches_brute_force(spark, small_data):
    lengths = sorted_token_lengths(
        row["text"] for row in read_rows(small_data, "documents")
    )
    assert_rows(token_lengths(spark, small_data), brute_force_histogram(lengths))
