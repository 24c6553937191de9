"""Test the tiled correlation operators against a brute-force pairwise reference."""

import itertools

import numpy as np
import pytest

from beatledger.operators import correlation, tiles
from beatledger.operators.columns import create_small_dataframe
from beatledger.operators.components import connected_components
from beatledger.operators.series import Series
from beatledger.plans import correlations
from beatledger.plans.trends import block_year_series
from tests.tables import assert_rows, expected_rows, incident, write_tables

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_series(spark, counts):
    df = create_small_dataframe(
        spark, list(counts.items()), "key STRING, counts ARRAY<BIGINT>"
    )
    return Series(df.repartition(3), ["key"], range(len(next(iter(counts.values())))))


def pairwise_correlations(counts):
    """Return the correlation of each ordered pair of distinct keys, skipping constant series."""
    keys = [key for key, values in counts.items() if len(set(values)) > 1]
    matrix = np.corrcoef([counts[key] for key in keys]).round(9).tolist()
    return {
        (a, b): matrix[i][j]
        for (i, a), (j, b) in itertools.permutations(enumerate(keys), 2)
    }


def top_k_pairs(pairs, k):
    return sorted(pairs.items(), key=lambda item: (-item[1], item[0]))[:k]


@pytest.fixture(scope="module")
def counts():
    """Return series with small counts so that many correlations tie; a third are identical."""
    random_series = np.random.default_rng(3).poisson(1.2, (60, 5)).tolist()
    series = [*random_series, [2] * 5, [0] * 5, *[[1, 2, 3, 4, 6]] * 30]
    return {str(index * 7919 % 1000): values for index, values in enumerate(series)}


@pytest.fixture(params=[4, 30, 1_000])
def tile_keys(request):
    return request.param


def test_correlation_matrix_matches_reference(spark, counts, tile_keys):
    reference = pairwise_correlations(counts)
    expected = [
        (*pair, reference.get(pair))
        for pair in itertools.combinations(sorted(counts), 2)
    ]
    assert_rows(
        correlation.compute_correlation_matrix(make_series(spark, counts), tile_keys),
        expected,
    )


@pytest.mark.parametrize("k", [7, 600])
def test_top_k_pairs_match_reference(spark, counts, tile_keys, k):
    pairs = {
        pair: r
        for pair, r in pairwise_correlations(counts).items()
        if pair[0] < pair[1]
    }
    expected = [
        (rank, *pair, r) for rank, (pair, r) in enumerate(top_k_pairs(pairs, k), 1)
    ]
    assert_rows(
        correlation.find_top_k_pairs(make_series(spark, counts), k, tile_keys), expected
    )


def test_top_k_partners_match_reference(spark, counts, tile_keys):
    reference = pairwise_correlations(counts)
    expected = [
        (*pair, r, rank)
        for key in counts
        for rank, (pair, r) in enumerate(
            top_k_pairs(
                {pair: r for pair, r in reference.items() if pair[0] == key}, 3
            ),
            1,
        )
    ]
    assert_rows(
        correlation.find_top_k_partners(make_series(spark, counts), 3, tile_keys),
        expected,
    )


def test_correlated_groups_match_reference(spark, counts, tile_keys):
    edges = [pair for pair, r in pairwise_correlations(counts).items() if r >= 0.9]
    groups = {key: {key} for key in counts}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    expected = [
        (key, min(group), len(group), sum(a == key for a, _ in edges))
        for key, group in groups.items()
    ]
    assert_rows(
        correlation.find_correlated_groups(make_series(spark, counts), 0.9, tile_keys),
        expected,
    )


def test_connected_components_on_long_chains_with_random_ids(spark):
    chains = np.random.default_rng(1).permutation(300).reshape(2, -1).tolist()
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)] + [
        (900, 900)
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a INT, b INT"), "a", "b"
    )
    assert_rows(
        components_df,
        [(node, min(chain)) for chain in chains for node in sorted(chain)[1:]],
    )


def assert_near_optimal(actual, counts, tolerance):
    reference = pairwise_correlations(counts)
    max_corr = {}
    for (key, _), r in reference.items():
        max_corr[key] = max(r, max_corr.get(key, -1))
    assert sorted(row[0] for row in actual) == sorted(max_corr)
    for key, n, partner, r in actual:
        assert n == sum(counts[key])
        assert r == pytest.approx(reference[key, partner], abs=2e-9)
        assert r >= max_corr[key] - tolerance


def test_similar_series_are_within_tolerance(spark, counts, tile_keys):
    actual = correlation.find_similar_series(
        make_series(spark, counts), 0.02, tile_keys
    ).collect()
    assert_near_optimal(actual, counts, 0.02)


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_every_block_has_near_optimal_match(spark, request, tables):
    folder = request.getfixturevalue(tables)
    yearly_counts = expected_rows(block_year_series, folder).sort_values("year")
    counts = yearly_counts.groupby("block")["n"].agg(list).to_dict()
    assert_near_optimal(
        correlations.approx_similar_blocks(spark, folder).collect(), counts, 0.02
    )


def test_outlier_series_searches_one_candidate_per_cell(spark, monkeypatch):
    candidate_counts = []
    original_search = tiles.nearest_per_tile

    def search_spy(probes, candidates, tile_keys):
        candidate_counts.append(candidates.rows.count())
        return original_search(probes, candidates, tile_keys)

    monkeypatch.setattr(tiles, "nearest_per_tile", search_spy)
    counts = {
        f"crowd {n}": [1_000 + n % 3, 2_000 + n % 5, 4_000 + n % 7] for n in range(300)
    }
    counts["lone"] = [9, 1, 2]
    actual = correlation.find_similar_series(make_series(spark, counts), 0.02).collect()
    assert_near_optimal(actual, counts, 0.02)
    assert candidate_counts == [2]


def test_similarity_search_is_empty_without_candidates(spark, empty_data):
    series = make_series(spark, {"varies": [1, 2, 4], "constant": [3, 3, 3]})
    assert correlation.find_similar_series(series, 0.02).isEmpty()
    assert correlations.approx_similar_blocks(spark, empty_data).isEmpty()


def test_zero_fills_only_years_present_in_dataset(spark, tmp_path):
    years_by_beat = {
        "1": [2015, 2016, 2016, 2019, 2019, 2019],
        "2": [2019],
        "3": [2015, 2016, 2019],
    }
    beat_years = [
        (beat, year) for beat, years in years_by_beat.items() for year in years
    ]
    rows = [
        incident(n, f"{year}-01-01", beat=beat)
        for n, (beat, year) in enumerate(beat_years)
    ]
    matrix_df = correlations.beat_correlation_matrix(
        spark, write_tables(tmp_path, incidents=rows)
    )
    assert_rows(
        matrix_df, [("1", "2", 0.866025404), ("1", "3", None), ("2", "3", None)]
    )


def test_lagged_correlation_handles_lags_longer_than_series(spark):
    series = make_series(spark, {"a": [1, 5, 2, 9], "b": [7, 1, 5, 2]})
    pairs_df = create_small_dataframe(
        spark, [("a", "b"), ("a", "unknown")], "key_a STRING, key_b STRING"
    )
    actual_df = correlation.correlate_with_delay(series, pairs_df, 5).select(
        "delay", "overlap", "corr"
    )
    assert_rows(
        actual_df, [(1, 3, 1.0), (2, 2, -1.0), (3, 1, None), (4, 0, None), (5, 0, None)]
    )


def test_large_counts_do_not_overflow(spark):
    base = 10**11
    series = make_series(
        spark, {"a": [base, 2 * base, 3 * base], "b": [base, base + 1, base + 2]}
    )
    pairs_df = create_small_dataframe(spark, [("a", "b")], "key_a STRING, key_b STRING")
    assert_rows(correlation.compute_correlation_matrix(series), [("a", "b", 1.0)])
    assert_rows(correlation.correlate_pairs(series, pairs_df), [("a", "b", 1.0)])
