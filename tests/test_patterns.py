"""Test hourly profile clustering and arrest probability estimates."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from beatledger.plans.maintenance import load_incident_table
from beatledger.plans.patterns import arrest_likelihood, beat_profile_clusters
from tests.tables import assert_rows, expected_rows, incident, read_rows, write_tables

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_each_beat_is_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = expected_rows(load_incident_table, data_dir).dropna(subset="ts")
    events = events[
        events["beat"].isin([row["beat"] for row in read_rows(data_dir, "beats")])
    ]
    profiles = pd.crosstab(events["beat"], events["ts"].dt.hour, normalize="index")

    clusters = beat_profile_clusters(spark, data_dir).toPandas()
    actual = clusters.set_index("beat")
    assert actual["n"].to_dict() == events["beat"].value_counts().to_dict()
    centroids = profiles.groupby(actual["cluster_id"]).mean()
    assert len(centroids) == 4
    for beat, row in actual.iterrows():
        distances = np.sqrt(((centroids - profiles.loc[beat]) ** 2).sum(axis=1))
        assert row["distance"] == pytest.approx(distances[row["cluster_id"]], abs=1e-9)
        assert row["distance"] <= distances.min() + 1e-6
        assert row["cluster_id"] == min(
            actual.index[actual["cluster_id"] == row["cluster_id"]]
        )

    request.getfixturevalue("like_a_cluster")
    assert_rows(
        beat_profile_clusters(spark, data_dir), clusters.itertuples(index=False)
    )


@pytest.mark.parametrize(
    "hours", [[], [5, 5], [5, 9, 5], [1, 2, 3, 1], [1] * 30 + [2, 3, 4]]
)
def test_up_to_k_distinct_profiles_form_separate_clusters(spark, tmp_path, hours):
    beats = [f"{n:04d}" for n in range(len(hours))]
    rows = [
        incident(n, datetime(2018, 1, 1, hour), beat=beats[n])
        for n, hour in enumerate(hours)
    ]
    data_dir = write_tables(
        tmp_path, incidents=rows, beats=[{"beat": beat} for beat in beats]
    )
    expected = [
        (beat, 1, beats[hours.index(hour)], 0.0) for beat, hour in zip(beats, hours)
    ]
    assert_rows(beat_profile_clusters(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_arrest_brier_score_is_no_worse_than_per_code_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled = expected_rows(load_incident_table, data_dir).dropna(
        subset=["ts", "arrest"]
    )
    labelled = (
        labelled.drop_duplicates("incident_id")
        .set_index("incident_id")
        .astype({"arrest": bool})
    )
    train = labelled[labelled["ts"] < "2018"]
    test = labelled[labelled["ts"] >= "2018"]
    baseline = (
        test["iucr"]
        .map(train.groupby("iucr")["arrest"].mean())
        .fillna(train["arrest"].mean())
    )

    predictions = arrest_likelihood(spark, data_dir).toPandas().set_index("incident_id")
    assert predictions["arrest"].sort_index().equals(test["arrest"].sort_index())
    assert predictions["probability"].between(0, 1).all()
    brier_score = ((predictions["probability"] - test["arrest"]) ** 2).mean()
    assert brier_score <= ((baseline - test["arrest"]) ** 2).mean() + 0.005


def make_night_arrest_incidents(test_label):
    """Return synthetic training incidents with a high night-time arrest rate, plus three to score."""
    rng = random.Random(8)
    rows = []
    for n in range(6_000):
        hour = rng.choice([2, 14])
        arrested = rng.random() < (0.8 if hour == 2 else 0.2)
        rows.append(incident(n, datetime(2017, 1, 2, hour), arrest=str(arrested)))
    return [
        *rows,
        incident(-1, "2018-01-01 02:00", arrest=test_label),
        incident(-2, "2018-01-01 14:00", arrest=test_label),
        incident(-3, "2018-06-06 07:00", arrest=test_label, iucr=None, beat="new"),
    ]


def test_probability_depends_on_features_without_label_leakage(spark, tmp_path):
    data_dirs = [
        write_tables(tmp_path / flag, incidents=make_night_arrest_incidents(flag))
        for flag in "yn"
    ]
    first, second = (
        arrest_likelihood(spark, path).drop("arrest").collect() for path in data_dirs
    )
    assert_rows(first, second)
    assert dict(first) == pytest.approx({-1: 0.8, -2: 0.2, -3: 0.5}, abs=0.06)


def test_probability_is_null_without_training_rows(spark, empty_data, tmp_path):
    data_dir = write_tables(tmp_path, incidents=[incident(1, "2019-01-01")])
    assert arrest_likelihood(spark, data_dir).collect() == [(1, False, None)]
    assert arrest_likelihood(spark, empty_data).collect() == []
