"""Test ward imputation against a brute-force reference. All incidents are synthetic."""

import random
import re
from datetime import datetime, timedelta

import pytest

from beatledger.operators.columns import create_small_dataframe
from beatledger.operators.repairs import impute_wards
from tests.tables import assert_rows, incident, write_tables, format_export_timestamp

pytestmark = pytest.mark.usefixtures("side_by_side")

SCHEMA = "incident_id BIGINT, block STRING, date_text STRING, ward STRING"
BLOCKS = {"A ST": "A ST", " a  st": "A ST", "B ST": "B ST", " ": None, None: None}
WARDS = {"07": 7, "12": 12, "50": 50, "51": None, None: None}


@pytest.mark.parametrize("busy_rows", [0, 120, 10_000])
def test_imputation_on_dirty_data_matches_reference_across_skew_thresholds(
    spark, busy_rows
):
    rng = random.Random(0)
    start = datetime(2018, 1, 1)
    timestamps = [None, *(start + timedelta(days=30 * step) for step in range(40))]
    # Include null and repeated IDs, in both exact duplicates and conflicting rows.
    ids = [*range(-150, 150), *range(30), *[None] * 30]
    rows = [
        (i, rng.choice([*BLOCKS]), rng.choice(timestamps), rng.choice([*WARDS]))
        for i in ids
    ]
    rows += [*rows[:40], (999, "LONE ST", start, None)]

    normalized_rows = {
        (i, BLOCKS.get(block, block), ts, WARDS[ward]) for i, block, ts, ward in rows
    }
    events = [event for event in normalized_rows if event[1] and event[2]]
    donors = [event for event in events if event[0] is not None and event[3]]

    def find_nearest_donor(block, ts):
        candidates = [
            (abs(donor_ts - ts), i, ward)
            for i, donor_block, donor_ts, ward in donors
            if donor_block == block
        ]
        return min(candidates, default=(None, None, None))[1:]

    raw_rows = [
        (i, block, format_export_timestamp(ts) if ts else "never", ward)
        for i, block, ts, ward in rows
    ]
    assert_rows(
        impute_wards(
            create_small_dataframe(spark, raw_rows, SCHEMA), busy_rows=busy_rows
        ),
        [
            (i, *find_nearest_donor(block, ts))
            for i, block, ts, ward in events
            if not ward
        ],
    )


def test_imputation_returns_no_rows_for_empty_input(spark):
    assert impute_wards(create_small_dataframe(spark, [], SCHEMA)).collect() == []


def test_non_skewed_blocks_are_shuffled_and_sorted_once(
    spark, like_a_cluster, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path, incidents=[incident(1, ward="7"), incident(2, ward=None)]
    )
    imputed_df = impute_wards(spark.read.parquet(f"{data_dir}/incidents.parquet"))
    assert imputed_df.collect() == [(2, 1, 7)]
    imputed_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["block"]
    assert plan.count("Sort [") == 1
