"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicts_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def write_data_folder(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(table(spark, tables.get(name, []), schema))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_text("passage", 60)
    benchmark_text = generate_text("item", 20)
    clean = {i: generate_text(i, 200) for i in range(40)} | {
        None: generate_text("no id", 200)
    }
    spam = {
        i: generate_text(i, 200).upper().replace(" ", "!!! ") for i in range(100, 120)
    }
    stage_cases = {
        200: clean[0],
        201: clean[1] + " ka",
        202: f"{generate_text(202, 200)}. {passage}",
        203: f"{passage}, {generate_text(203, 20_000)}",
        204: f"{generate_text(204, 200)} {benchmark_text}",
        205: None,
        206: "",
    }
    rows = [*(clean | spam | stage_cases).items(), (2, clean[2])]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        documents=[(doc_id, text, None, None, None) for doc_id, text in rows],
        labels=[(i, 1) for i in range(20)] + [(i, 0) for i in range(100, 110)],
        benchmark=[(1, benchmark_text)],
    )
    actual = corpus_pipeline.run(spark, data_dir).collect()

    expected = clean | {i: stage_cases[i].replace(passage, "") for i in (202, 203)}
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        expected.items()
    )
    assert all(row.n_chars == len(row.text) and row.epoch == 0 for row in actual)
    assert_conflicts_preserved(actual, but=["block"])


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path)).collect() == []
    )
