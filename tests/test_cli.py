"""Tests for the CLI and the Spark session's shared folder."""

from types import SimpleNamespace

import pytest

from beatledger.cli import parse_job_arguments, main
from beatledger.jobs import JOBS
from beatledger.models.weekly import ModelSpec
from beatledger.runtime import SHARED_FOLDER_SETTING, get_job_folder, get_shared_folder
from beatledger.versions import get_current_path


def test_runs_job_with_parameters_and_prints_result(
    spark, small_data, tmp_path, capsys
):
    statement = "statement=SELECT count(*) AS n_rows FROM recent"
    options = ["--output", str(tmp_path), "--set", "view=recent", "--set", statement]
    main(["sql_over_view", small_data, *options])
    n_rows = spark.read.parquet(f"{small_data}/incidents.parquet").count()
    assert f"|{n_rows}" in capsys.readouterr().out
    saved_df = spark.read.parquet(
        get_current_path(spark, f"{tmp_path}/results/sql_over_view")
    )
    assert saved_df.collect() == [(n_rows,)]


def test_passes_output_folder_to_publishing_job(spark, small_data, tmp_path):
    options = ["--output", str(tmp_path), "--set", "k=2", "--set", "years=[2003]"]
    main(["top_blocks", small_data, "--save", *options])
    assert (
        spark.read.parquet(
            get_current_path(spark, f"{tmp_path}/results/top_blocks")
        ).count()
        == 2
    )
    assert (
        spark.read.csv(
            get_current_path(spark, f"{tmp_path}/top_blocks"), header=True
        ).count()
        == 2
    )


def test_nested_config_overrides_only_specified_fields():
    arguments = parse_job_arguments(
        JOBS["weekly_forecast"], ['model={"trees": 50}', "train_share=0.5"]
    )
    assert arguments == {"model": ModelSpec(trees=50), "train_share": 0.5}


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["top_blocks", "anywhere", "--set", "limit=3"])
    assert "years, k" in capsys.readouterr().err


def test_outputs_default_to_new_folders_on_shared_storage(spark):
    first, second = (get_job_folder(spark, None, "report") for _ in range(2))
    assert first != second and first.startswith(get_shared_folder(spark))


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
