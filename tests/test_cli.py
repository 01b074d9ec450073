"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from dockcast.cli import main
from dockcast.jobs import JOBS
from dockcast.sources import schemas
from dockcast.sources.stages import Stage
from tests.made_up_inputs import make_hourly_readings, write_table


def dockcast(command):
    return main(command.split())


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        dockcast("run --help")
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in JOBS)


def test_job_applies_cutoff_and_saves_result(spark, tiny_dir, tmp_path):
    path_args = f"--input {tiny_dir} --result {tmp_path}"
    assert dockcast(f"run observed_history {path_args} --cutoff 2014-01-01") == 0
    saved_df = Stage(spark, f"{tmp_path}/observed_history.parquet").load()
    assert {row.ts.year for row in saved_df.collect()} == {2013}


def test_rejects_unsupported_job_option(spark, tiny_dir):
    with pytest.raises(SystemExit, match="takes no cutoff"):
        dockcast(f"run input_audit --input {tiny_dir} --cutoff 2014-01-01")


def test_forecast_fails_when_template_is_not_fully_covered(
    spark, tiny_dir, tmp_path, caplog
):
    path_args = f"--input {tiny_dir} --stages {tmp_path}/stages"
    assert dockcast(f"features {path_args}") == 0
    assert (
        dockcast(
            f"forecast {path_args} --output {tmp_path}/out --models forest --folds 1"
        )
        == 1
    )
    assert "feature stage loaded" in caplog.text
    assert not (tmp_path / "out").exists()


def test_stream_processes_available_files_and_terminates(spark, tmp_path):
    readings = make_hourly_readings(1, datetime(2015, 1, 1), [3.0])
    write_table(tmp_path / "in" / "first.parquet", schemas.STATUS, readings)
    assert (
        dockcast(f"stream gap-fill --inbox {tmp_path}/in --output {tmp_path}/out") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out/filled").count() == 1
