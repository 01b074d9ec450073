"""Tests for walk-forward backtests: accuracy, test-month isolation and restarts."""

import math
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast import study
from dockcast.operators.folds import SCORE, VALID, FoldPlan
from dockcast.plans.baselines import forecast_error_quantiles
from dockcast.plans.baselines_sql import SORTED_ERRORS_BY_HOUR_SQL, TRAIN_WINDOWS_SQL
from dockcast.plans.dataset import read_dataset
from dockcast.plans.splits import SPLITS, rolling_fold_splits, select_split_rows
from dockcast.sources.inputs import Inputs
from dockcast.sources.stages import Stage
from tests.comparison import run_sql, collect_tuples
from tests.fold_truth import (
    assert_predictions_cover_splits,
    load_fold_labels,
    to_pandas,
)
from tests.made_up_inputs import make_hourly_readings, make_reading, write_inputs

LAST_MONTH_PLAN = FoldPlan(date(2015, 8, 1), n_folds=1)


@pytest.fixture(scope="module")
def results_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("walk-forward"))


def test_profiles_exclude_counts_before_train_start(spark, tmp_path):
    monday_counts = {
        datetime(2015, 5, 25): 100.0,
        datetime(2015, 6, 1): 2.0,
        datetime(2015, 7, 6): 4.0,
    }
    status_rows = [
        row
        for day, count in monday_counts.items()
        for row in make_hourly_readings(1, day, [0.0, count])
    ]
    status_rows += [make_reading(1, datetime(2015, 8, 3, 1), None, 1)]
    station_rows = [(1, 0.0, 0.0, 15, "Town", "1/1/2015")]
    inputs = Inputs(
        spark, write_inputs(tmp_path, station_status=status_rows, stations=station_rows)
    )
    folds = [
        replace(LAST_MONTH_PLAN, train_months=months).folds()[0] for months in (1, 11)
    ]
    dataset = read_dataset(inputs, folds)
    assert [dataset.rows(fold, VALID).first().mean_sid_level for fold in folds] == [
        2,
        51,
    ]
    assert [dataset.rows(fold, SCORE).first().mean_sid_level for fold in folds] == [
        3,
        106 / 3,
    ]


def test_downstream_jobs_can_select_fold_splits_from_saved_rows(
    spark, awkward_dir, tmp_path
):
    rolling_fold_splits(spark, awkward_dir, str(tmp_path))
    splits_df = select_split_rows(
        Stage(spark, f"{tmp_path}/fold_rows").load(), study.LAST_FOLD, *SPLITS
    )
    splits_df = to_pandas(splits_df.withColumn("prediction", F.lit(0.0)))
    assert_predictions_cover_splits(
        splits_df, load_fold_labels(awkward_dir).query("fold == 11"), *SPLITS
    )


@pytest.mark.parametrize("inputs", ["small_dir", "awkward_dir"])
def test_approximate_error_quantiles_are_within_rank_tolerance(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    hourly_rows = run_sql(SORTED_ERRORS_BY_HOUR_SQL, input_dir).to_pylist()
    errors_by_hour = {row["hour"]: row["errors"] for row in hourly_rows}
    estimates = collect_tuples(forecast_error_quantiles(spark, input_dir))
    assert {hour: n for hour, n, *_ in estimates} == {
        hour: len(e) for hour, e in errors_by_hour.items()
    }
    for hour, n, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_bound = errors_by_hour[hour][
                max(math.floor((probability - 0.002) * n), 1) - 1
            ]
            upper_bound = errors_by_hour[hour][
                min(math.ceil((probability + 0.002) * n), n) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
