"""Tests that task size stays bounded as data grows, using a lowered rows-per-task limit."""

import re

import pytest

from dockcast import study
from dockcast.jobs import JOBS
from dockcast.operators.folds import TRAIN
from dockcast.operators.partitions import SHUFFLE_ROWS_PER_TASK_KEY
from dockcast.plans import (
    baselines_sql,
    cutoff_features_sql,
    dataset_sql,
    occupancy_sql,
)
from dockcast.plans.dataset import read_dataset
from dockcast.sources.inputs import Inputs
from tests.comparison import assert_same_rows, get_executed_plan, run_sql

EXPECTED_SQL = {
    "slot_profiles_all_cutoffs": occupancy_sql.ALL_SLOT_PROFILES_SQL,
    "leak_free_monthly_features": occupancy_sql.LEAK_FREE_FEATURES_SQL,
    "train_window_features": cutoff_features_sql.TRAIN_WINDOW_FEATURES_SQL,
    "fold_dataset_build": dataset_sql.FOLD_DATASET_SQL,
    "walk_forward_baseline": baselines_sql.BASELINE_FORECASTS_SQL,
}


@pytest.fixture(autouse=True)
def small_tasks(configure, no_automatic_broadcast):
    configure(SHUFFLE_ROWS_PER_TASK_KEY, 400)


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_large_input_scales_beyond_session_shuffle_partitions(spark, tiny_dir, job):
    result_df = JOBS[job](spark, tiny_dir)
    assert_same_rows(result_df, run_sql(EXPECTED_SQL[job], tiny_dir))
    assert result_df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def find_implicit_slot_shuffles(df):
    plan = get_executed_plan(df)
    return re.findall(
        r"Exchange hashpartitioning\(.*week_num#.*ENSURE_REQUIREMENTS", plan
    )


def test_single_cutoff_feature_join_has_bounded_task_size(spark, configure, tiny_dir):
    dataset = read_dataset(Inputs(spark, tiny_dir), [study.LAST_FOLD], [TRAIN])
    configure(SHUFFLE_ROWS_PER_TASK_KEY, 100)
    train_df = dataset.rows(study.LAST_FOLD, TRAIN)
    assert not find_implicit_slot_shuffles(train_df)
    expected = run_sql(
        f"FROM ({dataset_sql.FOLD_DATASET_SQL}) WHERE split = 'train'", tiny_dir
    )
    assert_same_rows(train_df.select(*expected.column_names), expected)


def test_train_window_comparison_has_bounded_task_size(spark, tiny_dir):
    result_df = JOBS["train_window_comparison"](spark, tiny_dir)
    assert not find_implicit_slot_shuffles(result_df)
    assert_same_rows(result_df, run_sql(baselines_sql.TRAIN_WINDOWS_SQL, tiny_dir))
