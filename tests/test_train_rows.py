"""Tests that training data prep minimizes shuffle and storage without changing the fitted trees."""

import math
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dockcast.models.base import FitHints, InputLayout, RowOrder, Task
from dockcast.models.trees import to_labelled_vectors, training_set
from dockcast.operators.folds import HOLDOUT, TRAIN, VALID
from dockcast.operators.joins import BROADCAST_LIMIT_KEY
from dockcast.operators.partitions import SHUFFLE_ROWS_PER_TASK_KEY
from dockcast.plans.dataset import BIKE_COUNT_TASK, read_dataset
from dockcast.sources.inputs import Inputs
from dockcast.study import LAST_FOLD
from dockcast.workspace import RELEASE_INTERVAL_KEY
from tests.comparison import get_executed_plan


@pytest.fixture(scope="module")
def dataset(spark, tiny_dir):
    return read_dataset(Inputs(spark, tiny_dir), [LAST_FOLD], (TRAIN, VALID, HOLDOUT))


def test_unreferenced_shuffle_files_are_cleaned_up_during_large_fit(spark, configure):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            name
            for name in disk_manager.getAllFiles().mkString("|").split("|")
            if "shuffle_" in name
        }

    configure(SHUFFLE_ROWS_PER_TASK_KEY, 1)
    configure(RELEASE_INTERVAL_KEY, 1)
    df = spark.range(9).selectExpr("id", "double(id) AS y")
    task = Task(("id",), "y", ("id",))
    with training_set(task, df, FitHints(), missing=0.0, rows_per_task=9):
        files_before, shuffled_df = list_shuffle_files(), df.repartition(2, "y")
        shuffled_df.collect()
        new_files = list_shuffle_files() - files_before
        deadline = time.monotonic() + 60
        del shuffled_df
        while new_files & list_shuffle_files() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert new_files and not new_files & list_shuffle_files()


@pytest.mark.parametrize(("limit", "joined_last"), [(10**8, True), (0, False)])
def test_slot_features_are_joined_after_shuffle_only_if_broadcastable(
    dataset, configure, limit, joined_last
):
    def collect_ids_and_hashes(df):
        return df.select(
            F.monotonically_increasing_id(), F.xxhash64(*df.columns)
        ).collect()

    configure(BROADCAST_LIMIT_KEY, limit)
    order = RowOrder(BIKE_COUNT_TASK.key, n_tasks=3)
    train_df = dataset.rows(LAST_FOLD, TRAIN, order)
    post_shuffle_plan, _, _ = get_executed_plan(train_df).partition(
        "Exchange hashpartitioning"
    )
    assert ("Join" in post_shuffle_plan) == joined_last
    assert collect_ids_and_hashes(train_df) == collect_ids_and_hashes(
        order.arrange(dataset.rows(LAST_FOLD, TRAIN))
    )


def test_labelled_vectors_impute_non_finite_values_without_higher_order_functions(
    spark,
):
    rows = [(1.5, 7), (None, 3), (math.nan, None), (math.inf, 5), (-math.inf, 7)]
    df = spark.createDataFrame(rows, "x double, kind bigint").withColumn(
        "y", F.lit(0.0)
    )
    vectors_df = to_labelled_vectors(
        df, InputLayout(("x", "kind"), -1e15, {"kind": [3, 7]}), "y"
    )
    assert "lambdafunction" not in get_executed_plan(vectors_df)
    expected = [[1.5, 1], [-1e15, 0], [-1e15, 2], [-1e15, 2], [-1e15, 1]]
    assert [list(vector) for _, vector in vectors_df.collect()] == expected
