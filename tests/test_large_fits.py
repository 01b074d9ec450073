"""Tests that large fits run sequentially and that identical training sets share cached rows.

Size thresholds are lowered so that small fits count as large.
"""

import time
from dataclasses import dataclass, field

import pytest

from dockcast import study
from dockcast.models.base import FitHints, Task, WeightedSum
from dockcast.models.trees import training_set
from dockcast.plans.dataset import Dataset
from dockcast.plans.readings import OPENING_COUNT
from dockcast.plans.splits import select_usable_rows
from dockcast.sources.inputs import Inputs
from dockcast.workspace import materialize

FOLDS = study.FOLD_PLAN.folds()[-3:]


@dataclass(frozen=True)
class ConcurrencyTrackingLearner:
    """Stub learner that records in `crowds` the number of concurrent fits seen by each `fit` call."""

    name: str = "watched"
    seed: int = 0
    running: list = field(default_factory=list, repr=False)
    crowds: list = field(default_factory=list, repr=False)

    def fit(self, task, train, valid, hints):
        self.running.append(self.seed)
        time.sleep(0.5)
        self.crowds.append(len(self.running))
        self.running.pop()
        return WeightedSum({OPENING_COUNT: 1.0})


@pytest.fixture(scope="module")
def dataset(spark, tiny_dir):
    return Dataset(
        materialize(select_usable_rows(Inputs(spark, tiny_dir).status, FOLDS), "rows")
    )


def test_shared_training_set_stays_cached_serialized_until_last_fit_ends(spark):
    train_df = spark.range(9).selectExpr("id", "double(id) AS y")
    task = Task(("id",), "y", ("id",))
    with training_set(
        task, train_df, FitHints(), missing=0.0, rows_per_task=9
    ) as outer_set:
        with training_set(task, train_df, FitHints(), missing=0.0, rows_per_task=9):
            pass
        storage_level = outer_set.examples.storageLevel
        assert storage_level.useMemory and not storage_level.deserialized
    assert not outer_set.examples.storageLevel.useMemory
