"""Shared code for boosted trees and random forests: data preparation, scoring and persistence."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import ClassVar, NamedTuple, Self

from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.models.base import (
    ArrayModel,
    FitRecord,
    FitHints,
    InputLayout,
    Learner,
    NoTrainingRows,
    RowOrder,
    Task,
)
from dockcast.models.packed import PackedRows, should_pack
from dockcast.models.summary import MAX_CATEGORIES, TrainSummary, summarize_by
from dockcast.sources import files
from dockcast.workspace import (
    Result,
    cached,
    run_concurrently,
    release_shuffles,
    releasing_shuffles,
    short_methods,
)

log = logging.getLogger(__name__)

MLLIB_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
}
_FEATURES, _LABEL, _PREDICTION = MLLIB_COLUMNS.values()

# Every tree level is a Spark job, so tasks need many rows to amortize the scheduling overhead.
ROWS_PER_TASK = 100_000

# Spark config key and default for the maximum training rows per core across concurrent fits.
# MLlib stores about half a kilobyte per row.
FIT_ROWS_PER_CORE_KEY = "spark.dockcast.fitRowsPerCore"
_DEFAULT_FIT_ROWS_PER_CORE = "750000"

# Approximate size of a training row with its features, relative to one reading.
_ROW_WEIGHT = 8

# Spark only compresses cached rows at a serialized storage level. This leaves room for MLlib's copy.
COMPRESSED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK

TreeEnsemble = GBTRegressionModel | RandomForestRegressionModel


class TrainingSet(NamedTuple):
    """Cached training examples in MLlib format, with their feature layout and partition count."""

    examples: DataFrame
    layout: InputLayout
    n_tasks: int


def build_fit_record(
    learner: object,
    layout: InputLayout,
    n_tasks: int,
    n_trees: int,
    *curves: list[float],
) -> FitRecord:
    """Log a completed fit and return its `FitRecord`."""
    categorical = list(layout.categories)
    log.info(
        "kept %d trees of %s; categorical inputs: %s", n_trees, learner, categorical
    )
    return FitRecord(asdict(learner), categorical, n_tasks, n_trees, *curves)


def run_fits(
    spark: SparkSession,
    fits: Iterable[Callable[[], Result]],
    n_rows: int,
    max_concurrency: int = 6,
) -> list[Result]:
    """Run fits of up to `n_rows` training rows each, and return their results in order.

    Small fits run concurrently to keep the cores busy. Large fits would evict each other's cached
    rows, so they run sequentially, and each one's shuffle files are released before the next starts.
    """
    row_budget = (
        int(spark.conf.get(FIT_ROWS_PER_CORE_KEY, _DEFAULT_FIT_ROWS_PER_CORE))
        * spark.sparkContext.defaultParallelism
    )

    def run_fit(fit: Callable[[], Result]) -> Result:
        release_shuffles(spark, n_rows * _ROW_WEIGHT)
        return fit()

    concurrency = max(1, min(max_concurrency, row_budget // max(n_rows, 1)))
    with short_methods(spark):
        return run_concurrently(
            spark, [partial(run_fit, fit) for fit in fits], concurrency
        )


def required_row_order(learner: Learner, task: Task, n_rows: int) -> RowOrder | None:
    """Return the partitioning and sort order a learner needs, if it defines `rows_per_task`.

    Returns None for rows that will be packed, as those are partitioned and sorted after binning.
    """
    rows_per_task = getattr(learner, "rows_per_task", None)
    if not (rows_per_task and n_rows) or should_pack(SparkSession.active(), n_rows):
        return None
    return RowOrder(task.key, math.ceil(n_rows / rows_per_task))


def to_labelled_vectors(df: DataFrame, layout: InputLayout, label: str) -> DataFrame:
    """Select MLlib's label and feature vector columns. Evaluate them within `short_methods`."""
    features = layout.vector(layout.compiled_values(), _FEATURES)
    return df.select(F.col(label).alias(_LABEL), features)


def _categorical_candidates(task: Task, max_categories: int) -> list[str]:
    return [name for name in task.categorical if name in task.inputs and max_categories]


def ensure_summary(
    task: Task, train: DataFrame, hints: FitHints, max_categories: int = 0
) -> FitHints:
    """Return `hints` with a training summary. Raise `NoTrainingRows` if there are no rows."""
    candidates = _categorical_candidates(task, max_categories)
    summary = (
        hints.train_summary
        or summarize_by(train, F.lit(""), task.label, candidates)[""]
    )
    if not summary.size:
        raise NoTrainingRows("there are no rows to train on")
    return replace(hints, train_summary=summary)


def _layout(
    task: Task, summary: TrainSummary, missing: float, max_categories: int
) -> InputLayout:
    # MLlib also needs at least as many training rows as categories, including the unknown category.
    limit = min(max_categories, MAX_CATEGORIES, summary.size - 1)
    categories = {}
    for name in _categorical_candidates(task, max_categories):
        if len(values := summary.values.get(name, ())) > limit:
            log.warning(
                "%s has over %d values, so it is treated as a number", name, limit
            )
        elif values:
            categories[name] = sorted(values)
    return InputLayout(task.inputs, missing, categories)


@contextmanager
def packed_set(
    task: Task,
    train: DataFrame,
    summary: TrainSummary,
    *,
    missing: float,
    rows_per_task: int,
    max_bins: int,
    seed: int,
    max_categories: int = 0,
) -> Iterator[PackedRows]:
    """Yield packed training rows with the same feature layout and row order as `training_set`."""
    layout = _layout(task, summary, missing, max_categories)
    order = RowOrder(task.key, math.ceil(summary.size / rows_per_task))
    with (
        short_methods(train.sparkSession),
        releasing_shuffles(train.sparkSession, summary.size * _ROW_WEIGHT),
    ):
        yield PackedRows(train, task.label, layout, order, max_bins, seed)


@contextmanager
def training_set(
    task: Task,
    train: DataFrame,
    hints: FitHints,
    *,
    missing: float,
    rows_per_task: int,
    max_categories: int = 0,
) -> Iterator[TrainingSet]:
    """Derive the feature layout and cache the training data for MLlib's repeated passes.

    If `hints` includes a summary, `train` is computed exactly once. A categorical feature with more
    than `max_categories` distinct values is treated as numeric, with a warning.

    MLlib samples rows and zips them with their residuals by position. The rows are therefore
    partitioned and sorted by key, which makes the fit reproducible and lets a lost partition be
    recomputed deterministically. Like the seed, `rows_per_task` affects the samples.
    """
    summary = ensure_summary(task, train, hints, max_categories).train_summary
    layout = _layout(task, summary, missing, max_categories)
    order = RowOrder(task.key, math.ceil(summary.size / rows_per_task))
    is_ordered = hints.train_order == order
    vectors_df = to_labelled_vectors(
        train if is_ordered else order.arrange(train), layout, task.label
    )
    with (
        short_methods(train.sparkSession),
        (
            nullcontext()
            if is_ordered and hints.train_cached
            else cached(vectors_df, COMPRESSED_STORAGE_LEVEL)
        ),
        # Every task shuffles histograms at each tree level, which soon exceed its input in size.
        releasing_shuffles(train.sparkSession, summary.size * _ROW_WEIGHT),
    ):
        yield TrainingSet(vectors_df, layout, order.n_tasks)


@dataclass(frozen=True)
class TreeModel(ArrayModel):
    """A fitted MLlib tree ensemble and its feature layout. Loaded models have no fit record."""

    mllib_class: ClassVar[type[TreeEnsemble]]

    layout: InputLayout
    trees: TreeEnsemble
    record: FitRecord | None = None

    def fit_records(self) -> list[FitRecord]:
        return [self.record] if self.record else []

    def score(self, df: DataFrame, values: Column, output: str) -> DataFrame:
        scored_df = self.trees.transform(
            df.select("*", self.layout.vector(values, _FEATURES))
        )
        return scored_df.select(*df.columns, F.col(_PREDICTION).alias(output))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees, then the feature layout, to a new folder."""
        if files.exists(spark, folder):
            raise FileExistsError(
                f"{folder} exists; a model is saved only into a new folder"
            )
        self.trees.write().save(folder)
        files.write_text(
            spark, f"{folder}/inputs.json", json.dumps(asdict(self.layout), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model. The folder contains everything needed for scoring."""
        layout = InputLayout(
            **json.loads(files.read_text(spark, f"{folder}/inputs.json"))
        )
        return cls(layout, cls.mllib_class.load(folder))
