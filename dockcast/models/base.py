"""Learner and model interfaces used by the backtests, and the feature layout of a model."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add
from typing import NamedTuple, Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.models.summary import TrainSummary

FIT_RECORD_SCHEMA = (
    "settings map<string, double>, categorical array<string>, n_tasks int, n_trees int, "
    "train_curve array<double>, valid_curve array<double>"
)


@dataclass(frozen=True)
class Task:
    """The key, label and feature columns of a supervised learning task.

    `categorical` lists the features that hold integer-encoded categories.
    """

    key: tuple[str, ...]
    label: str
    inputs: tuple[str, ...]
    categorical: tuple[str, ...] = ()


class RowOrder(NamedTuple):
    """Hash partitioning by `key` into `n_tasks` partitions, each sorted by that key."""

    key: tuple[str, ...]
    n_tasks: int

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_tasks, *self.key)

    def sort(self, partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions(*self.key)

    def arrange(self, df: DataFrame) -> DataFrame:
        return self.sort(self.deal(df))


@dataclass(frozen=True)
class FitHints:
    """Optional hints that let a fit skip redundant work. They never change the fitted model.

    `train_order` describes how the training data is already partitioned and sorted.
    `train_cached` means the caller keeps it cached in that order until the fit ends.
    """

    train_summary: TrainSummary | None = None
    expected_trees: int | None = None
    train_order: RowOrder | None = None
    train_cached: bool = False


class FitRecord(NamedTuple):
    """The effective settings of a tree ensemble fit and the number of trees retained.

    `categorical` lists the features actually treated as categorical. Boosted fits also record the
    RMSE on the full training and validation sets after each tree, including discarded trees.
    """

    settings: dict[str, float]
    categorical: list[str]
    n_tasks: int
    n_trees: int
    train_curve: Sequence[float] = ()
    valid_curve: Sequence[float] = ()


class NoTrainingRows(ValueError):
    """Raised by a learner that cannot be fitted to an empty training set."""


class Model(ABC):
    """A fitted model."""

    @abstractmethod
    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction to every row."""

    def importances(self) -> dict[str, float]:
        """Return the relative feature importances, or an empty dict if unsupported."""
        return {}

    def fit_records(self) -> list[FitRecord]:
        """Return a record for each tree ensemble fit underlying this model."""
        return []


class Learner(Protocol):
    """A configured training algorithm. Its `repr` identifies it in logs and saved results."""

    @property
    def name(self) -> str:
        """A short name for reports, folders and files."""

    def fit(
        self, task: Task, train: DataFrame, valid: DataFrame, hints: FitHints = ...
    ) -> Model:
        """Fit a model on `train`. `valid` may only be used for early stopping."""


@dataclass(frozen=True)
class InputLayout:
    """A model's feature order, fill value for missing features, and category encoding.

    A category is encoded as its index in `categories`. Unknown values all map to one extra index.
    """

    inputs: Sequence[str]
    missing: float
    categories: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def values(self) -> Column:
        """Return the features as an array column of finite doubles."""
        features = F.expr(f"array({', '.join(map(self._as_number, self.inputs))})")
        # A check per column would make the generated code too long for the JVM to compile.
        return F.transform(features, self._finite)

    def compiled_values(self) -> Column:
        """Like `values`, but uses codegen, which is faster only if generated methods stay short."""
        missing = f"double('{self.missing}')"
        exprs = map(self._as_number, self.inputs)
        finite_exprs = (
            f"if(abs({expr}) < double('inf'), {expr}, {missing})" for expr in exprs
        )
        return F.expr(f"array({', '.join(finite_exprs)})")

    def vector(self, values: Column, name: str) -> Column:
        """Convert `values` to an MLlib vector with metadata marking the categorical features."""
        nominal = [
            {
                "idx": self.inputs.index(column),
                "name": column,
                "num_vals": len(categories) + 1,
            }
            for column, categories in self.categories.items()
        ]
        attributes = {"num_attrs": len(self.inputs)}
        if nominal:
            attributes["attrs"] = {"nominal": nominal}
        return array_to_vector(values).alias(name, metadata={"ml_attr": attributes})

    def _finite(self, value: Column) -> Column:
        return F.when(F.abs(value) < math.inf, value).otherwise(self.missing)

    def _as_number(self, column: str) -> str:
        if categories := self.categories.get(column):
            position = (
                f"array_position(array({', '.join(map(str, categories))}), `{column}`)"
            )
            return f"double(pmod(coalesce({position}, 0) - 1, {len(categories) + 1}))"
        return f"double(`{column}`)"


class ArrayModel(Model):
    """A model that reads its features from one array column, enabling recursive forecasting."""

    layout: InputLayout

    @abstractmethod
    def score(self, df: DataFrame, values: Column, output: str) -> DataFrame:
        """Add a prediction computed from `values`, a feature array in the model's layout."""

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return self.score(df, self.layout.values(), output)


class WeightedSum(ArrayModel):
    """A linear model with fixed weights for named columns."""

    def __init__(self, weights: Mapping[str, float], missing: float = -1.0):
        self.weights = dict(weights)
        self.layout = InputLayout(tuple(weights), missing)

    def score(self, df: DataFrame, values: Column, output: str) -> DataFrame:
        terms = (weight * values[i] for i, weight in enumerate(self.weights.values()))
        return df.withColumn(output, reduce(add, terms))
