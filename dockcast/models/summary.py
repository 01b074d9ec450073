"""Summary statistics of the training data that are needed before fitting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.operators.ordering import top_n_per_group

# Features with higher cardinality are never categorical, so at most one extra value is collected.
MAX_CATEGORIES = 999


@dataclass(frozen=True)
class TrainSummary:
    """The row count, label sum, and distinct values of each categorical feature.

    Summaries of disjoint rows are additive, so every fold's can be built from monthly summaries.
    """

    size: int = 0
    label_sum: float = 0.0
    values: Mapping[str, frozenset[int]] = field(default_factory=dict)

    @property
    def mean(self) -> float | None:
        return self.label_sum / self.size if self.size else None

    def __add__(self, other: TrainSummary) -> TrainSummary:
        values = {
            name: self.values.get(name, frozenset())
            | other.values.get(name, frozenset())
            for name in {*self.values, *other.values}
        }
        return TrainSummary(
            self.size + other.size, self.label_sum + other.label_sum, values
        )


def summarize_by(
    df: DataFrame, group_col: Column, label: str, categorical: Sequence[str]
) -> defaultdict[object, TrainSummary]:
    """Summarize each group of a low-cardinality column, such as the month, in a single pass."""
    map_entries = (f", '{name}', bigint(`{name}`)" for name in categorical)
    counts_df = (
        df.select(group_col.alias("part"), F.col(label).alias("label"), *categorical)
        .selectExpr(
            "part",
            "label",
            f"explode(map('', 0L{''.join(map_entries)})) AS (name, value)",
        )
        .dropna(subset="value")
        .groupBy("part", "name", "value")
        .agg(F.count("*"), F.sum("label"))
    )
    summaries = defaultdict(TrainSummary)
    capped_df = top_n_per_group(
        counts_df, ["part", "name"], ["value"], MAX_CATEGORIES + 1, "place"
    )
    for key, name, value, size, label_sum, _ in capped_df.collect():
        value_summary = TrainSummary(values={name: frozenset([value])})
        summaries[key] += value_summary if name else TrainSummary(size, label_sum)
    return summaries
