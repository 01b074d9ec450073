"""Assign panel rows to the train, validation, holdout and scoring splits of each fold."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.times import in_period
from dockcast.operators.folds import (
    HOLDOUT,
    SCORE,
    TRAIN,
    VALID,
    Fold,
    FoldPlan,
    assign_folds,
    get_fold_date_range,
)
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    OPENING_COUNT,
    filter_date_range,
    is_labelled,
    is_withheld,
    build_readings,
)
from dockcast.sources.inputs import Inputs
from dockcast.sources.stages import Stage
from dockcast.workspace import create_scratch_folder

SPLITS = (TRAIN, VALID, HOLDOUT, SCORE)


def actual_count() -> Column:
    """Return the ground-truth count for evaluating predictions, or null for withheld rows."""
    return F.when(~is_withheld(), F.col(LABEL))


def select_split_rows(panel: DataFrame, fold: Fold, *splits: str) -> DataFrame:
    """Select the rows in the given splits of a fold, adding `split`, `cutoff` and `actual`."""
    split_filters = {
        split: in_period(F.col("month_start"), *fold.period(split))
        & (is_withheld() if split == SCORE else is_labelled())
        for split in splits
    }
    return panel.filter(reduce(or_, split_filters.values())).withColumns(
        {
            "split": F.coalesce(
                *(F.when(split_filters[split], split) for split in splits)
            ),
            "cutoff": F.coalesce(
                *(F.when(split_filters[split], fold.cutoff(split)) for split in splits)
            ),
            "actual": actual_count(),
        }
    )


def select_usable_rows(status: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Select the labelled or withheld readings in the folds' date range, without duplicates."""
    readings = build_readings(
        filter_date_range(status, *get_fold_date_range(folds))
    ).filter(is_labelled() | is_withheld())
    return readings.select(
        *READING_KEY,
        "date",
        "month_start",
        "week_num",
        "hour",
        "predict",
        LABEL,
        OPENING_COUNT,
    )


def explode_folds(
    usable_df: DataFrame, folds: Sequence[Fold], splits: Sequence[str]
) -> DataFrame:
    """Repeat usable rows, or their monthly aggregates, for each `fold` and `split` they belong to."""
    return assign_folds(usable_df, folds, splits).filter(
        (F.col("split") == SCORE) == is_withheld()
    )


def rolling_fold_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    plan: FoldPlan = study.FOLD_PLAN,
) -> DataFrame:
    """Split the panel into rolling folds and summarize each split per station.

    The rows are saved once, rather than per fold, as `fold_rows` in `output_dir`. Use
    `select_split_rows` to select any fold's splits from that table.
    """
    folds = plan.folds()
    stage = Stage(
        spark, f"{output_dir or create_scratch_folder(spark, 'folds')}/fold_rows"
    )
    usable_df = stage.save(select_usable_rows(Inputs(spark, input_dir).status, folds))
    monthly_stats = usable_df.groupBy("station_id", "month_start", "predict").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(actual_count()).alias("label_sum"),
    )
    return (
        explode_folds(monthly_stats, folds, SPLITS)
        .groupBy("fold", "split", "station_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("label_sum").alias("label_sum"),
        )
    )
