"""Backtests of simple profile models, the baselines that tree models have to beat.

Most jobs use the same model: the day's opening count plus the station's mean change since opening
at the same weekday and hour in the training period. It needs only a sum and a count, so all folds
are fitted and scored in one query plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.measures import rmse
from dockcast.models.base import FitHints, Model, Task
from dockcast.operators.folds import (
    HOLDOUT,
    SCORE,
    TRAIN,
    VALID,
    Fold,
    FoldPlan,
    assign_folds,
    get_fold_cutoffs,
    get_fold_date_range,
)
from dockcast.operators.partitions import repartition_by_keys, spread, spread_join
from dockcast.plans.occupancy import mean_change, mean_level, read_slot_totals
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    OPENING_COUNT,
    SLOT_KEY,
    filter_date_range,
    is_labelled,
    build_series_rows,
    pack_station_days,
)
from dockcast.plans.scoring import error, split_errors, trace
from dockcast.plans.splits import actual_count, explode_folds, select_usable_rows
from dockcast.sources.inputs import Inputs
from dockcast.workspace import create_local_df

TRAINING_SCHEMES = {
    "rolling_11": study.FOLD_PLAN,
    "rolling_3": replace(study.FOLD_PLAN, train_months=3),
    "expanding": replace(study.FOLD_PLAN, expanding=True),
}

# `percentile_approx` accuracy: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def predict_from_opening(change: Column) -> Column:
    """Return the opening count plus the expected change, treating a null change as zero."""
    return F.col(OPENING_COUNT) + F.zeroifnull(change)


@dataclass(frozen=True)
class SlotChangeModel(Model):
    """Predicts the opening count plus the `mean_change` looked up for the row's slot."""

    changes: DataFrame

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        prediction = predict_from_opening(F.col("mean_change")).alias(output_col)
        return df.join(self.changes, list(SLOT_KEY), "left").select(
            *df.columns, prediction
        )


@dataclass(frozen=True)
class SlotChangeLearner:
    """Fits the profile model as a learner, so it can run per fold alongside the tree models."""

    name: ClassVar[str] = "opening_plus_change"

    def fit(
        self,
        task: Task,
        train_df: DataFrame,
        valid_df: DataFrame | None = None,
        hints: FitHints = FitHints(),
    ) -> SlotChangeModel:
        avg_change = F.avg(F.col(task.label) - F.col(OPENING_COUNT)).alias(
            "mean_change"
        )
        return SlotChangeModel(train_df.groupBy(*SLOT_KEY).agg(avg_change))


class ProfileBacktest:
    """Computes the profile model's training aggregates and predictions for any number of folds."""

    def __init__(self, status: DataFrame, folds: Sequence[Fold]):
        self.folds = folds
        station_days = pack_station_days(
            filter_date_range(status, *get_fold_date_range(folds))
        )
        self._n_rows = status.count()
        self._labelled = build_series_rows(station_days, self._n_rows).filter(
            is_labelled()
        )

    def _train_totals(self, *keys: str) -> DataFrame:
        """Return the count and sums of the training rows, grouped by `fold` and `keys`.

        Rows are pre-aggregated by month and repartitioned by `keys` before each aggregate is
        replicated to the folds that train on its month.
        """
        agg_exprs = {
            "n_rows": F.count("*"),
            "level_sum": F.sum(LABEL),
            "change_sum": F.sum(F.col(LABEL) - F.col(OPENING_COUNT)),
        }
        by_month = self._labelled.groupBy(*keys, "month_start")
        monthly_df = by_month.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        partitioned_df = (
            repartition_by_keys(monthly_df, self._n_rows, *keys) if keys else monthly_df
        )
        by_fold = assign_folds(partitioned_df, self.folds, [TRAIN]).groupBy(
            "fold", *keys
        )
        return by_fold.agg(*(F.sum(name).alias(name) for name in agg_exprs))

    def fold_totals(self) -> DataFrame:
        """Return `n_train` and `train_mean` for each `fold` that has training rows."""
        return self._train_totals().select(
            "fold", F.col("n_rows").alias("n_train"), mean_level().alias("train_mean")
        )

    def scored(self, *splits: str) -> DataFrame:
        """Return the labelled rows of `splits` with `actual`, `prediction` and `slot_mean`.

        Each slot's means are stored in a map keyed by fold, so a row is joined once for all folds.
        """
        means = F.struct(
            mean_level().alias("level"),
            F.try_divide("change_sum", "n_rows").alias("change"),
        )
        means_by_fold = F.map_from_entries(F.collect_list(F.struct("fold", means)))
        slot_means_df = (
            self._train_totals(*SLOT_KEY)
            .groupBy(*SLOT_KEY)
            .agg(means_by_fold.alias("by_fold"))
        )
        first_month = min(
            fold.period(split)[0] for fold in self.folds for split in splits
        )
        # Force a sort-merge join: the slot table grows with the number of stations, faster than
        # Spark would estimate from the status log's file size.
        return (
            self._labelled.filter(F.col("month_start") >= first_month)
            .transform(spread, self._n_rows, *SLOT_KEY)
            .join(slot_means_df.hint("merge"), list(SLOT_KEY), "left")
            .transform(assign_folds, self.folds, splits)
            .withColumn("means", F.try_element_at("by_fold", F.col("fold")))
            .withColumn("slot_mean", F.col("means.level"))
            .withColumn("prediction", predict_from_opening(F.col("means.change")))
            .withColumnRenamed(LABEL, "actual")
        )


def walk_forward_baseline(
    spark: SparkSession, input_dir: str, plan: FoldPlan = study.FOLD_PLAN
) -> DataFrame:
    """Forecast each test month as the opening count plus the slot's 13-week mean change.

    Holdout and withheld rows use the same cutoffs as they do for the tree models.
    """
    inputs = Inputs(spark, input_dir)
    folds = plan.folds()
    splits = (HOLDOUT, SCORE)
    cutoffs_df = create_local_df(
        spark,
        [
            (fold.number, split, fold.cutoff(split))
            for fold in folds
            for split in splits
        ],
        "fold int, split string, cutoff date",
    )
    test_df = select_usable_rows(
        filter_date_range(inputs.status, *plan.test_period), folds
    )
    slot_totals = read_slot_totals(inputs, get_fold_cutoffs(folds))
    return (
        explode_folds(test_df, folds, splits)
        .join(F.broadcast(cutoffs_df), ["fold", "split"])
        .transform(spread_join, slot_totals, ["cutoff", *SLOT_KEY], inputs.n_readings)
        .withColumns(
            {
                "actual": actual_count(),
                "prediction": predict_from_opening(mean_change()),
            }
        )
        .select(*READING_KEY, "fold", "split", "cutoff", "actual", "prediction")
    )


def train_window_comparison(
    spark: SparkSession,
    input_dir: str,
    schemes: Mapping[str, FoldPlan] = TRAINING_SCHEMES,
) -> DataFrame:
    """Compare training periods of different lengths by their errors on the same test months."""
    scheme_folds = [
        (scheme, fold) for scheme, plan in schemes.items() for fold in plan.folds()
    ]
    folds = [replace(fold, number=i) for i, (_, fold) in enumerate(scheme_folds)]
    folds_df = create_local_df(
        spark,
        [
            (i, scheme, fold.number, fold.train_start)
            for i, (scheme, fold) in enumerate(scheme_folds)
        ],
        "fold int, scheme string, scheme_fold int, train_start date",
    )
    backtest = ProfileBacktest(Inputs(spark, input_dir).status, folds)
    errors_df = backtest.scored(VALID, HOLDOUT).groupBy("fold").agg(*split_errors())
    return (
        folds_df.join(backtest.fold_totals(), "fold", "left")
        .join(errors_df, "fold", "left")
        .fillna(0, ["n_train", "n_valid", "n_holdout"])
        .select(
            "scheme",
            F.col("scheme_fold").alias("fold"),
            *(
                "train_start",
                "n_train",
                "n_valid",
                "n_holdout",
                "valid_rmse",
                "holdout_rmse",
            ),
        )
    )


def backtest_leaderboard(
    spark: SparkSession, input_dir: str, plan: FoldPlan = study.FOLD_PLAN
) -> DataFrame:
    """Score four baseline models and their blend on the holdout rows of all folds.

    `score` is the mean of the per-fold RMSEs, which weights every month equally. `pooled_rmse`
    weights every row equally. Folds without training rows are excluded.
    """
    backtest = ProfileBacktest(Inputs(spark, input_dir).status, plan.folds())
    # The fold totals have one row per fold, so they are safe to broadcast.
    scored_df = backtest.scored(HOLDOUT).join(
        F.broadcast(backtest.fold_totals()), "fold"
    )
    models = {
        "train_mean": F.col("train_mean"),
        "slot_mean": F.coalesce("slot_mean", "train_mean"),
        "opening": F.col(OPENING_COUNT),
        "opening_plus_change": F.col("prediction"),
    }
    models["blend"] = sum(models.values()) / len(models)

    n = F.col("n")
    fold_metrics_df = scored_df.groupBy("fold").agg(
        F.count("*").alias("n"),
        *(
            rmse(prediction - F.col("actual")).alias(name)
            for name, prediction in models.items()
        ),
    )
    model_metrics = (
        F.struct(
            F.lit(name).alias("model"),
            F.count("*").cast("int").alias("n_folds"),
            F.zeroifnull(F.sum(n)).alias("n_rows"),
            F.avg(name).alias("score"),
            F.sqrt(F.try_divide(F.sum(n * F.col(name) ** 2), F.sum(n))).alias(
                "pooled_rmse"
            ),
        )
        for name in models
    )
    return fold_metrics_df.agg(F.array(*model_metrics).alias("standings")).select(
        F.inline("standings")
    )


def forecast_error_breakdown(
    spark: SparkSession, input_dir: str, plan: FoldPlan = study.FOLD_PLAN
) -> DataFrame:
    """Compute holdout error metrics per station and hour of the day."""
    scored_df = ProfileBacktest(Inputs(spark, input_dir).status, plan.folds()).scored(
        HOLDOUT
    )
    return scored_df.groupBy("station_id", "hour").agg(
        F.count("*").alias("n_rows"),
        rmse(error()).alias("rmse"),
        F.avg(F.abs(error())).alias("mae"),
        F.max(F.abs(error())).alias("max_error"),
    )


def forecast_error_quantiles(
    spark: SparkSession, input_dir: str, plan: FoldPlan = study.FOLD_PLAN
) -> DataFrame:
    """Estimate absolute holdout error quantiles per hour of the day, for prediction intervals.

    Each task aggregates its errors into small quantile sketches, so raw errors are not shuffled.
    """
    scored_df = ProfileBacktest(Inputs(spark, input_dir).status, plan.folds()).scored(
        HOLDOUT
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        F.abs(error()), list(probabilities.values()), _QUANTILE_ACCURACY
    )
    hourly_df = scored_df.groupBy("hour").agg(
        F.count("*").alias("n_rows"), estimates.alias("estimates")
    )
    quantile_cols = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(probabilities)
    )
    return hourly_df.select("hour", "n_rows", *quantile_cols)


def forecast_trace(
    spark: SparkSession,
    input_dir: str,
    plan: FoldPlan = study.FOLD_PLAN,
    n_rows: int = study.TRACE_ROWS,
) -> DataFrame:
    """Return the first `n_rows` rows of each fold and split for actual vs. predicted charts."""
    backtest = ProfileBacktest(Inputs(spark, input_dir).status, plan.folds())
    return trace(backtest.scored(VALID, HOLDOUT), n_rows)
