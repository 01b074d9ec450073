"""Define the 64 model inputs and build per-fold datasets that include them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.times import in_period, month_start
from dockcast.models.base import RowOrder, Task
from dockcast.models.summary import TrainSummary, summarize_by
from dockcast.operators.folds import TRAIN, Fold, get_fold_cutoffs, get_fold_date_range
from dockcast.operators.joins import can_broadcast
from dockcast.operators.partitions import spread_join
from dockcast.plans.cutoff_features import (
    CUTOFF_FEATURES,
    ENCODING_FEATURES,
    FLOW_FEATURES,
    OCCUPANCY_FEATURES,
    materialize_flow_profiles,
    build_slot_features,
)
from dockcast.plans.features import with_day_features
from dockcast.plans.lags import LAG_COLUMNS, lag_name, build_lagged_readings
from dockcast.plans.occupancy import (
    LOOKBACK_COLUMNS,
    Lookback,
    select_history,
    get_history_range,
    explode_lookbacks,
    compute_slot_totals,
    with_city,
)
from dockcast.plans.panel import with_station_and_weather
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    OPENING_COUNT,
    SLOT_KEY,
    is_labelled,
)
from dockcast.plans.splits import SPLITS, select_split_rows
from dockcast.sources.inputs import Inputs
from dockcast.sources.schemas import WEATHER_MEASURES
from dockcast.workspace import run_concurrently, materialize, short_methods

# Model inputs by group. The current hour's trip counts and fluctuation are excluded because they
# would leak the label.
INPUT_GROUPS = {
    "calendar": (
        "month",
        "day",
        "hour",
        "week_num",
        "holiday",
        "holiday_1day_lag",
        "yr_month",
    ),
    "station": (
        *("station_id", "lat", "long", "dock_count"),
        *("from_installation_date", "station_distance"),
    ),
    "weather": (*WEATHER_MEASURES, "temperature_difference"),
    "opening": ("ratio_at0",),
    "lags": tuple(map(lag_name, study.DAY_LAGS)),
    "encodings": ENCODING_FEATURES,
    "flows": FLOW_FEATURES,
    "occupancy": OCCUPANCY_FEATURES,
}
MODEL_INPUTS = tuple(name for group in INPUT_GROUPS.values() for name in group)
BIKE_COUNT_TASK = Task(
    READING_KEY, LABEL, MODEL_INPUTS, categorical=("station_id", "holiday")
)

# Baseline for models that predict the intraday change, in fallback order: the opening count, the
# last known count, then the station mean.
DAY_START_FEATURES = (OPENING_COUNT, lag_name(1), "target_enc_sid")
# These models also take the opening count as an input.
BIKE_COUNT_WITH_OPENING_TASK = replace(
    BIKE_COUNT_TASK, inputs=(*MODEL_INPUTS, OPENING_COUNT)
)

_PANEL_COLUMNS = (
    *(
        "ts",
        "date",
        "month_start",
        "predict",
        LABEL,
        OPENING_COUNT,
        "installation_date",
        *LAG_COLUMNS,
    ),
    *(name for name in MODEL_INPUTS if name not in (*LAG_COLUMNS, *CUTOFF_FEATURES)),
)


class Dataset:
    """A materialized panel, plus per-lookback slot features for the models that need them.

    The panel is stored once, partitioned by month, regardless of the number of folds. Reading a
    fold takes a scan of its month partitions and one join. The constructor summarises the training
    rows of all folds in a single pass.
    """

    def __init__(
        self,
        panel: DataFrame,
        slots: DataFrame | None = None,
        lookbacks: Sequence[Lookback] = (),
    ):
        self.panel = panel
        self.slots = slots
        self._lookbacks = set(lookbacks)
        self._categorical = [
            name for name in BIKE_COUNT_TASK.categorical if name in panel.columns
        ]
        labelled_df = panel.filter(is_labelled())
        self._months = summarize_by(
            labelled_df, F.col("month_start"), LABEL, self._categorical
        )

    def train_summary(self, fold: Fold, task: Task = BIKE_COUNT_TASK) -> TrainSummary:
        """Summarise a fold's training rows, rescanning only if the task uses other columns."""
        if task.label != LABEL or set(task.categorical) - set(
            BIKE_COUNT_TASK.categorical
        ):
            return summarize_by(
                self.rows(fold, TRAIN), F.lit(""), task.label, task.categorical
            )[""]
        return self._summary(*fold.period(TRAIN))

    def rows(
        self, fold: Fold, *wanted: str | RowOrder | None, cutoff: date | None = None
    ) -> DataFrame:
        """Return a fold's splits with features as of each split's cutoff, or `cutoff` if given.

        `wanted` holds the split names, optionally followed by a `RowOrder`. When an order is given,
        the rows are shuffled before the features are joined if possible.
        """
        splits = [item for item in wanted if isinstance(item, str)]
        order = next((item for item in wanted if isinstance(item, RowOrder)), None)
        df = select_split_rows(self.panel, fold, *splits)
        if self.slots is None:
            return order.arrange(df) if order else df
        required_lookbacks = get_lookbacks([fold], splits)
        if cutoff:
            required_lookbacks = [Lookback.before(cutoff, fold.train_start)]
            df = df.withColumn("cutoff", F.lit(cutoff))
        if missing := set(required_lookbacks) - self._lookbacks:
            raise ValueError(
                f"the dataset has no features for the cutoff {min(missing).cutoff}"
            )
        slots = reduce(DataFrame.union, map(self._slots_of, required_lookbacks))
        join_keys = ["cutoff", *SLOT_KEY]
        if order and can_broadcast(slots):
            # Sort after the join, because Spark would optimize away a sort placed before it.
            return order.sort(
                order.deal(df).join(F.broadcast(slots), join_keys, "left")
            )
        n_rows = sum(self._summary(*fold.period(split)).size for split in splits)
        if len(required_lookbacks) == 1:
            # Spark removes a constant from the join keys, which would reshuffle both sides.
            joined_df = spread_join(df, slots.drop("cutoff"), SLOT_KEY, n_rows)
            joined_df = joined_df.select("cutoff", *joined_df.drop("cutoff").columns)
        else:
            joined_df = spread_join(df, slots, join_keys, n_rows)
        return order.arrange(joined_df) if order else joined_df

    def _summary(self, start: date, end: date) -> TrainSummary:
        monthly_summaries = (
            summary for month, summary in self._months.items() if start <= month < end
        )
        return sum(monthly_summaries, TrainSummary())

    def _slots_of(self, lookback: Lookback) -> DataFrame:
        """Select a lookback's slots. A literal cutoff avoids a panel scan for partition pruning."""
        partition = self.slots.filter(
            F.struct(*LOOKBACK_COLUMNS) == F.expr(lookback.literal())
        )
        return partition.drop(*LOOKBACK_COLUMNS).withColumn(
            "cutoff", F.lit(lookback.cutoff)
        )


def get_lookbacks(
    folds: Sequence[Fold], splits: Sequence[str] = SPLITS
) -> list[Lookback]:
    """Return the distinct lookbacks for the given splits, clipped to each fold's train start."""
    lookbacks = (
        Lookback.before(f.cutoff(split), f.train_start)
        for f in folds
        for split in splits
    )
    return sorted(set(lookbacks))


def _materialize_dataset(
    features: DataFrame,
    stations: DataFrame,
    trips: DataFrame,
    folds: Sequence[Fold],
    splits: Sequence[str],
) -> Dataset:
    lookbacks = get_lookbacks(folds, splits)

    def materialize_panel_and_totals() -> tuple[DataFrame, DataFrame]:
        df = features.filter(
            in_period(F.col("month_start"), *get_fold_date_range(folds))
        )
        with short_methods(df.sparkSession):
            panel = materialize(
                df.select(*_PANEL_COLUMNS), "panel", partition_by=["month_start"]
            )
        lookback_df = panel.filter(
            in_period(F.col("date"), *get_history_range(lookbacks))
        )
        totals = compute_slot_totals(
            select_history(lookback_df), lookbacks, lookback_df.count()
        )
        return panel, materialize(with_city(totals, stations), "totals")

    (panel, totals), flow_profiles = run_concurrently(
        features.sparkSession,
        [
            materialize_panel_and_totals,
            lambda: materialize_flow_profiles(trips, get_fold_cutoffs(folds, splits)),
        ],
    )
    station_lookbacks = explode_lookbacks(
        with_city(panel.select("station_id").distinct(), stations), lookbacks
    )
    slots = build_slot_features(station_lookbacks, totals, flow_profiles)
    return Dataset(
        panel,
        materialize(slots, "slot-features", partition_by=LOOKBACK_COLUMNS),
        lookbacks,
    )


def build_dataset_from_features(
    features: DataFrame, trips: DataFrame, folds: Sequence[Fold]
) -> Dataset:
    """Build the dataset for the given folds from a saved columnar feature table and raw trips."""
    station_cities = materialize(
        features.select("station_id", "city").distinct(), "cities"
    )
    features = features.withColumn("month_start", month_start(F.col("date")))
    return _materialize_dataset(features, station_cities, trips, folds, SPLITS)


def read_dataset(
    inputs: Inputs, folds: Sequence[Fold], splits: Sequence[str] = SPLITS
) -> Dataset:
    """Build the dataset for the given folds and splits directly from the raw inputs.

    The result matches `build_dataset_from_features`, but this skips columns that no model uses and
    computes the lags before the joins widen the rows.
    """
    df = with_station_and_weather(build_lagged_readings(inputs.status), inputs)
    features = with_day_features(df, inputs.status)
    return _materialize_dataset(features, inputs.stations, inputs.trips, folds, splits)


def fold_dataset_build(
    spark: SparkSession, input_dir: str, fold: Fold = study.LAST_FOLD
) -> DataFrame:
    """Return the rows of every split in a fold, with the label and the 64 model inputs.

    Missing inputs are left null; each learner applies its own imputation.
    """
    df = read_dataset(Inputs(spark, input_dir), [fold]).rows(fold, *SPLITS)
    input_columns = (name for name in MODEL_INPUTS if name not in READING_KEY)
    return df.select(*READING_KEY, "split", "cutoff", "actual", *input_columns)
