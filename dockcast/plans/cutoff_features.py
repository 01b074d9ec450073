"""The 41 point-in-time flow, occupancy and encoding features for a cutoff.

These features depend only on station, weekday and hour. They are built on a grid of 168 slots per
station and cutoff, so the much larger panel is joined only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.operators.folds import FoldPlan, get_fold_cutoffs
from dockcast.operators.joins import lookup_join
from dockcast.operators.partitions import spread_join
from dockcast.plans.encodings import get_logged_stations, with_encodings
from dockcast.plans.flow_profiles import (
    SLOT_GRAIN,
    STATION_GRAIN,
    WEEKDAY_GRAIN,
    GRAINS,
    compute_flow_profiles,
    with_flow_profile,
)
from dockcast.plans.occupancy import (
    CITY_SLOT_KEY,
    LOOKBACK_COLUMNS,
    Lookback,
    compute_city_profiles,
    explode_lookbacks,
    read_history,
    read_slot_totals,
    compute_slot_totals,
    station_slot_features,
    with_city,
)
from dockcast.plans.readings import HOURS_PER_DAY, READING_KEY, SLOT_KEY, build_readings
from dockcast.sources.inputs import Inputs
from dockcast.workspace import run_concurrently, materialize, create_local_df

FLOW_FEATURES = tuple(name for grain in GRAINS for name in grain.columns)
MEAN_FEATURES = (
    "mean_sid_fluctuation",
    "mean_city_fluctuation",
    "mean_sid_level",
    "mean_city_level",
)
ENCODING_FEATURES = (
    "target_enc_sid",
    "target_enc_city",
    "fluc_enc_sid",
    "fluc_enc_city",
)
OCCUPANCY_FEATURES = (
    "sid_empty_count",
    "sid_full_count",
    "city_empty_count",
    "city_full_count",
    "var_sid_bikes_available",
    "var_city_bikes_available",
)
HISTORY_FEATURES = (*MEAN_FEATURES, *ENCODING_FEATURES, *OCCUPANCY_FEATURES)
CUTOFF_FEATURES = (*FLOW_FEATURES, *HISTORY_FEATURES)

TRAIN_WINDOWS = {
    "rolling_1": replace(study.FOLD_PLAN, train_months=1),
    "rolling_3": replace(study.FOLD_PLAN, train_months=3),
    "expanding": replace(study.FOLD_PLAN, expanding=True),
}


def materialize_flow_profiles(trips: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Materialize the flow profiles for the given cutoffs, since three joins reuse them."""
    return materialize(compute_flow_profiles(trips, cutoffs), "flow-profiles")


def _explode_range(df: DataFrame, column_name: str, n: int) -> DataFrame:
    return df.withColumn(column_name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def _with_city_features(slots: DataFrame, totals: DataFrame) -> DataFrame:
    """Join the city profile onto slots that already have their station profile.

    `var_city_bikes_available` duplicates the station variance to match the existing model inputs.
    The actual city variance is available from `compute_city_profiles`.
    """
    slots = lookup_join(
        slots,
        compute_city_profiles(totals).drop("n_rows"),
        [*LOOKBACK_COLUMNS, *CITY_SLOT_KEY],
    )
    return slots.withColumn(
        "var_city_bikes_available", F.col("var_sid_bikes_available")
    )


def build_slot_features(
    station_lookbacks: DataFrame, totals: DataFrame, flow_profiles: DataFrame
) -> DataFrame:
    """Build the `CUTOFF_FEATURES` per lookback, station, weekday and hour.

    `station_lookbacks` lists each requested lookback, `station_id` and `city`. `totals` holds
    materialized occupancy totals with a city column. `flow_profiles` holds materialized flow
    profiles, which depend only on the cutoff.
    """
    n_slots = station_lookbacks.count() * 7 * HOURS_PER_DAY
    stations = with_flow_profile(
        with_encodings(station_lookbacks, totals), flow_profiles, STATION_GRAIN
    )
    weekdays = with_flow_profile(
        _explode_range(stations, "week_num", 7), flow_profiles, WEEKDAY_GRAIN
    )
    slots = with_flow_profile(
        _explode_range(weekdays, "hour", HOURS_PER_DAY),
        flow_profiles,
        SLOT_GRAIN,
        n_slots,
    )
    station_profiles = totals.select(
        *LOOKBACK_COLUMNS, *SLOT_KEY, *station_slot_features()
    )
    slots = spread_join(
        slots, station_profiles, [*LOOKBACK_COLUMNS, *SLOT_KEY], n_slots
    )
    return _with_city_features(slots, totals).select(
        *LOOKBACK_COLUMNS, *SLOT_KEY, *CUTOFF_FEATURES
    )


def read_slot_features(inputs: Inputs, cutoffs: Sequence[date]) -> DataFrame:
    """Build slot features from the raw inputs for every station in the status log."""
    totals = with_city(read_slot_totals(inputs, cutoffs), inputs.stations)
    materialized_totals, flow_profiles = run_concurrently(
        inputs.spark,
        [
            lambda: materialize(totals, "slot-totals"),
            lambda: materialize_flow_profiles(inputs.trips, cutoffs),
        ],
    )
    stations = get_logged_stations(inputs.status, inputs.stations)
    station_lookbacks = explode_lookbacks(stations, list(map(Lookback.before, cutoffs)))
    return build_slot_features(station_lookbacks, materialized_totals, flow_profiles)


def cutoff_feature_build(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF
) -> DataFrame:
    """Return the 41 flow, occupancy and encoding features for every panel row as of a cutoff.

    Counts dated at or after the cutoff and trips ending at or after it do not affect the features.
    """
    inputs = Inputs(spark, input_dir)
    features = read_slot_features(inputs, [cutoff])
    return (
        build_readings(inputs.status)
        .join(features, list(SLOT_KEY), "left")
        .select(*READING_KEY, *CUTOFF_FEATURES)
    )


def train_window_features(
    spark: SparkSession, input_dir: str, schemes: Mapping[str, FoldPlan] = TRAIN_WINDOWS
) -> DataFrame:
    """Build each fold's occupancy features and encodings using history from its train start onward.

    This shows how short and expanding training windows affect the features. The status log is read
    once, and folds whose history covers the same date range share their profiles.
    """
    inputs = Inputs(spark, input_dir)
    fold_windows = [
        (
            scheme,
            fold.number,
            fold.train_start,
            *Lookback.before(cutoff, fold.train_start),
        )
        for scheme, plan in schemes.items()
        for fold in plan.folds()
        for cutoff in get_fold_cutoffs([fold])
    ]
    lookbacks = [Lookback(*fold_window[-2:]) for fold_window in fold_windows]
    history = read_history(inputs, [lookback.cutoff for lookback in lookbacks])
    totals = compute_slot_totals(history, lookbacks, inputs.n_readings)
    totals = materialize(with_city(totals, inputs.stations), "slot-totals")

    encodings = with_encodings(
        totals.select(*LOOKBACK_COLUMNS, "station_id", "city").distinct(), totals
    )
    slots = totals.select(
        *LOOKBACK_COLUMNS, *SLOT_KEY, "n_rows", *station_slot_features()
    )
    slots = spread_join(
        slots, encodings, [*LOOKBACK_COLUMNS, "station_id"], totals.count()
    )
    slots = _with_city_features(slots, totals)
    # Small enough to broadcast: two rows per scheme and fold.
    folds_df = create_local_df(
        spark,
        fold_windows,
        "scheme string, fold int, train_start date, cutoff date, history_start date",
    )
    return slots.join(F.broadcast(folds_df), list(LOOKBACK_COLUMNS)).select(
        "scheme",
        "fold",
        "cutoff",
        *SLOT_KEY,
        "train_start",
        "n_rows",
        *HISTORY_FEATURES,
    )
