"""Departure and arrival profiles aggregated over the lookback window before a cutoff.

A trip is included in a cutoff's profile if it started within the lookback window and ended before
the cutoff, so it was fully known at that point. Each leg is counted at its own station and time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.measures import safe_ratio
from dockcast.functions.times import day_start, unchecked_months_since
from dockcast.operators.folds import FoldPlan, get_fold_cutoffs
from dockcast.operators.partitions import repartition_by_keys, spread_join
from dockcast.plans.readings import SLOT_KEY
from dockcast.plans.trips import (
    FLOW_COUNTS,
    SIDES,
    parse_trips,
    flow_sum_aggregates,
    explode_trip_legs,
)
from dockcast.sources.inputs import Inputs

FLOW_MEASURES = (
    *(
        f"{side}_{measure}"
        for side in SIDES
        for measure in ("cus", "sub", "total", "sub_ratio")
    ),
    "trip_fluc",
)

# Placeholder for the weekday or hour in profiles that do not group by that column.
ROLLUP_SENTINEL = -1


@dataclass(frozen=True)
class Grain:
    """The grouping keys and lookback window of a flow profile."""

    name: str
    keys: tuple[str, ...]
    lookback_days: int

    @property
    def columns(self) -> tuple[str, ...]:
        """Feature column names: `FLOW_MEASURES` prefixed with the grain name."""
        return tuple(f"{self.name}_{measure}" for measure in FLOW_MEASURES)


SLOT_GRAIN = Grain("wh", SLOT_KEY, study.HALF_YEAR_DAYS)
WEEKDAY_GRAIN = Grain("week", ("station_id", "week_num"), study.QUARTER_DAYS)
STATION_GRAIN = Grain("sid", ("station_id",), study.QUARTER_DAYS)
GRAINS = (SLOT_GRAIN, WEEKDAY_GRAIN, STATION_GRAIN)


def _parse_candidate_trips(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Pre-filter raw trips by month to those that may fall in [`start`, `end`), then parse them."""
    starts_in_range = unchecked_months_since(F.col("start_date"), start) >= 0
    ends_in_range = unchecked_months_since(F.col("end_date"), end - timedelta(1)) <= 0
    return parse_trips(trips.filter(starts_in_range & ends_in_range))


def _count_days_reached(ts_col: str, days: Sequence[date]) -> Column:
    """Count the `days` that start at or before the timestamp. Null if the timestamp is null."""
    return F.expr(" + ".join(f"int({ts_col} >= TIMESTAMP_NTZ '{day}')" for day in days))


def compute_flow_counts(
    trips: DataFrame, cutoffs: Sequence[date], grains: Sequence[Grain]
) -> DataFrame:
    """Aggregate `FLOW_COUNTS` per `cutoff`, `grain`, station, weekday and hour in a single pass.

    A trip contributes to a contiguous range of cutoffs, encoded as a first index and one stop index
    per lookback. Legs are pre-aggregated by those indices, which bounds the row count of even the
    busiest station. Only the partial sums are exploded per cutoff and grain, after the last shuffle.
    """
    cutoffs = sorted(set(cutoffs))
    lookbacks = sorted({grain.lookback_days for grain in grains})
    stop_cols = {
        f"stop_{days}": _count_days_reached(
            "start_ts", [cutoff - timedelta(days) for cutoff in cutoffs]
        )
        for days in lookbacks
    }
    parsed_df = _parse_candidate_trips(
        trips, cutoffs[0] - timedelta(lookbacks[-1]), cutoffs[-1]
    )
    parsed_df = parsed_df.withColumns(
        {"first": _count_days_reached("end_ts", cutoffs), **stop_cols}
    )
    first_idx = F.col("first")
    stop_idx = F.col("stop")
    legs_df = (
        explode_trip_legs(parsed_df, only=first_idx < F.greatest(F.lit(0), *stop_cols))
        .withColumns({"week_num": F.weekday("ts"), "hour": F.hour("ts")})
        .select(*SLOT_KEY, "first", *stop_cols, *FLOW_COUNTS)
    )
    if len(cutoffs) * len(grains) > 1:
        legs_df = legs_df.groupBy(*SLOT_KEY, "first", *stop_cols).agg(
            *flow_sum_aggregates()
        )
        legs_df = repartition_by_keys(legs_df, trips.count(), "station_id")

    def build_grain_struct(grain: Grain) -> Column:
        key_cols = (
            (F.col(k) if k in grain.keys else F.lit(ROLLUP_SENTINEL)).alias(k)
            for k in SLOT_KEY[1:]
        )
        grain_stop = F.col(f"stop_{grain.lookback_days}").alias("stop")
        return F.struct(F.lit(grain.name).alias("grain"), *key_cols, grain_stop)

    matching_cutoffs = F.when(
        first_idx < stop_idx,
        F.slice(F.lit(cutoffs), first_idx + 1, stop_idx - first_idx),
    )
    return (
        legs_df.select(
            "station_id",
            "first",
            *FLOW_COUNTS,
            F.inline(F.array(*map(build_grain_struct, grains))),
        )
        .withColumn("cutoff", F.explode(matching_cutoffs))
        .groupBy("cutoff", "grain", *SLOT_KEY)
        .agg(*flow_sum_aggregates())
    )


def compute_flow_profiles(
    trips: DataFrame,
    cutoffs: Sequence[date],
    grains: Sequence[Grain] = GRAINS,
    *,
    net_if_one_sided: bool = False,
) -> DataFrame:
    """Compute `FLOW_MEASURES` per `cutoff`, `grain`, station, weekday and hour.

    Totals include customers and subscribers. `trip_fluc` is the net inflow (arrivals minus
    departures). It is 0 if either side has no trips at all, unless `net_if_one_sided` is set.
    """
    totals = {side: F.col(f"{side}_cus") + F.col(f"{side}_sub") for side in SIDES}
    has_net_flow = F.lit(net_if_one_sided) | (
        (F.col("start_any") > 0) & (F.col("end_any") > 0)
    )
    measures = {
        "trip_fluc": F.when(has_net_flow, totals["end"] - totals["start"]).otherwise(0)
    }
    for side, total in totals.items():
        measures[f"{side}_total"] = total
        measures[f"{side}_sub_ratio"] = safe_ratio(F.col(f"{side}_sub"), total)
    counts_df = compute_flow_counts(trips, cutoffs, grains)
    return counts_df.withColumns(measures).select(
        "cutoff", "grain", *SLOT_KEY, *FLOW_MEASURES
    )


def select_grain(profiles: DataFrame, grain: Grain) -> DataFrame:
    """Select one grain's profiles, keyed by `cutoff` and the grain's keys, using feature names."""
    feature_cols = (
        F.col(measure).alias(name)
        for measure, name in zip(FLOW_MEASURES, grain.columns)
    )
    return profiles.filter(F.col("grain") == grain.name).select(
        "cutoff", *grain.keys, *feature_cols
    )


def with_flow_profile(
    df: DataFrame, profiles: DataFrame, grain: Grain, n_rows: int = 0
) -> DataFrame:
    """Join one grain's features on `cutoff` and its keys. Counts default to 0, ratios to 0.5."""
    defaults = {name: 0.5 if name.endswith("_ratio") else 0 for name in grain.columns}
    joined_df = spread_join(
        df, select_grain(profiles, grain), ["cutoff", *grain.keys], n_rows
    )
    return joined_df.fillna(defaults)


def _read_flow_profile(inputs: Inputs, cutoff: date, grain: Grain) -> DataFrame:
    profiles = compute_flow_profiles(inputs.trips, [cutoff], [grain])
    return select_grain(profiles, grain).drop("cutoff")


def trailing_trips(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = study.CUTOFF,
    lookback_days: int = study.HALF_YEAR_DAYS,
) -> DataFrame:
    """List the departures and arrivals counted in a cutoff's flow profiles, for auditing."""
    start = cutoff - timedelta(lookback_days)
    in_window = (F.col("start_ts") >= day_start(start)) & (
        F.col("end_ts") < day_start(cutoff)
    )
    legs_df = explode_trip_legs(
        _parse_candidate_trips(Inputs(spark, input_dir).trips, start, cutoff),
        only=in_window,
    )
    return legs_df.select(
        "trip_id", "side", "station_id", "ts", "is_customer", "is_subscriber"
    )


def flow_profile_slot(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF
) -> DataFrame:
    """Aggregate 26 weeks of departures and arrivals per station, weekday and hour."""
    return _read_flow_profile(Inputs(spark, input_dir), cutoff, SLOT_GRAIN)


def flow_profile_weekday(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF
) -> DataFrame:
    """Aggregate 13 weeks of departures and arrivals per station and weekday."""
    return _read_flow_profile(Inputs(spark, input_dir), cutoff, WEEKDAY_GRAIN)


def flow_profile_station(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF
) -> DataFrame:
    """Aggregate 13 weeks of departures, arrivals and net inflow per station."""
    return _read_flow_profile(Inputs(spark, input_dir), cutoff, STATION_GRAIN)


def flow_profiles_all_cutoffs(
    spark: SparkSession, input_dir: str, plan: FoldPlan = study.FOLD_PLAN
) -> DataFrame:
    """Build all three flow profiles for every cutoff of the walk-forward, in one pass."""
    return compute_flow_profiles(
        Inputs(spark, input_dir).trips, get_fold_cutoffs(plan.folds())
    )
