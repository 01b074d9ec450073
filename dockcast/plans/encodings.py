"""Target encodings of stations and cities, using mean level and mean change before a cutoff."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.measures import group_mean, leave_one_out_mean
from dockcast.operators.joins import lookup_join
from dockcast.plans.occupancy import (
    LOOKBACK_COLUMNS,
    Lookback,
    explode_lookbacks,
    read_history,
    read_slot_totals,
    compute_slot_totals,
    with_city,
)
from dockcast.plans.readings import READING_KEY
from dockcast.sources.inputs import Inputs
from dockcast.workspace import materialize

# The sum and count columns that `compute_slot_totals` produces for each encoded target.
_TARGETS = {"level": ("level_sum", "n_rows"), "change": ("change_sum", "n_changes")}
_SCOPES = ("sid", "city")


def get_logged_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the distinct stations in `df`, with the city of each registered station."""
    return with_city(df.select("station_id").distinct(), stations)


def _with_scope_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add station (`sid_*`), city (`city_*`) and global (`all_*`) sums and counts to each row."""

    def aggregate_totals(scope: str, *keys: str) -> DataFrame:
        sums = (
            F.sum(column).alias(f"{scope}_{column}")
            for column in chain(*_TARGETS.values())
        )
        return totals.groupBy(*LOOKBACK_COLUMNS, *keys).agg(*sums)

    df = df.join(
        aggregate_totals("sid", "station_id"), [*LOOKBACK_COLUMNS, "station_id"], "left"
    )
    df = lookup_join(df, aggregate_totals("city", "city"), [*LOOKBACK_COLUMNS, "city"])
    # Small enough to broadcast: one row per lookback.
    return df.join(F.broadcast(aggregate_totals("all")), list(LOOKBACK_COLUMNS), "left")


def _sum_and_count(scope: str, target: str) -> tuple[Column, Column]:
    sum_column, count_column = _TARGETS[target]
    return F.col(f"{scope}_{sum_column}"), F.col(f"{scope}_{count_column}")


def _overall_mean(target: str) -> Column:
    return F.try_divide(*_sum_and_count("all", target))


def with_encodings(station_lookbacks: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the four target encodings to rows with a lookback, `station_id` and `city`.

    `totals` is the materialized output of `compute_slot_totals` with a `city` column. Unknown
    cities, and stations or cities with fewer than two values, fall back to the global history mean.
    """
    encodings = (
        group_mean(*_sum_and_count(scope, target), _overall_mean(target)).alias(
            f"{prefix}_{scope}"
        )
        for prefix, target in {"target_enc": "level", "fluc_enc": "change"}.items()
        for scope in _SCOPES
    )
    return _with_scope_totals(station_lookbacks, totals).select(
        *station_lookbacks.columns, *encodings
    )


def target_encodings(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF
) -> DataFrame:
    """Encode each logged station and its city by the mean level and change of the last 13 weeks."""
    inputs = Inputs(spark, input_dir)
    totals = with_city(read_slot_totals(inputs, [cutoff]), inputs.stations)
    stations = get_logged_stations(inputs.status, inputs.stations)
    station_lookbacks = explode_lookbacks(stations, [Lookback.before(cutoff)])
    return with_encodings(station_lookbacks, materialize(totals, "slot-totals")).drop(
        *LOOKBACK_COLUMNS, "city"
    )


def leave_one_out_encodings(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF
) -> DataFrame:
    """Compute leave-one-out station and city target encodings for each history row.

    This keeps a row's own label from leaking into its features. Each mean is derived by subtracting
    the row's value from the group total, so a group's rows never need to be collected.
    """
    inputs = Inputs(spark, input_dir)
    columns = (*READING_KEY, "date", "week_num", "hour", "dock_count", *_TARGETS)
    history = materialize(read_history(inputs, [cutoff]).select(*columns), "history")
    totals = with_city(
        compute_slot_totals(history, [Lookback.before(cutoff)]), inputs.stations
    )
    totals = materialize(totals, "slot-totals")
    station_lookbacks = totals.select(
        *LOOKBACK_COLUMNS, "station_id", "city"
    ).distinct()
    scope_totals = _with_scope_totals(station_lookbacks, totals)
    encodings = (
        leave_one_out_mean(
            F.col(target), *_sum_and_count(scope, target), _overall_mean(target)
        ).alias(f"loo_{target}_{scope}")
        for target in _TARGETS
        for scope in _SCOPES
    )
    return history.join(scope_totals, "station_id", "left").select(
        *READING_KEY, *encodings
    )
