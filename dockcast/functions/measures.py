"""Numeric expressions shared by the jobs. Nulls propagate unless a default is documented."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances are measured in thousandths of a degree.
DISTANCE_SCALE = 1000.0

Position = tuple[Column, Column]


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def planar_distance(origin: Position, target: Position) -> Column:
    """Return the Euclidean distance between two positions, treating degrees as a flat grid."""
    d_lat, d_lon = (
        a * DISTANCE_SCALE - b * DISTANCE_SCALE for a, b in zip(origin, target)
    )
    return F.sqrt(d_lat * d_lat + d_lon * d_lon)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0.5 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.5))


def is_near_empty(bike_count: Column, margin: int) -> Column:
    """Return whether fewer than `margin` bikes are available, or false for null input."""
    return F.coalesce(bike_count < margin, F.lit(False))


def is_near_full(bike_count: Column, capacity: Column, margin: int) -> Column:
    """Return whether fewer than `margin` docks are free, or false for null input."""
    return F.coalesce(bike_count > capacity.cast("double") - margin, F.lit(False))


def group_mean(
    total: Column, count: Column, default: Column, min_count: int = 2
) -> Column:
    """Compute a group mean from its sum and count, or use `default` below `min_count` values."""
    return F.when(count >= min_count, F.try_divide(total, count)).otherwise(default)


def leave_one_out_mean(
    value: Column, total: Column, count: Column, default: Column
) -> Column:
    """Return the group mean excluding this row's value, or `default` if no other values exist."""
    other_count = count - value.isNotNull().cast("int")
    return F.coalesce(
        F.try_divide(total - F.coalesce(value, F.lit(0.0)), other_count), default
    )


def rmse(error: Column) -> Column:
    """Aggregate function: return the root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def earliest_non_null(value: Column, time: Column) -> Column:
    """Aggregate function: return the earliest non-null value, ordered by `time`."""
    return F.min_by(value, F.when(value.isNotNull(), time))


def latest_non_null(value: Column, time: Column) -> Column:
    """Aggregate function: return the latest non-null value, ordered by `time`."""
    return F.max_by(value, F.when(value.isNotNull(), time))
