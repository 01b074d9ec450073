"""Station occupancy profiles aggregated over the 13 weeks before a cutoff.

The *history* consists of rows on or after the station's installation date that have a *level*: the
observed count or, for a withheld hour, the last known count. A row's *change* is its level minus
the day's opening count. Missing counts are excluded, as their imputed values are uninformative.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.measures import is_near_empty, is_near_full
from dockcast.functions.times import in_period
from dockcast.operators.folds import FoldPlan, get_fold_cutoffs
from dockcast.operators.ordering import top_n_per_group
from dockcast.operators.partitions import spread, spread_join
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    MISSING,
    OBSERVED,
    OPENING_COUNT,
    SLOT_KEY,
    STATION_SERIES,
    filter_date_range,
    flag_missing,
    get_latest_counts,
    build_readings,
    build_series_rows,
    pack_station_days,
)
from dockcast.plans.stations import with_station
from dockcast.sources.inputs import Inputs

LOOKBACK_DAYS = study.QUARTER_DAYS
CITY_SLOT_KEY = ("city", "week_num", "hour")

# Per-slot aggregates from `compute_slot_totals`. Counts are whole numbers, so these sums are exact
# regardless of summation order, and station totals can be rolled up to city totals.
TOTAL_COLUMNS = (
    "n_rows",
    "level_sum",
    "level_squares",
    "n_changes",
    "change_sum",
    "n_empty",
    "n_full",
)


class Lookback(NamedTuple):
    """A profile's date range, from `history_start` (inclusive) to `cutoff` (exclusive)."""

    cutoff: date
    history_start: date

    @classmethod
    def before(cls, cutoff: date, earliest: date = date.min) -> Lookback:
        """Return the 13-week window before `cutoff`, clamped to start on or after `earliest`."""
        return cls(cutoff, max(earliest, cutoff - timedelta(LOOKBACK_DAYS)))

    def literal(self) -> str:
        return f"struct(DATE '{self.cutoff}' cutoff, DATE '{self.history_start}' history_start)"


LOOKBACK_COLUMNS = Lookback._fields


def get_history_range(lookbacks: Sequence[Lookback]) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) dates spanning all lookbacks."""
    return min(lookback.history_start for lookback in lookbacks), max(
        lookback.cutoff for lookback in lookbacks
    )


def explode_lookbacks(df: DataFrame, lookbacks: Sequence[Lookback]) -> DataFrame:
    """Explode each row into one row per distinct (`cutoff`, `history_start`) pair."""
    literals = ", ".join(lookback.literal() for lookback in sorted(set(lookbacks)))
    return df.selectExpr("*", f"inline(array({literals}))")


def select_history(filled_df: DataFrame, *, observed_only: bool = False) -> DataFrame:
    """Filter flagged, filled, station-joined readings to the history, adding `level` and `change`.

    Withheld days are included as days with no change, unless `observed_only` is set.
    """
    flag, level = F.col("predict"), F.col(LABEL)
    is_usable = flag == OBSERVED if observed_only else flag != MISSING
    is_installed = F.col("date") >= F.col("installation_date")
    return filled_df.filter(is_usable & is_installed & level.isNotNull()).withColumns(
        {"level": level, "change": level - F.col(OPENING_COUNT)}
    )


def read_history(
    inputs: Inputs,
    cutoffs: Sequence[date] | None = None,
    *,
    observed_only: bool = False,
) -> DataFrame:
    """Read the history spanning the cutoffs' lookback windows, or all of it if none are given.

    Older readings are reduced to each station's latest count, which seeds the forward fill, so they
    do not need to be sorted or shuffled.
    """
    status, start = inputs.status, None
    if cutoffs:
        start = min(cutoffs) - timedelta(LOOKBACK_DAYS)
        seed_counts_df = get_latest_counts(filter_date_range(status, end=start))
        status = filter_date_range(status, start, max(cutoffs)).unionByName(
            seed_counts_df
        )
    days_df = with_station(pack_station_days(status), inputs)
    filled_df = STATION_SERIES.fill_forward(
        flag_missing(build_series_rows(days_df, inputs.n_readings)), LABEL
    )
    return select_history(filled_df, observed_only=observed_only).filter(
        in_period(F.col("date"), start)
    )


def repartition_by_weekday(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by station and weekday to co-locate slots before exploding and aggregating."""
    return spread(df, n_rows, "station_id", "week_num")


def compute_slot_totals(
    history: DataFrame, lookbacks: Sequence[Lookback], n_rows: int = 0
) -> DataFrame:
    """Aggregate the history into `TOTAL_COLUMNS` per lookback, station, weekday and hour.

    `n_rows` is the approximate row count of the history, used to size the partitions.
    """
    return _aggregate_lookback_totals(
        explode_lookbacks(repartition_by_weekday(history, n_rows), lookbacks)
    )


def _aggregate_lookback_totals(exploded_df: DataFrame) -> DataFrame:
    level, day = F.col("level"), F.col("date")
    return (
        exploded_df.filter((F.col("history_start") <= day) & (day < F.col("cutoff")))
        .groupBy(*LOOKBACK_COLUMNS, *SLOT_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(level).alias("level_sum"),
            F.sum(level * level).alias("level_squares"),
            F.count("change").alias("n_changes"),
            F.sum("change").alias("change_sum"),
            F.count_if(is_near_empty(level, study.DOCK_MARGIN)).alias("n_empty"),
            F.count_if(
                is_near_full(level, F.col("dock_count"), study.DOCK_MARGIN)
            ).alias("n_full"),
        )
    )


def read_slot_totals(inputs: Inputs, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the slot totals for the given cutoffs directly from the raw inputs."""
    lookbacks = list(map(Lookback.before, cutoffs))
    return compute_slot_totals(
        read_history(inputs, cutoffs), lookbacks, inputs.n_readings
    )


def with_city(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each station's city. Apply this after aggregating, since city names can be long."""
    return df.join(stations.select("station_id", "city"), "station_id", "left")


def mean_level() -> Column:
    """Compute the mean level from a row of totals."""
    return F.try_divide("level_sum", "n_rows")


def mean_change() -> Column:
    """Compute the mean change from a row of totals. Null if no change is known."""
    return F.try_divide("change_sum", "n_changes")


def level_variance() -> Column:
    """Compute the sample variance of the level from a row of totals. Null for a single sample."""
    n = F.col("n_rows").cast("double")
    level_sum = F.col("level_sum")
    numerator = F.greatest(
        n * F.col("level_squares") - level_sum * level_sum, F.lit(0.0)
    )
    return F.try_divide(numerator, n * (n - 1))


def station_slot_features() -> list[Column]:
    """Return the five feature columns derived from the output of `compute_slot_totals`."""
    return [
        mean_level().alias("mean_sid_level"),
        mean_change().alias("mean_sid_fluctuation"),
        level_variance().alias("var_sid_bikes_available"),
        F.col("n_empty").alias("sid_empty_count"),
        F.col("n_full").alias("sid_full_count"),
    ]


def compute_city_profiles(totals: DataFrame) -> DataFrame:
    """Roll up slot totals into profiles per lookback, non-null `city`, weekday and hour."""
    known_city_df = totals.filter(F.col("city").isNotNull())
    city_totals = known_city_df.groupBy(*LOOKBACK_COLUMNS, *CITY_SLOT_KEY).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )
    return city_totals.select(
        *LOOKBACK_COLUMNS,
        *CITY_SLOT_KEY,
        "n_rows",
        mean_level().alias("mean_city_level"),
        mean_change().alias("mean_city_fluctuation"),
        level_variance().alias("var_city_level"),
        F.col("n_empty").alias("city_empty_count"),
        F.col("n_full").alias("city_full_count"),
    )


def observed_history(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = study.CUTOFF,
    observed_only: bool = False,
) -> DataFrame:
    """List the history rows used in a cutoff's profiles, to debug unexpected feature values."""
    history = read_history(
        Inputs(spark, input_dir), [cutoff], observed_only=observed_only
    )
    return history.select(
        *READING_KEY, "week_num", "hour", "predict", "level", "change"
    )


def station_slot_profile(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF
) -> DataFrame:
    """Summarise 13 weeks of occupancy per station, weekday and hour."""
    totals = read_slot_totals(Inputs(spark, input_dir), [cutoff])
    return totals.select(*SLOT_KEY, "n_rows", *station_slot_features())


def slot_profiles_all_cutoffs(
    spark: SparkSession, input_dir: str, plan: FoldPlan = study.FOLD_PLAN
) -> DataFrame:
    """Build the station occupancy profiles for every cutoff of the walk-forward, in one pass."""
    totals = read_slot_totals(Inputs(spark, input_dir), get_fold_cutoffs(plan.folds()))
    return totals.select("cutoff", *SLOT_KEY, "n_rows", *station_slot_features())


def city_slot_profile(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF
) -> DataFrame:
    """Summarise 13 weeks of occupancy per city, weekday and hour.

    The near-full threshold is relative to each station's own capacity.
    """
    inputs = Inputs(spark, input_dir)
    totals = with_city(read_slot_totals(inputs, [cutoff]), inputs.stations)
    return compute_city_profiles(totals).drop(*LOOKBACK_COLUMNS)


def leak_free_monthly_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each reading to the point-in-time occupancy profile as of the start of its month.

    Using one cutoff for a whole training period leaks the labels of its last rows into the
    profiles. Monthly cutoffs avoid this leakage.
    """
    inputs = Inputs(spark, input_dir)
    month_offsets = range(1, LOOKBACK_DAYS // 28 + 2)
    candidate_cutoffs = F.array(
        *(F.add_months("month_start", n) for n in month_offsets)
    )
    totals = _aggregate_lookback_totals(
        repartition_by_weekday(read_history(inputs), inputs.n_readings)
        .withColumn("cutoff", F.explode(candidate_cutoffs))
        .withColumn("history_start", F.date_sub("cutoff", LOOKBACK_DAYS))
    )
    readings_df = build_readings(inputs.status).withColumnRenamed(
        "month_start", "cutoff"
    )
    return spread_join(
        readings_df, totals, ["cutoff", *SLOT_KEY], inputs.n_readings
    ).select(*READING_KEY, "cutoff", *station_slot_features())


def empty_full_hotspots(
    spark: SparkSession, input_dir: str, cutoff: date = study.CUTOFF, top: int = 10
) -> DataFrame:
    """Rank each city's station slots by how often they were near empty, and near full.

    The top slots show where and when rebalancing bikes helps most.
    """
    inputs = Inputs(spark, input_dir)
    totals = with_city(read_slot_totals(inputs, [cutoff]), inputs.stations)
    counts_df = (
        totals.withColumnsRenamed({"n_empty": "empty", "n_full": "full"})
        .unpivot(["city", *SLOT_KEY, "n_rows"], ["empty", "full"], "kind", "n_hits")
        .filter(F.col("city").isNotNull() & (F.col("n_hits") > 0))
    )
    ranked_df = top_n_per_group(
        counts_df, ["city", "kind"], [F.desc("n_hits"), *SLOT_KEY], top, "place"
    )
    return ranked_df.select("city", "kind", "place", *SLOT_KEY, "n_hits", "n_rows")
