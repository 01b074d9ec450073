"""Streaming jobs that process hourly station readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.measures import latest_non_null, is_near_empty, is_near_full
from dockcast.functions.times import make_hour_timestamp, month_start
from dockcast.models.base import Model
from dockcast.plans.baselines import SlotChangeModel
from dockcast.plans.occupancy import mean_change, read_slot_totals
from dockcast.plans.readings import (
    HOURS_PER_DAY,
    READING_KEY,
    LABEL,
    OBSERVED,
    OPENING_COUNT,
    SLOT_KEY,
    STATION_SERIES,
    filter_date_range,
    flag_missing,
    explode_hourly_rows,
    pack_station_days,
    status_date,
)
from dockcast.sources import schemas
from dockcast.sources.inputs import Inputs
from dockcast.sources.keyed_table import LIVE_LAYOUT, KeyedTable, Layout
from dockcast.sources.stages import Stage
from dockcast.streaming.job import StreamJob
from dockcast.workspace import cached

_KEY_DDL = "station_id bigint, ts timestamp_ntz"
_STATION_DAY_KEY = ["station_id", "date"]
_STATION_MONTH_KEY = ["station_id", "month_start"]
_DAY_BIT_EXPR = "shiftleft(1L, day - 1)"


def _last_day_in_bitmask(bitmask: Column) -> Column:
    """Return the latest date set in a day bitmask for `month_start`, or null if no bit is set."""
    return F.when(bitmask > 0, F.date_add("month_start", F.length(F.bin(bitmask)) - 1))


def _first_day_in_bitmask(bitmask: Column) -> Column:
    return _last_day_in_bitmask(bitmask.bitwiseAND(-bitmask))


class GapFill(StreamJob):
    """Maintains `filled`: every reading with its forward-filled count and its day's opening count.

    A new reading can change its own day and the station's following days, up to the next day that
    has a count. To find those days without scanning readings, the `calendar` table stores two day
    bitmasks per station and month: `logged` for days with a reading, `counted` for days with a count.
    """

    source = schemas.STATUS

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = LIVE_LAYOUT):
        super().__init__(spark, folder)
        self._calendar = KeyedTable(
            spark,
            f"{folder}/calendar",
            "station_id bigint, month_start date, logged bigint, counted bigint",
            _STATION_MONTH_KEY,
            layout,
            combine={name: F.bit_or(name) for name in ("logged", "counted")},
        )
        schema_ddl = f"{_KEY_DDL}, predict int, {LABEL} double, {OPENING_COUNT} double, raw double"
        self._filled = KeyedTable(
            spark, f"{folder}/filled", schema_ddl, READING_KEY, layout, day="ts"
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(pack_station_days(batch_df)) as batch_days_df:
            counted_expr = f"if({OPENING_COUNT} IS NULL, 0, {_DAY_BIT_EXPR}) AS counted"
            self._calendar.merge(
                batch_days_df.selectExpr(
                    "*", f"{_DAY_BIT_EXPR} AS logged", counted_expr
                ),
                batch_id,
            )
            with cached(self._days_needed(batch_days_df)) as required_days_df:
                self._filled.merge(
                    self._changed_rows(batch_days_df, required_days_df), batch_id
                )

    def read(self) -> DataFrame:
        return self._filled.read().drop("raw")

    def _days_needed(self, batch_days_df: DataFrame) -> DataFrame:
        """Return the station-days required to recompute the forward fill.

        Days that may change are flagged `revised`. The last day with a count before each affected
        date range is also included, to seed the fill.
        """
        calendar_df = self._calendar.read()
        counted_mask = F.col("counted")
        day_bit = F.expr(_DAY_BIT_EXPR)
        month_desc_window = Window.partitionBy("station_id").orderBy(
            F.desc("month_start")
        )
        later_months_window = month_desc_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        seed_date = F.coalesce(
            _last_day_in_bitmask(counted_mask.bitwiseAND(day_bit - 1)), "last_before"
        )
        end_date = F.coalesce(
            _first_day_in_bitmask(counted_mask.bitwiseAND(-2 * day_bit)),
            "first_after",
            F.lit(date.max),
        )
        ranges_df = (
            calendar_df.withColumns(
                {
                    "last_before": F.max(_last_day_in_bitmask(counted_mask)).over(
                        STATION_SERIES.earlier_months()
                    ),
                    "first_after": F.min(_first_day_in_bitmask(counted_mask)).over(
                        later_months_window
                    ),
                }
            )
            .join(batch_days_df, _STATION_MONTH_KEY)
            .groupBy("station_id", end_date.alias("until"))
            .agg(
                F.min("date").alias("since"),
                F.min_by(seed_date, "date").alias("source"),
            )
        )
        revised_days_df = (
            ranges_df.join(calendar_df, "station_id")
            .filter(
                F.col("month_start").between(
                    month_start(F.col("since")), F.col("until")
                )
            )
            .selectExpr("*", "explode(sequence(1, 31)) AS day")
            .filter(f"logged & {_DAY_BIT_EXPR} > 0")
            .withColumn("date", F.date_add("month_start", F.col("day") - 1))
            .filter("date BETWEEN since AND until")
        )
        seed_days_df = ranges_df.select("station_id", "source", F.lit(False)).dropna()
        return revised_days_df.select(
            *_STATION_DAY_KEY, F.lit(True).alias("revised")
        ).union(seed_days_df)

    def _changed_rows(
        self, batch_days_df: DataFrame, required_days_df: DataFrame
    ) -> DataFrame:
        """Return new and updated rows, carrying stored values as columns to avoid a comparison join."""
        stored_df = self._filled.read_around(
            required_days_df.withColumnRenamed("date", "ts")
        )
        previous_df = stored_df.withColumn("date", F.col("ts").cast("date")).join(
            required_days_df, _STATION_DAY_KEY
        )
        old_values = {
            "was_saved": F.lit(True),
            "old_count": F.col(LABEL),
            "old_opening": F.col(OPENING_COUNT),
        }
        raw_values = {
            LABEL: F.col("raw"),
            "predict": F.greatest("predict", F.lit(OBSERVED)),
        }
        reading_cols = [*READING_KEY, "date", "predict", LABEL]
        tracking_cols = ["revised", *old_values]
        existing_df = (
            previous_df.withColumns(old_values)
            .withColumns(raw_values)
            .select(*reading_cols, *tracking_cols)
        )
        new_df = explode_hourly_rows(batch_days_df).select(
            *reading_cols, F.lit(True).alias("revised")
        )
        unchanged_expr = f"was_saved <=> true AND {LABEL} <=> old_count AND {OPENING_COUNT} <=> old_opening"
        return (
            existing_df.unionByName(new_df, allowMissingColumns=True)
            .withColumn("month_start", month_start(F.col("date")))
            .transform(STATION_SERIES.gather, required_days_df.count() * HOURS_PER_DAY)
            .groupBy(*reading_cols, "month_start")
            .agg(*(F.max(name).alias(name) for name in tracking_cols))
            .withColumns(
                {"raw": F.col(LABEL), OPENING_COUNT: STATION_SERIES.first_of_day(LABEL)}
            )
            .transform(flag_missing)
            .transform(STATION_SERIES.fill_forward, LABEL)
            .filter(f"revised AND NOT ({unchanged_expr})")
            .select(stored_df.columns)
        )


class StationState(StreamJob):
    """Maintains `state`: each station's latest count and its near-empty and near-full flags.

    State is bounded at one row per station, so it is kept in Spark's state store. The latest value
    is chosen by event time, so late or duplicate rows cannot overwrite it. Each micro-batch upserts
    only the stations it contains.
    """

    source = schemas.STATUS
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: DataFrame,
        layout: Layout = LIVE_LAYOUT,
    ):
        super().__init__(spark, folder)
        self._capacities = stations.select("station_id", "dock_count")
        schema_ddl = (
            "station_id bigint, last_seen timestamp_ntz, last_counted timestamp_ntz, "
            f"{LABEL} double, near_empty boolean, near_full boolean"
        )
        self._state = KeyedTable(
            spark, f"{folder}/state", schema_ddl, ["station_id"], layout
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        bike_count, ts = F.col(LABEL), F.col("ts")
        timestamped_df = stream_df.withColumn(
            "ts", make_hour_timestamp(status_date(), F.col("hour"))
        )
        latest_df = timestamped_df.groupBy("station_id").agg(
            F.max(ts).alias("last_seen"),
            F.max(F.when(bike_count.isNotNull(), ts)).alias("last_counted"),
            latest_non_null(bike_count, ts).alias(LABEL),
        )
        return latest_df.join(self._capacities, "station_id", "left").select(
            *latest_df.columns,
            is_near_empty(bike_count, study.DOCK_MARGIN).alias("near_empty"),
            is_near_full(bike_count, F.col("dock_count"), study.DOCK_MARGIN).alias(
                "near_full"
            ),
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation even if the batch is already merged, or the state store would miss it.
        with cached(batch_df):
            batch_df.count()
            self._state.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._state.read()


class DayAheadForecast(StreamJob):
    """Appends a station's 23 hourly predictions to `forecasts` when its midnight count arrives.

    Only days on or after the model's cutoff are forecast. Duplicate midnight readings do not
    produce duplicate forecasts.
    """

    source = schemas.STATUS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        cutoff: date,
        layout: Layout = LIVE_LAYOUT,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._cutoff = cutoff
        schema_ddl = f"{_KEY_DDL}, opening double, prediction double"
        self._forecasts = KeyedTable(
            spark, f"{folder}/forecasts", schema_ddl, READING_KEY, layout, day="ts"
        )

    @classmethod
    def from_history(
        cls,
        inputs: Inputs,
        folder: str,
        cutoff: date = study.CUTOFF,
        layout: Layout = LIVE_LAYOUT,
    ) -> DayAheadForecast:
        """Create a job that forecasts from each slot's mean change in the 13 weeks before `cutoff`.

        The profile is persisted on first use, so that a resumed job uses the same one.
        """
        profile_stage = Stage(inputs.spark, f"{folder}/profile-{cutoff}")
        if not profile_stage.is_finished():
            slot_totals_df = read_slot_totals(inputs, [cutoff])
            profile_stage.save(
                slot_totals_df.select(*SLOT_KEY, mean_change().alias("mean_change"))
            )
        return cls(
            inputs.spark, folder, SlotChangeModel(profile_stage.load()), cutoff, layout
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        has_midnight_count = (F.col("hour") == 0) & F.col(LABEL).isNotNull()
        midnight_df = filter_date_range(stream_df, start=self._cutoff).filter(
            has_midnight_count
        )
        opening_count = F.col(LABEL).alias(OPENING_COUNT)
        return midnight_df.select(
            "station_id", status_date().alias("date"), opening_count
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = (
            batch_df.distinct()
            .withColumn("week_num", F.weekday("date"))
            .withColumn(
                "hour", F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_DAY - 1)))
            )
            .withColumn("ts", make_hour_timestamp(F.col("date"), F.col("hour")))
        )
        forecasts_df = self._model.predict(hourly_df).withColumnRenamed(
            OPENING_COUNT, "opening"
        )
        self._forecasts.merge(forecasts_df, batch_id)

    def read(self) -> DataFrame:
        return self._forecasts.read()
