"""Incremental updates to persisted tables, without a full rebuild. Every update is idempotent.

The classes process batches (deliveries) as they arrive. The jobs bootstrap each table from the
stored logs and apply its first incremental update.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.times import (
    day_start,
    month_start,
    parse_hour,
    unchecked_months_since,
)
from dockcast.operators.ordering import top_n_per_group
from dockcast.plans.flow_profiles import SLOT_GRAIN
from dockcast.plans.lags import ALL_LAGS, LAG_COLUMNS, with_lags
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    OPENING_COUNT,
    SLOT_KEY,
    STATION_SERIES,
    filter_date_range,
    build_readings,
    build_series_rows,
    pack_station_days,
)
from dockcast.plans.trips import SIDES, parse_trips, explode_trip_legs
from dockcast.sources.inputs import Inputs
from dockcast.sources.keyed_table import BULK_LAYOUT, LIVE_LAYOUT, KeyedTable, Layout
from dockcast.sources.stages import Stage, load_stages
from dockcast.workspace import materialize, create_scratch_folder

_RIDER_COUNTS = tuple(f"{side}_{rider}" for side in SIDES for rider in ("cus", "sub"))
_HOUR_COUNTS = tuple(f"hour_{name}" for name in _RIDER_COUNTS)


class FlowPanel:
    """A persisted panel of bike counts and hourly trip flows, maintained by batch upserts.

    A late-arriving trip updates the existing row for its hour. A trip that arrives before its
    hour's reading is stored, but its row is excluded from `read` until the reading arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = LIVE_LAYOUT):
        bigint_fields = ", ".join(
            f"{name} bigint" for name in (*_HOUR_COUNTS, "added_in", "changed_in")
        )
        schema = f"station_id bigint, ts timestamp_ntz, {LABEL} double, {bigint_fields}"
        merge_aggs = {name: F.sum(name) for name in _HOUR_COUNTS} | {
            LABEL: F.max(LABEL),
            "added_in": F.min("added_in"),
            "changed_in": F.max("changed_in"),
        }
        self._panel = KeyedTable(
            spark, f"{folder}/panel", schema, READING_KEY, layout, "ts", merge_aggs
        )

    def merge(self, status: DataFrame, trips: DataFrame, delivery: int) -> None:
        """Upsert raw readings and trips by station and hour, skipping an already merged batch.

        Only the affected partitions are read and rewritten.
        """
        legs_df = explode_trip_legs(parse_trips(trips)).filter(
            F.greatest(*_RIDER_COUNTS) > 0
        )
        legs_df = legs_df.select(*READING_KEY, *_RIDER_COUNTS, F.lit(delivery))
        readings_df = build_readings(status).select(
            *READING_KEY, LABEL, F.lit(delivery).alias("added_in")
        )
        updates_df = readings_df.unionByName(
            legs_df.toDF(*READING_KEY, *_HOUR_COUNTS, "changed_in"), True
        )
        self._panel.merge(updates_df.fillna(0, _HOUR_COUNTS), delivery)

    def read(self, latest_delivery: int) -> DataFrame:
        """Read the panel, marking each row `inserted`, `updated` or `kept` by the latest batch."""
        outcome = (
            F.when(F.col("added_in") == latest_delivery, "inserted")
            .when(F.col("changed_in") == latest_delivery, "updated")
            .otherwise("kept")
        )
        readings_df = self._panel.read().filter(F.col("added_in").isNotNull())
        return readings_df.select(
            *READING_KEY, LABEL, *_HOUR_COUNTS, outcome.alias("outcome")
        )


class LagTable:
    """An append-only table of forward-filled counts and their lags.

    Each append writes a separate part, so existing rows are never rewritten and a partially written
    part is overwritten on retry. Each part writes its `tails` last: every station's latest rows, as
    many as the longest lag requires. Their counts are already filled, so they are the only history
    that the next append needs.
    """

    _SOURCE_COLUMNS = (
        *READING_KEY,
        "date",
        "month_start",
        "predict",
        LABEL,
        OPENING_COUNT,
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame:
        """Read all rows from the completed parts."""
        if not (n_parts := self._n_parts()):
            raise FileNotFoundError(f"{self.folder} holds no finished part")
        return load_stages([self._stage(part, "rows") for part in range(n_parts)])

    def append(self, status: DataFrame) -> None:
        """Append the raw readings not yet saved, producing the same values as a full rebuild.

        A new reading older than its station's latest saved one would change existing rows, so it
        raises `ValueError`.
        """
        part = self._n_parts()
        new_df = build_series_rows(pack_station_days(status)).select(
            *self._SOURCE_COLUMNS
        )
        tails_df = new_df.limit(0)
        if part:
            new_df = self._unsaved(new_df)
            tails_df = self._stage(part - 1, "tails").load()
            if new_df.isEmpty():
                return
            self._refuse_late(new_df, tails_df)

        combined_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
            tails_df, allowMissingColumns=True
        )
        combined_df = STATION_SERIES.gather(combined_df).withColumn(
            OPENING_COUNT, STATION_SERIES.first_of_day(OPENING_COUNT)
        )
        saved_df = self._stage(part, "rows").save(
            with_lags(combined_df).filter("is_new").drop("is_new")
        )

        recent_df = tails_df.unionByName(saved_df.select(*self._SOURCE_COLUMNS))
        latest_df = top_n_per_group(
            recent_df, ["station_id"], [F.desc("ts")], max(ALL_LAGS), "age"
        )
        self._stage(part, "tails").save(latest_df.drop("age"))

    def _unsaved(self, df: DataFrame) -> DataFrame:
        min_date = df.agg(F.min("date")).first()[0]
        existing_keys = (
            self.read().filter(F.col("date") >= min_date).select(*READING_KEY)
        )
        return materialize(
            df.join(existing_keys, list(READING_KEY), "left_anti"), "new-readings"
        )

    @staticmethod
    def _refuse_late(new_df: DataFrame, tails_df: DataFrame) -> None:
        first_new_df = new_df.groupBy("station_id").agg(F.min("ts").alias("first_new"))
        if (
            late_row := tails_df.join(first_new_df, "station_id")
            .filter(F.col("ts") > F.col("first_new"))
            .first()
        ):
            raise ValueError(
                f"station {late_row.station_id} has a new reading at {late_row.first_new}, before saved "
                "ones; rebuild the table to include it"
            )

    def _stage(self, part: int, name: str) -> Stage:
        return Stage(self.spark, f"{self.folder}/append-{part:05d}/{name}")

    def _n_parts(self) -> int:
        return next(
            part for part in count() if not self._stage(part, "tails").is_finished()
        )


class RollingFlowProfile:
    """Persisted 26-week counts of `starts` and `ends` per slot, rolled forward monthly.

    Each trip is parsed once, on ingestion, into partial counts keyed by the first and last monthly
    cutoff it contributes to. A late-arriving trip therefore updates the same counts as an on-time
    one. Rolling forward sums the partial counts for the new cutoff and writes a change log for
    consumers that keep a copy of the profile.
    """

    _COUNTS = ("starts", "ends")

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = BULK_LAYOUT):
        self.spark = spark
        self.folder = folder
        self._partial = KeyedTable(
            spark,
            f"{folder}/partial-counts",
            "station_id bigint, week_num int, hour int, first_cutoff date, last_cutoff date, "
            "starts bigint, ends bigint",
            [*SLOT_KEY, "first_cutoff", "last_cutoff"],
            layout,
            day="last_cutoff",
            combine={name: F.sum(name) for name in self._COUNTS},
        )

    def add(self, trips: DataFrame, delivery: int) -> None:
        """Merge a batch of raw trips, however late, into the partial counts, at most once."""
        last_day = F.date_add(F.col("start_ts").cast("date"), SLOT_GRAIN.lookback_days)
        cutoff_bounds = {
            "first_cutoff": F.add_months(month_start(F.col("end_ts")), 1),
            "last_cutoff": month_start(last_day),
        }
        is_eligible = F.expr(
            "first_cutoff <= last_cutoff AND is_customer + is_subscriber > 0"
        )
        legs_df = explode_trip_legs(
            parse_trips(trips).withColumns(cutoff_bounds), only=is_eligible
        )
        slots_df = legs_df.withColumns(
            {"week_num": F.weekday("ts"), "hour": F.hour("ts")}
        )
        sums = (
            F.sum(f"{side}_any").alias(name) for side, name in zip(SIDES, self._COUNTS)
        )
        self._partial.merge(
            slots_df.groupBy(*SLOT_KEY, *cutoff_bounds).agg(*sums), delivery
        )

    def read(self, cutoff: date) -> DataFrame:
        """Read the saved profile for a cutoff."""
        return self._profile(cutoff).load()

    def start(self, cutoff: date) -> DataFrame:
        """Compute and save the profile for the initial cutoff."""
        return self._profile(cutoff).save(self._count(cutoff))

    def roll_forward(self, cutoff: date, next_cutoff: date) -> DataFrame:
        """Advance to `next_cutoff` if not already done, and return the per-slot change log."""
        current_df = self.read(cutoff)
        target_stage = self._profile(next_cutoff)
        change_log = Stage(
            self.spark, f"{self.folder}/changes-{cutoff}-to-{next_cutoff}"
        )
        if not (target_stage.is_finished() and change_log.is_finished()):
            changes_df = change_log.save(
                self._changes(current_df, self._count(next_cutoff))
            )
            count_cols = (F.col(f"new_{name}").alias(name) for name in self._COUNTS)
            target_stage.save(
                changes_df.filter(F.col("outcome") != "deleted").select(
                    *SLOT_KEY, *count_cols
                )
            )
        return change_log.load()

    def _profile(self, cutoff: date) -> Stage:
        return Stage(self.spark, f"{self.folder}/profile-{cutoff}")

    def _count(self, cutoff: date) -> DataFrame:
        if cutoff.day != 1:
            raise ValueError("a cutoff must be the first day of a month")
        covers_cutoff = F.lit(cutoff).between(
            F.col("first_cutoff"), F.col("last_cutoff")
        )
        by_slot = (
            self._partial.read(since=cutoff).filter(covers_cutoff).groupBy(*SLOT_KEY)
        )
        return by_slot.agg(*(F.sum(name).alias(name) for name in self._COUNTS))

    def _changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        old_cols, new_cols = (
            [f"{prefix}_{name}" for name in self._COUNTS] for prefix in ("old", "new")
        )
        joined_df = old_df.toDF(*SLOT_KEY, *old_cols).join(
            new_df.toDF(*SLOT_KEY, *new_cols), list(SLOT_KEY), "full"
        )
        outcome = (
            F.when(F.greatest(*old_cols) == 0, "inserted")
            .when(F.greatest(*new_cols) == 0, "deleted")
            .when(F.array(*old_cols) == F.array(*new_cols), "kept")
            .otherwise("updated")
        )
        return joined_df.fillna(0, old_cols + new_cols).withColumn("outcome", outcome)


def panel_flow_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    boundary: date = study.CUTOFF,
    layout: Layout = BULK_LAYOUT,
) -> DataFrame:
    """Save the panel as of `boundary`, then upsert all later readings and trips.

    A trip becomes available once it ends. `outcome` shows which earlier hours later trips updated.
    """
    inputs = Inputs(spark, input_dir)
    panel = FlowPanel(
        spark, output_dir or create_scratch_folder(spark, "flow-panel"), layout
    )
    has_ended = F.coalesce(
        parse_hour(F.col("end_date")) < day_start(boundary), F.lit(False)
    )
    panel.merge(
        filter_date_range(inputs.status, end=boundary),
        inputs.trips.filter(has_ended),
        delivery=1,
    )
    panel.merge(
        filter_date_range(inputs.status, start=boundary),
        inputs.trips.filter(~has_ended),
        delivery=2,
    )
    return panel.read(latest_delivery=2)


def feature_month_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    boundary: date = study.LAST_FOLD.test_start,
) -> DataFrame:
    """Build the lag table up to `boundary`, append newer readings and return the appended rows."""
    status = Inputs(spark, input_dir).status
    table = LagTable(spark, output_dir or create_scratch_folder(spark, "lag-table"))
    table.append(filter_date_range(status, end=boundary))
    table.append(filter_date_range(status, start=boundary))
    appended_df = table.read().filter(F.col("date") >= boundary)
    return appended_df.select(
        *READING_KEY, "predict", LABEL, OPENING_COUNT, *LAG_COLUMNS
    )


def flow_profile_roll_forward(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = study.CUTOFF,
    next_cutoff: date = study.LAST_FOLD.test_start,
) -> DataFrame:
    """Save a cutoff's 26-week flow profile, roll it forward and return the per-slot changes."""
    trips = Inputs(spark, input_dir).trips
    profile = RollingFlowProfile(
        spark, output_dir or create_scratch_folder(spark, "flow-profile")
    )
    window_start = cutoff - timedelta(SLOT_GRAIN.lookback_days)
    recent_df = trips.filter(
        unchecked_months_since(F.col("start_date"), window_start) >= 0
    )
    ends_before_cutoff, ends_before_next = (
        unchecked_months_since(F.col("end_date"), day) < 0
        for day in (cutoff, next_cutoff)
    )
    profile.add(recent_df.filter(ends_before_cutoff), delivery=1)
    profile.start(cutoff)
    profile.add(recent_df.filter(~ends_before_cutoff & ends_before_next), delivery=2)
    return profile.roll_forward(cutoff, next_cutoff)
