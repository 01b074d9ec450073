"""Streaming jobs that process trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.plans.readings import READING_KEY
from dockcast.plans.trips import (
    FLOW_COUNTS,
    hourly_flow_columns,
    aggregate_hourly_flows,
    parse_trips,
)
from dockcast.sources import schemas
from dockcast.sources.keyed_table import LIVE_LAYOUT, KeyedTable, Layout
from dockcast.streaming.job import StreamJob
from dockcast.workspace import cached

ACCEPTED = "accepted"

_TRIP_COLUMN_TYPES = {
    "trip_id": "bigint",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "start_station_id": "bigint",
    "end_station_id": "bigint",
    "subscription_type": "string",
    "verdict": "string",
}
_RAW_TIME_COLUMNS = ("start_date", "end_date")


class TripIngest(StreamJob):
    """Ingests each trip exactly once: valid trips into `accepted`, invalid ones into `quarantine`.

    Quarantined trips keep their raw timestamp strings and the rejection reason. Duplicates of a trip
    share its start time, so deduplication only needs to read one partition per trip.
    """

    source = schemas.TRIPS

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = LIVE_LAYOUT):
        super().__init__(spark, folder)
        trip_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _TRIP_COLUMN_TYPES.items()
        )
        raw_time_ddl = ", ".join(f"{name} string" for name in _RAW_TIME_COLUMNS)
        table_options = {"key": ["trip_id"], "layout": layout, "day": "start_time"}
        self.accepted = KeyedTable(
            spark, f"{folder}/accepted", trip_ddl, **table_options
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            f"{trip_ddl}, {raw_time_ddl}",
            **table_options,
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = parse_trips(batch_df).withColumn(
            "verdict", F.coalesce("problem", F.lit(ACCEPTED))
        )
        is_valid = F.col("verdict") == ACCEPTED
        raw_time_cols = (
            F.when(~is_valid, F.col(name)).alias(name) for name in _RAW_TIME_COLUMNS
        )
        with cached(
            validated_df.select(*_TRIP_COLUMN_TYPES, *raw_time_cols)
        ) as trips_df:
            self.accepted.merge(trips_df.filter(is_valid), batch_id, from_cache=True)
            self.quarantine.merge(trips_df.filter(~is_valid), batch_id, from_cache=True)

    def read(self) -> DataFrame:
        """Return all accepted and quarantined trips, with their validation result in `verdict`."""
        accepted_df = self.accepted.read()
        quarantined_df = self.quarantine.read()
        return accepted_df.select(*_TRIP_COLUMN_TYPES).unionByName(
            quarantined_df.select(*_TRIP_COLUMN_TYPES)
        )


class HourlyFlows(StreamJob):
    """Maintains `flows`: departures and arrivals per station and hour, including late trip records."""

    source = schemas.TRIPS

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = LIVE_LAYOUT):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(f"{name} bigint" for name in FLOW_COUNTS)
        schema_ddl = f"station_id bigint, ts timestamp_ntz, {counts_ddl}"
        sum_exprs = {name: F.sum(name) for name in FLOW_COUNTS}
        self._flows = KeyedTable(
            spark, f"{folder}/flows", schema_ddl, READING_KEY, layout, "ts", sum_exprs
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._flows.merge(
            aggregate_hourly_flows(parse_trips(batch_df), batch_df.count()), batch_id
        )

    def read(self) -> DataFrame:
        return self._flows.read().withColumns(hourly_flow_columns()).drop(*FLOW_COUNTS)
