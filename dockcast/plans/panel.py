"""Build the merged panel: one row per station and hour, with trip, weather, station and rail data."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockcast.operators.joins import lookup_join
from dockcast.operators.partitions import spread
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    explode_hourly_rows,
    pack_station_days,
)
from dockcast.plans.stations import parse_stations, with_nearest_rail, with_station
from dockcast.plans.trips import (
    FLOW_COUNTS,
    has_invalid_time,
    hourly_flow_columns,
    aggregate_hourly_flows,
    parse_trips,
)
from dockcast.sources.inputs import Inputs
from dockcast.sources.schemas import WEATHER_MEASURES
from dockcast.sources.stages import FileFormat, Stage
from dockcast.workspace import create_scratch_folder

log = logging.getLogger(__name__)

MERGED_COLUMNS = (
    *READING_KEY,
    *("date", "year", "month", "day", "hour", LABEL, "predict"),
    *("hour_start_cus", "hour_start_sub", "hour_start_total"),
    *("hour_end_cus", "hour_end_sub", "hour_end_total"),
    *WEATHER_MEASURES,
    *("events", "rainy_day"),
    *("lat", "long", "dock_count", "city", "installation_date"),
    *(
        "train_station_id",
        "station_distance",
        "train_station_name",
        "lat_st",
        "long_st",
        "route",
    ),
)


def with_station_and_weather(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Join station attributes, the nearest rail station and daily weather onto each row.

    Unmatched stations or dates yield nulls. Weather is joined last so that its columns are never
    shuffled with the rows.
    """
    stations = with_nearest_rail(parse_stations(inputs.stations), inputs.rail_stations)
    is_rainy = F.coalesce(F.col("precipitation") > 0, F.lit(False))
    weather = inputs.weather.withColumn("rainy_day", is_rainy)
    return lookup_join(with_station(df, inputs, stations), weather, ["date"])


def merge_inputs(inputs: Inputs, parsed_trips: DataFrame) -> DataFrame:
    """Join the inputs into the hourly panel and select `MERGED_COLUMNS`.

    Trips are aggregated to station-hours and packed by day, like the readings. Both sides have
    similar row counts, so they use a sort-merge join rather than a broadcast. Hours are exploded
    last, which keeps rows with the same station and weather adjacent and improves compression.
    """
    day_key, ts = ["station_id", "date"], F.col("ts")
    hourly_flows = aggregate_hourly_flows(parsed_trips).withColumns(
        {"date": ts.cast("date"), "hour": F.hour(ts)}
    )
    flows_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct(*FLOW_COUNTS)))
    )
    daily_flows = (
        spread(hourly_flows, inputs.n_readings, *day_key)
        .groupBy(*day_key)
        .agg(flows_by_hour.alias("flows"))
    )
    station_days = spread(pack_station_days(inputs.status), inputs.n_readings, *day_key)
    station_days = with_station_and_weather(
        station_days.join(daily_flows.hint("merge"), day_key, "left"), inputs
    )
    hourly_df = explode_hourly_rows(station_days).withColumn(
        "flows", F.try_element_at("flows", F.col("hour"))
    )
    return (
        hourly_df.select("*", "flows.*")
        .withColumns(hourly_flow_columns())
        .select(*MERGED_COLUMNS)
    )


def merged_stage(spark: SparkSession, stage_dir: str, file_format: FileFormat) -> Stage:
    """Return the `Stage` for the merged panel under `stage_dir`."""
    return Stage(spark, f"{stage_dir}/merged.{file_format}", file_format)


def save_merged(inputs: Inputs, stage: Stage) -> DataFrame:
    """Build and save the panel, logging the number of trips with invalid times in the same pass."""
    trips = parse_trips(inputs.trips)
    observation = Observation()
    invalid_count_expr = F.count_if(has_invalid_time()).alias("n")
    merged = merge_inputs(inputs, trips.observe(observation, invalid_count_expr))
    panel = stage.expecting(inputs.n_readings).save(merged)
    try:
        n_invalid = observation.get["n"]
    except (Py4JJavaError, KeyError):
        # If either side of the join is empty, Spark optimizes away the join and its observation.
        n_invalid = trips.agg(invalid_count_expr).first().n
    level = logging.WARNING if n_invalid else logging.INFO
    log.log(level, "%d trips have an unreadable start or end time", n_invalid)
    return panel


def merged_panel_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Merge the five raw inputs into the hourly panel, save it and return the saved table."""
    stage = merged_stage(
        spark, output_dir or create_scratch_folder(spark, "stages"), file_format
    )
    return save_merged(Inputs(spark, input_dir), stage)
