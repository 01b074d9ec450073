"""Schemas of the six raw input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()

# Numeric columns of the daily weather table.
WEATHER_MEASURES = (
    "max_temperature",
    "mean_temperature",
    "min_temperature",
    "mean_dew_point",
    "mean_humidity",
    "mean_sea_level_pressure",
    "max_wind_speed",
    "mean_wind_speed",
    "precipitation",
)


@dataclass(frozen=True)
class InputTable:
    """An input table's name, column types, non-nullable columns and CSV header setting."""

    name: str
    columns: dict[str, DataType]
    required: tuple[str, ...]
    header: bool = True

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


STATUS = InputTable(
    "station_status",
    {
        "station_id": _LONG,
        "year": _INT,
        "month": _INT,
        "day": _INT,
        "hour": _INT,
        "bikes_available": _DOUBLE,
        "predict": _INT,
    },
    required=("station_id", "year", "month", "day", "hour", "predict"),
)

TRIPS = InputTable(
    "trips",
    {
        "trip_id": _LONG,
        "start_date": _TEXT,
        "start_station_id": _LONG,
        "end_date": _TEXT,
        "end_station_id": _LONG,
        "subscription_type": _TEXT,
    },
    required=("trip_id",),
)

WEATHER = InputTable(
    "weather",
    {"date": DateType(), **dict.fromkeys(WEATHER_MEASURES, _DOUBLE), "events": _TEXT},
    required=("date",),
)

STATIONS = InputTable(
    "stations",
    {
        "station_id": _LONG,
        "lat": _DOUBLE,
        "long": _DOUBLE,
        "dock_count": _INT,
        "city": _TEXT,
        "installation_date": _TEXT,
    },
    required=("station_id",),
)

RAIL_STATIONS = InputTable(
    "rail_stations",
    {
        "train_station_id": _LONG,
        "train_station_name": _TEXT,
        "lat_st": _DOUBLE,
        "long_st": _DOUBLE,
        "route": _TEXT,
    },
    required=("train_station_id",),
)

TEMPLATE = InputTable(
    "forecast_template",
    {"id": _LONG, "forecast": _DOUBLE},
    required=("id",),
    header=False,
)

PANEL_TABLES = (STATUS, TRIPS, WEATHER, STATIONS, RAIL_STATIONS)
INPUT_TABLES = (*PANEL_TABLES, TEMPLATE)
