"""Parse the station dimension table and compute distances to rail stations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.measures import planar_distance
from dockcast.functions.times import parse_date
from dockcast.operators.joins import lookup_join
from dockcast.operators.nearest import nearest_site
from dockcast.sources.inputs import Inputs

# The region's two main rail stations, keyed by the name of the output distance column.
LANDMARKS = {
    "to_terminus": "Grand Terminus, Port Velmar",
    "to_junction": "Orrin Vale Junction",
}


def parse_stations(stations: DataFrame) -> DataFrame:
    """Parse `installation_date` as a date. Unparseable values become null."""
    return stations.withColumn(
        "installation_date", parse_date(F.col("installation_date"))
    )


def with_station(
    df: DataFrame, inputs: Inputs, stations: DataFrame | None = None
) -> DataFrame:
    """Join station attributes onto status log rows. Unmatched stations yield nulls."""
    stations = parse_stations(inputs.stations) if stations is None else stations
    return lookup_join(df, stations, ["station_id"], key_source=inputs.status)


def with_nearest_rail(stations: DataFrame, rail_stations: DataFrame) -> DataFrame:
    """Add `station_distance` and the nearest rail station's columns, or nulls if there is none."""
    nearest_df = nearest_site(
        stations.select("station_id", "lat", "long"),
        rail_stations.select("train_station_id", "lat_st", "long_st"),
    ).toDF("station_id", "train_station_id", "station_distance")
    joined_df = stations.join(nearest_df, "station_id", "left")
    return lookup_join(joined_df, rail_stations, ["train_station_id"])


def nearest_rail_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each bike station's nearest rail station, with its route and distance."""
    inputs = Inputs(spark, input_dir)
    return with_nearest_rail(inputs.stations, inputs.rail_stations).select(
        "station_id",
        "train_station_id",
        "train_station_name",
        "route",
        "station_distance",
    )


def landmark_distances(
    spark: SparkSession, input_dir: str, landmarks: Mapping[str, str] = LANDMARKS
) -> DataFrame:
    """Compute each bike station's distance to the rail stations named in `landmarks`.

    If several rail stations share a name, the lowest id is used. An unknown name yields nulls.
    """
    inputs = Inputs(spark, input_dir)
    coords_by_name = dict(
        inputs.rail_stations.filter(
            F.col("train_station_name").isin(*landmarks.values())
        )
        .groupBy("train_station_name")
        .agg(F.min_by(F.struct("lat_st", "long_st"), "train_station_id"))
        .collect()
    )
    distance_columns = []
    for column, name in landmarks.items():
        lat, long = (
            F.lit(degrees).cast("double")
            for degrees in coords_by_name.get(name, (None, None))
        )
        distance_columns.append(
            planar_distance((F.col("lat"), F.col("long")), (lat, long)).alias(column)
        )
    return inputs.stations.select("station_id", *distance_columns)
