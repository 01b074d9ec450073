"""Parse and validate the trip log, and aggregate hourly departures and arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.times import parse_minute_offset, parse_hour
from dockcast.operators.encoding import one_hot
from dockcast.operators.partitions import spread
from dockcast.plans.readings import READING_KEY
from dockcast.sources import schemas
from dockcast.sources.inputs import Inputs
from dockcast.sources.stages import Stage
from dockcast.workspace import create_scratch_folder

SIDES = ("start", "end")

# Trips are counted on each side for customers, subscribers and all riders. The "any" count
# distinguishes a side with no trips from one with only other rider types.
RIDER_TYPES = ("cus", "sub", "any")
FLOW_COUNTS = tuple(f"{side}_{rider}" for side in SIDES for rider in RIDER_TYPES)


def parse_trips(trips: DataFrame) -> DataFrame:
    """Parse trip times and add rider type indicators and a validation result.

    Each side gets its timestamp, hour-truncated timestamp, weekday and hour, all null if the time
    is unparseable. `problem` names the first failed check and is null for a valid trip.
    """
    hour_timestamps = {
        f"{side}_ts": parse_hour(F.col(f"{side}_date")) for side in SIDES
    }
    time_columns, derived_columns = {}, {}
    for side in SIDES:
        ts = F.col(f"{side}_ts")
        time_columns[f"{side}_time"] = ts + parse_minute_offset(F.col(f"{side}_date"))
        time_columns[f"{side}_week"] = F.weekday(ts)
        time_columns[f"{side}_hour"] = F.hour(ts)
    rider_type = F.col("subscription_type")
    start = F.col("start_time")
    end = F.col("end_time")
    derived_columns["is_customer"] = rider_type.eqNullSafe("Customer").cast("int")
    derived_columns["is_subscriber"] = rider_type.eqNullSafe("Subscriber").cast("int")
    derived_columns["problem"] = (
        F.when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(F.isnull("start_station_id") | F.isnull("end_station_id"), "no_station")
        .when(end < start, "ends_before_start")
    )
    return (
        trips.withColumns(hour_timestamps)
        .withColumns(time_columns)
        .withColumns(derived_columns)
    )


def has_invalid_time() -> Column:
    """Return whether a parsed trip has a null start or end timestamp."""
    return F.isnull("start_ts") | F.isnull("end_ts")


def explode_trip_legs(parsed_trips: DataFrame, only: Column | None = None) -> DataFrame:
    """Explode parsed trips into departure and arrival legs, adding `side`, `station_id` and `ts`.

    Each leg also gets the `FLOW_COUNTS` as 0/1 indicators. A leg with a null station or timestamp
    is dropped without affecting the other leg. `only` is a predicate that selects trips; unlike a
    filter, it does not make Spark parse their timestamps again.
    """
    legs = F.array(
        *(
            F.struct(
                F.lit(side).alias("side"),
                F.col(f"{side}_station_id").alias("station_id"),
                F.col(f"{side}_ts").alias("ts"),
            )
            for side in SIDES
        )
    )
    rider_indicators = dict(
        zip(RIDER_TYPES, (F.col("is_customer"), F.col("is_subscriber"), F.lit(1)))
    )
    count_columns = {
        f"{side}_{rider}": F.when(F.col("side") == side, indicator).otherwise(0)
        for side in SIDES
        for rider, indicator in rider_indicators.items()
    }
    return (
        parsed_trips.select("*", F.inline(legs if only is None else F.when(only, legs)))
        .filter(F.col("station_id").isNotNull() & F.col("ts").isNotNull())
        .withColumns(count_columns)
    )


def flow_sum_aggregates() -> list[Column]:
    """Return a sum aggregate for each of the `FLOW_COUNTS`."""
    return [F.sum(name).alias(name) for name in FLOW_COUNTS]


def aggregate_hourly_flows(parsed_trips: DataFrame, n_trips: int = 0) -> DataFrame:
    """Sum the `FLOW_COUNTS` per station and hour.

    Partial aggregation reduces a busy station's trips before the shuffle, but would spill when
    `n_trips` is large. In that case the legs are repartitioned into bounded-size tasks instead,
    by station and hour so that busy stations do not cause skew.
    """
    legs = spread(explode_trip_legs(parsed_trips), len(SIDES) * n_trips, *READING_KEY)
    return legs.groupBy(*READING_KEY).agg(*flow_sum_aggregates())


def hourly_flow_columns() -> dict[str, Column]:
    """Derive the panel's six `hour_*` columns from hourly counts, which may be null after a join.

    Totals include only customers and subscribers, and are null when there were no trips at all.
    """
    columns = {}
    for side in SIDES:
        customers, subscribers, all_riders = (
            F.col(f"{side}_{rider}") for rider in RIDER_TYPES
        )
        columns[f"hour_{side}_cus"] = F.coalesce(customers, F.lit(0))
        columns[f"hour_{side}_sub"] = F.coalesce(subscribers, F.lit(0))
        columns[f"hour_{side}_total"] = F.when(all_riders > 0, customers + subscribers)
    return columns


def trip_log_prepare(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the trip log once, save it, and copy invalid rows to a quarantine table.

    The tables are written to `output_dir` as `prepared` and `quarantine`. Duplicates are kept.
    Only invalid rows retain their raw values, so the quarantine table can be written without
    parsing the log again.
    """
    output_dir = output_dir or create_scratch_folder(spark, "trip-log")
    columns = [
        *("trip_id", "start_station_id", "end_station_id", "start_ts", "end_ts"),
        *("start_week", "start_hour", "end_week", "end_hour"),
        *("is_customer", "is_subscriber", "problem"),
    ]
    is_invalid = F.col("problem").isNotNull()
    raw_row = F.when(is_invalid, F.struct(*schemas.TRIPS.columns)).alias("raw")
    parsed_trips = parse_trips(Inputs(spark, input_dir).trips)
    prepared_trips = Stage(spark, f"{output_dir}/prepared").save(
        parsed_trips.select(*columns, raw_row)
    )
    Stage(spark, f"{output_dir}/quarantine").save(
        prepared_trips.filter(is_invalid).select("raw.*", "problem")
    )
    return prepared_trips.select(*columns)


def hourly_station_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count departures and arrivals per station and hour, by rider type.

    `n_total` includes only customers and subscribers, so it is 0 if all riders are of other types.
    """
    return (
        explode_trip_legs(parse_trips(Inputs(spark, input_dir).trips))
        .groupBy("side", *READING_KEY)
        .agg(
            F.sum("is_customer").alias("n_customer"),
            F.sum("is_subscriber").alias("n_subscriber"),
        )
        .withColumn("n_total", F.col("n_customer") + F.col("n_subscriber"))
    )


def subscription_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode each trip's rider type, with one category per distinct spelling in the log."""
    trips = Inputs(spark, input_dir).trips.select("trip_id", "subscription_type")
    indicator_name = F.concat(F.lit("subscription_type_"), "subscription_type")
    return one_hot(trips, "subscription_type", "indicators").select(
        "trip_id", indicator_name.alias("indicator_name"), "indicators"
    )
