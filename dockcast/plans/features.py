"""Build the feature table shared by all folds, in two saved stages: merge and features."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.calendar import holiday_flag, month_key, season
from dockcast.functions.times import month_start
from dockcast.operators.encoding import code_table, label_encode
from dockcast.plans.lags import LAG_COLUMNS, with_lags
from dockcast.plans.panel import (
    MERGED_COLUMNS,
    merged_stage,
    save_merged,
    with_station_and_weather,
)
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    OPENING_COUNT,
    STATION_SERIES,
    explode_hourly_rows,
    count_logged_hours,
    pack_station_days,
)
from dockcast.plans.stations import with_station
from dockcast.sources.inputs import Inputs
from dockcast.sources.stages import FileFormat, Stage, find_latest_completed_stage
from dockcast.workspace import materialize, release_shuffles, create_scratch_folder

log = logging.getLogger(__name__)

# Maps each string column to its label-encoded output column.
LABEL_ENCODED_COLUMNS = {"events": "le_events", "city": "le_city", "route": "le_route"}

# Groups of derived columns that can be disabled.
FEATURE_GROUPS = {
    "weekday": ("week_num",),
    "holiday": ("holiday", "holiday_1day_lag"),
    "month_index": ("yr_month",),
    "season": ("season",),
    "station_age": ("from_installation_date",),
    "temperature_difference": ("temperature_difference",),
    "category_codes": tuple(LABEL_ENCODED_COLUMNS.values()),
    "opening": (OPENING_COUNT,),
    "opening_ratio": ("ratio_at0",),
    "fluctuation": ("fluctuation",),
    "lags": LAG_COLUMNS,
}

BUILT = "built"
LOADED = "loaded"
UNUSED = "unused"


def get_feature_columns(without: Collection[str] = ()) -> list[str]:
    """Return the derived column names, excluding the `FEATURE_GROUPS` listed in `without`."""
    if unknown := set(without) - set(FEATURE_GROUPS):
        raise ValueError(
            f"unknown feature groups {sorted(unknown)}; known: {list(FEATURE_GROUPS)}"
        )
    enabled_groups = (
        columns for group, columns in FEATURE_GROUPS.items() if group not in without
    )
    return [name for columns in enabled_groups for name in columns]


def month_index(all_rows: DataFrame) -> Column:
    """Return the zero-based index of a row's `year` and `month` among the months in `all_rows`."""
    month_ordinal = F.col("year") * 12 + F.col("month")
    distinct_months = all_rows.select("year", "month").distinct()
    sorted_months = distinct_months.agg(F.sort_array(F.collect_list(month_ordinal)))
    return (F.array_position(sorted_months.scalar(), month_ordinal) - 1).cast("int")


def station_features() -> dict[str, Column]:
    """Return the station age in days (negative before installation) and opening occupancy ratio."""
    return {
        "from_installation_date": F.datediff("date", "installation_date"),
        "ratio_at0": F.try_divide(OPENING_COUNT, "dock_count"),
    }


def temperature_difference() -> Column:
    """Return the daily temperature range."""
    return F.col("max_temperature") - F.col("min_temperature")


def with_day_features(rows: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Add the features that depend only on a row's station and day.

    `holiday_1day_lag` duplicates `holiday` to match the existing model inputs. The actual
    previous-day flag is `holiday_day_before` in `calendar_features`.
    """
    rows = rows.withColumns(
        {
            "week_num": F.weekday("date"),
            "holiday": holiday_flag(F.col("date")),
            "yr_month": month_index(all_rows),
            "season": season(F.col("month")),
            "temperature_difference": temperature_difference(),
            **station_features(),
        }
    )
    return rows.withColumn("holiday_1day_lag", F.col("holiday"))


def derive_features(merged: DataFrame, without: Collection[str] = ()) -> DataFrame:
    """Fill and flag missing counts in the merged panel, and add the derived columns.

    The opening count and fluctuation use raw counts rather than filled ones. Full-width rows are
    read, shuffled and sorted once. `merged` should be in a columnar format, because two more scans
    read only a few columns: one for distinct months and categories, and one for the lag values
    carried across months.
    """
    feature_columns = get_feature_columns(without)
    distinct_values = materialize(
        merged.select("year", "month", *LABEL_ENCODED_COLUMNS).distinct(), "kinds"
    )
    merged = merged.withColumn("month_start", month_start(F.col("date")))
    df = (
        STATION_SERIES.gather(merged, merged.count())
        .withColumn(OPENING_COUNT, STATION_SERIES.first_of_day(LABEL))
        .withColumn("fluctuation", F.col(LABEL) - F.col(OPENING_COUNT))
        .transform(
            with_lags,
            months=STATION_SERIES.monthly_values(merged, "ts", F.array(LABEL)),
        )
        .transform(with_day_features, distinct_values)
    )
    if "category_codes" not in without:
        df = label_encode(
            df,
            LABEL_ENCODED_COLUMNS,
            code_table(distinct_values, list(LABEL_ENCODED_COLUMNS)),
        )
    return df.select(*MERGED_COLUMNS, *feature_columns)


@dataclass(frozen=True)
class FeatureRun:
    """A saved feature table and the status of each stage: `built`, `loaded` or `unused`."""

    saved: Stage
    merged_stage: str
    feature_stage: str

    @property
    def table(self) -> DataFrame:
        return self.saved.load()


def feature_stage(
    spark: SparkSession, stage_dir: str, file_format: FileFormat
) -> Stage:
    """Return the `Stage` for the feature table under `stage_dir`."""
    return Stage(spark, f"{stage_dir}/features.{file_format}", file_format)


def load_or_build_features(
    inputs: Inputs,
    stage_dir: str,
    *,
    file_format: FileFormat = "parquet",
    without: Collection[str] = (),
    refresh_merge: bool = False,
    refresh_features: bool = False,
) -> FeatureRun:
    """Return the saved feature table, building only the stages that are missing or stale.

    Completed stages are reused in either format; `file_format` applies only to newly built ones.
    Saved features are stale if their feature groups differ or the merged panel is newer, so
    refreshing the merge also rebuilds the features.
    """
    get_merged_stage = partial(merged_stage, inputs.spark, stage_dir)
    get_feature_stage = partial(feature_stage, inputs.spark, stage_dir)
    merged = find_latest_completed_stage(get_merged_stage)
    features = find_latest_completed_stage(get_feature_stage)
    is_up_to_date = (
        features is not None
        and features.saved_schema().names
        == [*MERGED_COLUMNS, *get_feature_columns(without)]
        and not (merged and merged.is_newer_than(features))
    )
    if is_up_to_date and not (refresh_merge or refresh_features):
        run = FeatureRun(features, UNUSED, LOADED)
    else:
        if needs_merge := refresh_merge or merged is None:
            merged = get_merged_stage(file_format)
            save_merged(inputs, merged)
        run = FeatureRun(
            get_feature_stage(file_format), BUILT if needs_merge else LOADED, BUILT
        )
        panel = merged.load_columnar()
        n_rows = panel.count()
        release_shuffles(inputs.spark, n_rows)
        run.saved.expecting(n_rows).save(derive_features(panel, without))
        release_shuffles(inputs.spark, n_rows)
    log.info("merged stage %s, feature stage %s", run.merged_stage, run.feature_stage)
    return run


def describe_features(features: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling two builds of the feature table."""
    return features.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("predict") < 0).alias("n_missing"),
        F.sum(LABEL).alias("bikes_sum"),
        F.coalesce(F.sum("hour_start_total"), F.lit(0)).alias("n_departures"),
        F.max("date").alias("last_date"),
    )


def feature_table_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "csv",
    without: Collection[str] = (),
) -> DataFrame:
    """Build and save the feature table, reusing the merged panel in `output_dir` if it exists.

    All merged and derived columns are saved; the key, label and derived columns are returned.
    """
    run = load_or_build_features(
        Inputs(spark, input_dir),
        output_dir or create_scratch_folder(spark, "stages"),
        file_format=file_format,
        without=without,
        refresh_features=True,
    )
    return run.table.select(
        *READING_KEY, LABEL, "predict", *get_feature_columns(without)
    )


def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekday, season, month, and same- and previous-day holiday flags per station-hour."""
    status = Inputs(spark, input_dir).status
    date_col = F.col("date")
    calendar_columns = {
        "holiday": holiday_flag(date_col),
        "holiday_day_before": holiday_flag(F.date_sub(date_col, 1)),
        "season": season(F.col("month")),
        "month_key": month_key(date_col),
        "yr_month": month_index(status),
    }
    station_days = pack_station_days(status).withColumns(calendar_columns)
    return explode_hourly_rows(station_days).select(
        *READING_KEY, "week_num", *calendar_columns
    )


def day_open_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the opening count and ratio, change since opening and station age per station-hour."""
    inputs = Inputs(spark, input_dir)
    station_days = with_station(pack_station_days(inputs.status), inputs)
    fluctuation = (F.col(LABEL) - F.col(OPENING_COUNT)).alias("fluctuation")
    return explode_hourly_rows(station_days.withColumns(station_features())).select(
        *READING_KEY, OPENING_COUNT, "ratio_at0", fluctuation, "from_installation_date"
    )


def category_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the code and panel row count for each weather event, city and rail route."""
    inputs = Inputs(spark, input_dir)
    station_days = with_station_and_weather(pack_station_days(inputs.status), inputs)
    return code_table(
        station_days, list(LABEL_ENCODED_COLUMNS), weight=count_logged_hours()
    )
