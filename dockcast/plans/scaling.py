"""Prepare a training period's numeric features for methods that need non-null, scaled inputs.

A period's rows are the panel rows within it, on or after each station's installation date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.operators.folds import TRAIN, Fold
from dockcast.operators.joins import lookup_join
from dockcast.operators.statistics import (
    count_nulls,
    principal_components,
    quantile_edges,
    standardize,
)
from dockcast.plans.dataset import MODEL_INPUTS, read_dataset
from dockcast.plans.features import station_features, temperature_difference
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    filter_date_range,
    explode_hourly_rows,
    count_logged_hours,
    pack_station_days,
)
from dockcast.plans.stations import with_station
from dockcast.sources.inputs import Inputs
from dockcast.sources.schemas import WEATHER_MEASURES
from dockcast.sources.stages import Stage
from dockcast.workspace import (
    materialize,
    create_scratch_folder,
    short_methods,
    create_local_df,
)

TRAINING_PERIOD = study.LAST_FOLD.period(TRAIN)

CANDIDATE_COLUMNS = (
    *("month", "day", "hour", "station_id", "week_num"),
    *("lat", "long", "dock_count", "from_installation_date", "ratio_at0"),
    *WEATHER_MEASURES,
    "temperature_difference",
)
SCALED_COLUMNS = (
    *("month", "day", "hour"),
    *(
        "mean_temperature",
        "mean_dew_point",
        "mean_humidity",
        "mean_wind_speed",
        "precipitation",
    ),
    *("lat", "long", "dock_count", "from_installation_date", "ratio_at0"),
)
BINNED_COLUMNS = (
    "lat",
    "long",
    "from_installation_date",
    "ratio_at0",
    *WEATHER_MEASURES,
)


def build_period_days(inputs: Inputs, period: tuple[date, date]) -> DataFrame:
    """Return the period's packed station-days with their numeric station and weather features."""
    station_days = with_station(
        pack_station_days(filter_date_range(inputs.status, *period)), inputs
    )
    installed_days = station_days.filter(F.col("date") >= F.col("installation_date"))
    return lookup_join(
        installed_days, inputs.weather.drop("events"), ["date"]
    ).withColumns(
        {**station_features(), "temperature_difference": temperature_difference()}
    )


def _materialize_period_rows(inputs: Inputs, period: tuple[date, date]) -> DataFrame:
    """Return the period's hourly rows for two-pass jobs, materializing only the station-days."""
    return explode_hourly_rows(
        materialize(build_period_days(inputs, period), "section")
    )


def complete_column_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: tuple[date, date] = TRAINING_PERIOD,
) -> DataFrame:
    """Save the period's candidate columns that have no nulls, and return per-column null counts."""
    period_df = _materialize_period_rows(Inputs(spark, input_dir), period)
    n_rows, null_counts = count_nulls(period_df, CANDIDATE_COLUMNS)
    complete_columns = [
        name for name, n_missing in null_counts.items() if n_missing == 0
    ]
    output_dir = output_dir or create_scratch_folder(spark, "selection")
    Stage(spark, f"{output_dir}/complete_columns").save(
        period_df.select("ts", *complete_columns)
    )
    return create_local_df(
        spark,
        [
            (name, n_rows, n_missing, name in complete_columns)
            for name, n_missing in null_counts.items()
        ],
        "column_name string, n_rows bigint, n_missing bigint, kept boolean",
    )


def standardized_features(
    spark: SparkSession, input_dir: str, period: tuple[date, date] = TRAINING_PERIOD
) -> DataFrame:
    """Standardize the period's numeric features to mean 0 and standard deviation 1."""
    scaled_df = standardize(
        _materialize_period_rows(Inputs(spark, input_dir), period), SCALED_COLUMNS
    )
    return scaled_df.select(*READING_KEY, *(f"z_{name}" for name in SCALED_COLUMNS))


def feature_map(
    spark: SparkSession, input_dir: str, fold: Fold = study.LAST_FOLD
) -> DataFrame:
    """Project a fold's training rows to two dimensions with PCA, to reveal clusters and outliers.

    `x` and `y` are the first two principal components of the label and the model inputs, including
    lags, encodings, flows and occupancy. The station id is excluded because it is an identifier.
    """
    train_df = read_dataset(Inputs(spark, input_dir), [fold], [TRAIN]).rows(fold, TRAIN)
    pca_columns = [name for name in (LABEL, *MODEL_INPUTS) if name not in READING_KEY]
    with short_methods(spark):
        train_df = materialize(
            train_df.select(*READING_KEY, *pca_columns), "train-rows"
        )
        return principal_components(train_df, pca_columns, ["x", "y"]).select(
            *READING_KEY, "x", "y"
        )


def feature_quantile_bins(
    spark: SparkSession,
    input_dir: str,
    period: tuple[date, date] = TRAINING_PERIOD,
    n_bins: int = 150,
) -> DataFrame:
    """Compute equal-frequency bin edges for each continuous feature over the period.

    These features are constant within a station-day, so days are weighted by their logged hours
    instead of being exploded.
    """
    station_days = build_period_days(Inputs(spark, input_dir), period)
    return quantile_edges(
        station_days, BINNED_COLUMNS, n_bins, weight=count_logged_hours()
    )
