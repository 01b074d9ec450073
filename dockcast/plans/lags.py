"""Gap filling and lag features for per-station bike counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import study
from dockcast.functions.times import hours_between, in_period, month_start
from dockcast.operators.folds import TRAIN
from dockcast.plans.readings import (
    READING_KEY,
    LABEL,
    MISSING,
    OPENING_COUNT,
    STATION_SERIES,
    flag_missing,
    time_range_aggregates,
    filter_logged_hours,
    build_series_rows,
    pack_station_days,
    fill_missing_days,
)
from dockcast.sources.inputs import Inputs
from dockcast.workspace import materialize

ALL_LAGS = (*study.SHORT_LAGS, *study.DAY_LAGS)

_HASH_BUCKETS = 2**32


def lag_name(lag: int) -> str:
    """Return the column name for a lag of the bike count."""
    return f"{LABEL}_{lag}hour_lag"


LAG_COLUMNS = tuple(map(lag_name, ALL_LAGS))


def with_lags(
    rows: DataFrame,
    lags: Sequence[int] = ALL_LAGS,
    *,
    back_fill: bool = True,
    months: DataFrame | None = None,
) -> DataFrame:
    """Flag missing counts, forward-fill all null counts per station and add row-based lags."""
    lag_offsets = {lag_name(lag): lag for lag in lags}
    flagged_df = flag_missing(rows)
    return STATION_SERIES.fill_and_lag(
        flagged_df, LABEL, lag_offsets, back_fill=back_fill, months=months
    )


def build_lagged_readings(
    status: DataFrame, lags: Sequence[int] = ALL_LAGS
) -> DataFrame:
    """Deduplicate the raw status log, flag and fill missing counts, and add back-filled lags."""
    days_df = pack_station_days(status)
    months = STATION_SERIES.monthly_values(
        days_df, "date", filter_logged_hours("counts")
    )
    return with_lags(build_series_rows(days_df, status.count()), lags, months=months)


def with_lag_dropout(
    rows: DataFrame,
    period: tuple[date, date],
    probability: float = study.LAG_DROPOUT_RATE,
    seed: int = 0,
) -> DataFrame:
    """Within `period`, replace each short lag with the opening count at the given probability.

    `replaced_k` flags the rows where lag k was replaced. Sampling hashes the seed, the lag and the
    row key, so it is deterministic regardless of partitioning, row order and task retries.
    """
    flag_cols, noisy_lag_cols = {}, {}
    for lag in study.SHORT_LAGS:
        hash_bucket = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(lag), *READING_KEY), F.lit(_HASH_BUCKETS)
        )
        is_replaced = in_period(F.col("date"), *period) & (
            hash_bucket < probability * _HASH_BUCKETS
        )
        flag_cols[f"replaced_{lag}"] = is_replaced
        noisy_lag_cols[lag_name(lag)] = F.when(
            is_replaced, F.col(OPENING_COUNT)
        ).otherwise(F.col(lag_name(lag)))
    return rows.withColumns({**flag_cols, **noisy_lag_cols})


def label_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag missing counts and forward-fill them with the station's last known count.

    `source_ts` is the hour at which the value was observed, which shows how stale it is.
    """
    rows = flag_missing(
        build_series_rows(pack_station_days(Inputs(spark, input_dir).status))
    )
    rows = rows.withColumn("source_ts", F.when(F.col(LABEL).isNotNull(), F.col("ts")))
    filled_df = STATION_SERIES.fill_forward(rows, LABEL, "source_ts")
    return filled_df.select(*READING_KEY, "predict", LABEL, "source_ts")


def sensor_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each station's runs of missing counts, along with the value used to fill them.

    An outage lasts until the next observed count, spanning absent and withheld hours. `stale_hours`
    is the fill value's age at the end of the outage. Both are null before a station's first count.
    """
    missing_df = label_gap_fill(spark, input_dir).filter(F.col("predict") == MISSING)
    outages_df = missing_df.groupBy("station_id", "source_ts", LABEL).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_missing"),
    )
    return outages_df.select(
        *("station_id", "first_ts", "last_ts", "n_missing"),
        F.col(LABEL).alias("filled_with"),
        hours_between(F.col("source_ts"), F.col("last_ts")).alias("stale_hours"),
    )


def row_lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lag the filled count by 1, 2, 3, 23, 24 and 25 rows, back-filling a station's first rows.

    An hour absent from the log shifts these lags; use `dense_panel_repair` for time-based lags.
    """
    return build_lagged_readings(Inputs(spark, input_dir).status).select(
        *READING_KEY, *LAG_COLUMNS
    )


def dense_panel_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Densify each station's log to one row per hour, so that lags correspond to elapsed hours.

    Nothing is back-filled, so no value depends on a later count.
    """
    status = Inputs(spark, input_dir).status
    logged_days_df = pack_station_days(status).select(
        "station_id", "date", "counts", "hour_flags"
    )
    dense_days_df = fill_missing_days(
        materialize(logged_days_df, "station-days"), *time_range_aggregates()
    )
    rows = (
        build_series_rows(
            dense_days_df.withColumn("month_start", month_start(F.col("date"))),
            keep_absent=True,
        )
        .filter(F.col("ts").between(F.col("first_ts"), F.col("last_ts")))
        .withColumns(
            {
                "inserted": F.isnull("predict"),
                "predict": F.coalesce("predict", F.lit(MISSING)),
            }
        )
    )
    return with_lags(rows, back_fill=False).select(
        *READING_KEY, "inserted", "predict", LABEL, *LAG_COLUMNS
    )


def lag_noise(
    spark: SparkSession,
    input_dir: str,
    period: tuple[date, date] = study.LAST_FOLD.period(TRAIN),
    probability: float = study.LAG_DROPOUT_RATE,
    seed: int = 0,
) -> DataFrame:
    """Apply dropout to the short lags of training rows, for robustness in recursive forecasting.

    Each row has the original lag `clean_k`, the `replaced_k` flag and the resulting `lag_k`.
    """
    lags = study.SHORT_LAGS
    rows = build_lagged_readings(Inputs(spark, input_dir).status, lags)
    rows = rows.withColumns({f"clean_{lag}": F.col(lag_name(lag)) for lag in lags})
    return with_lag_dropout(rows, period, probability, seed).select(
        *READING_KEY,
        F.col(OPENING_COUNT).alias("opening"),
        *(f"clean_{lag}" for lag in lags),
        *(f"replaced_{lag}" for lag in lags),
        *(F.col(lag_name(lag)).alias(f"lag_{lag}") for lag in lags),
    )
