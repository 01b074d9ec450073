"""The hourly status log, with resent rows removed and each day's opening count attached."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.times import make_hour_timestamp, month_start
from dockcast.operators.series import SeriesSpec

READING_KEY = ("station_id", "ts")
SLOT_KEY = ("station_id", "week_num", "hour")
LABEL = "bikes_available"
OPENING_COUNT = "bikes_available_at0"

# The values of `predict`: a count that should have been logged but was not, an ordinary reading,
# and an hour whose count is to be forecast.
MISSING, OBSERVED, WITHHELD = -1, 0, 1

HOURS_PER_DAY = 24
STATION_SERIES = SeriesSpec(
    key="station_id", time="ts", day="date", month="month_start"
)


def status_date() -> Column:
    """The day of a raw status row."""
    return F.make_date("year", "month", "day")


def filter_date_range(
    status: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """The raw status rows from `start` and before `end`, by a filter that reaches the scan."""

    def on_or_after(bound: date) -> Column:
        year = F.col("year")
        month = F.col("month")
        day = F.col("day")
        in_same_year = (month > bound.month) | (
            (month == bound.month) & (day >= bound.day)
        )
        return (year > bound.year) | ((year == bound.year) & in_same_year)

    if start:
        status = status.filter(on_or_after(start))
    return status.filter(~on_or_after(end)) if end else status


def _hour_flag() -> Column:
    """A row's bit in `hour_flags`. A value out of range would set another hour's, so it fails."""
    in_range = F.expr(f"hour BETWEEN 0 AND 23 AND predict IN ({OBSERVED}, {WITHHELD})")
    refusal = F.raise_error(
        "station_status has an hour outside 0-23, or a predict besides 0 and 1"
    )
    return F.when(in_range, F.expr("shiftleft(1L, 2 * hour + predict)")).otherwise(
        refusal
    )


def pack_station_days(status: DataFrame) -> DataFrame:
    """Pack the raw log into one row per station and day.

    `counts` has an entry for each hour. `hour_flags` has two bits for each: the lower is set if
    the hour is observed, the upper if it is withheld. Copies of a row merge before the shuffle,
    however many there are, and the opening count needs no window. Whatever belongs to a station or
    a day is best joined here, before `hourly_rows` multiplies the rows by 24.
    """
    hours = range(HOURS_PER_DAY)
    counts = ", ".join(f"max(if(hour = {hour}, {LABEL}, null))" for hour in hours)
    opening = F.expr(f"coalesce({', '.join(f'counts[{hour}]' for hour in hours)})")
    # Later joins imply null checks on the station and the date. Stating the first and aggregating
    # the second keeps them from changing this shuffle, so all readers in a plan share it.
    return (
        status.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", "year", "month", "day")
        .agg(
            F.expr(f"array({counts})").alias("counts"),
            F.bit_or(_hour_flag()).alias("hour_flags"),
            F.max(status_date()).alias("date"),
        )
        .withColumns(
            {
                OPENING_COUNT: opening,
                "month_start": month_start(F.col("date")),
                "week_num": F.weekday("date"),
            }
        )
    )


def count_logged_hours() -> Column:
    """How many distinct hours a packed station-day has."""
    return F.bit_count("hour_flags").cast("bigint")


def filter_logged_hours(by_hour: str) -> Column:
    """Of an array with an entry for each hour of a packed station-day, those that were logged."""
    return F.expr(
        f"filter({by_hour}, (entry, hour) -> shiftright(hour_flags, 2 * hour) & 3 > 0)"
    )


def explode_hourly_rows(days: DataFrame, *, keep_absent: bool = False) -> DataFrame:
    """Unpack station-days into `hour`, `ts`, `bikes_available` and `predict`.

    Other columns are repeated. With `keep_absent`, hours that were not logged appear too, with a
    null `predict`.
    """
    hour = F.col("hour")
    flags = F.expr("shiftright(hour_flags, 2 * hour) & 3")
    rows = days.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
    )
    unpacked = {
        "ts": make_hour_timestamp(F.col("date"), hour),
        LABEL: F.col("counts")[hour],
        "predict": F.when(flags == 1, OBSERVED).when(flags > 1, WITHHELD),
    }
    rows = rows if keep_absent else rows.filter(flags > 0)
    return rows.withColumns(unpacked).drop("counts", "hour_flags")


def build_readings(status: DataFrame) -> DataFrame:
    """One row per logged station and hour, with its time, weekday and the day's opening count."""
    return explode_hourly_rows(pack_station_days(status))


def build_series_rows(
    days: DataFrame, n_rows: int = 0, *, keep_absent: bool = False
) -> DataFrame:
    """`hourly_rows` that are ready for fills and lags. Only the packed days are shuffled."""
    return explode_hourly_rows(
        STATION_SERIES.gather(days, n_rows), keep_absent=keep_absent
    )


def get_latest_counts(status: DataFrame) -> DataFrame:
    """Each station's latest raw row that has a count: all that a forward fill needs of the past."""
    recency = F.expr("((year * 12L + month) * 31 + day) * 24 + hour")
    others = [name for name in status.columns if name != "station_id"]
    return (
        status.filter(F.col(LABEL).isNotNull())
        .groupBy("station_id")
        .agg(*(F.max_by(name, recency).alias(name) for name in others))
    )


def time_range_aggregates() -> list[Column]:
    """Aggregates over packed station-days: their `first_ts` and their `last_ts`."""
    hours = filter_logged_hours(f"sequence(0, {HOURS_PER_DAY - 1})")
    return [
        F.min(make_hour_timestamp(F.col("date"), F.array_min(hours))).alias("first_ts"),
        F.max(make_hour_timestamp(F.col("date"), F.array_max(hours))).alias("last_ts"),
    ]


def fill_missing_days(days: DataFrame, *of_station: Column) -> DataFrame:
    """Complete station-days to every `date` from a station's first to its last.

    The aggregates `of_station` are added to all days. The other columns are null on the new ones.
    """
    spans = days.groupBy("station_id").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), *of_station
    )
    days_in = F.explode(F.sequence(F.lit(0), F.datediff("last_day", "first_day")))
    # The log compresses so well that its file size would pass the days off as fit to broadcast.
    return (
        spans.withColumn("days_in", days_in)
        .withColumn("date", F.date_add("first_day", "days_in"))
        .join(days.hint("merge"), ["station_id", "date"], "left")
        .drop("first_day", "last_day", "days_in")
    )


def flag_missing(rows: DataFrame) -> DataFrame:
    """Mark observed rows that have no count, so that they stay recognisable once it is filled."""
    lost = (F.col("predict") == OBSERVED) & F.col(LABEL).isNull()
    return rows.withColumn("predict", F.when(lost, MISSING).otherwise(F.col("predict")))


def is_labelled() -> Column:
    """Whether a row can train or test a model. Midnight cannot: it is the given opening count."""
    return (
        (F.col("predict") == OBSERVED) & (F.col("hour") > 0) & F.col(LABEL).isNotNull()
    )


def is_withheld() -> Column:
    """Whether a row is to be forecast."""
    return F.col("predict") == WITHHELD
