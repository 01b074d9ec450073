"""Tests for column expressions: timestamp parsing, calendar features and simple metrics."""

from datetime import date, datetime

import pandas as pd
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from dockcast.functions.calendar import holiday_flag, month_key, season
from dockcast.functions.measures import (
    is_near_empty,
    is_near_full,
    planar_distance,
    safe_ratio,
)
from dockcast.functions.times import (
    make_hour_timestamp,
    parse_minute_offset,
    parse_date,
    parse_hour,
)
from dockcast.workspace import create_local_df
from tests.comparison import collect_tuples
from tests.made_up_inputs import INVALID_TIMESTAMPS


def evaluate(spark, column_fn, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_parses_trip_timestamps_to_the_minute_with_optional_zero_padding(spark):
    expected = {
        "8/9/2013 9:05": datetime(2013, 8, 9, 9, 5),
        "08/09/2013 09:05": datetime(2013, 8, 9, 9, 5),
        "2/29/2016 23:59": datetime(2016, 2, 29, 23, 59),
        # This time falls in a DST gap in the session time zone.
        "3/9/2014 2:30": datetime(2014, 3, 9, 2, 30),
    }
    parsed = evaluate(
        spark,
        lambda text: parse_hour(text) + parse_minute_offset(text),
        expected,
        "string",
    )
    assert parsed == list(expected.values())


def test_invalid_trip_timestamps_parse_to_null(spark):
    assert set(evaluate(spark, parse_hour, INVALID_TIMESTAMPS, "string")) == {None}


def test_parse_date_accepts_only_us_and_iso_formats(spark):
    valid_dates = ["8/5/2013", "08/05/2013", "2013-08-05"]
    invalid_dates = [
        None,
        "",
        "2013-8-5",
        "2013-02-29",
        "2/29/2013",
        "2013",
        "2013-08-05 ",
        "8/5/13",
    ]
    assert set(evaluate(spark, parse_date, valid_dates, "string")) == {date(2013, 8, 5)}
    assert set(evaluate(spark, parse_date, invalid_dates, "string")) == {None}


def test_dst_transition_day_has_24_hours(spark):
    hours = evaluate(
        spark,
        lambda h: make_hour_timestamp(F.lit(date(2014, 3, 9)), h),
        range(24),
        "int",
    )
    assert hours == [datetime(2014, 3, 9, hour) for hour in range(24)]


def test_holiday_flag_matches_pandas_calendar_over_40_years(spark):
    days = pd.date_range("1995-01-01", "2034-12-31")
    holidays = set(USFederalHolidayCalendar().holidays("1994-01-01", "2035-12-31"))
    expected = [int(day.weekday() >= 5 or day in holidays) for day in days]
    assert evaluate(spark, holiday_flag, days.date, "date") == expected


def test_seasons_begin_in_february(spark):
    assert evaluate(spark, season, range(1, 13), "int") == [
        4,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
    ]


def test_month_keys_are_not_zero_padded(spark):
    assert evaluate(spark, month_key, [date(2014, 3, 9)], "date") == ["2014_3"]


def test_near_empty_and_near_full_thresholds_are_exclusive(spark):
    bike_counts = [0.0, 2.0, 3.0, 12.0, 13.0, 16.0, None]
    near_empty = evaluate(
        spark, lambda count: is_near_empty(count, 3), bike_counts, "double"
    )
    near_full = evaluate(
        spark, lambda count: is_near_full(count, F.lit(15), 3), bike_counts, "double"
    )
    assert near_empty == [True, True, False, False, False, False, False]
    assert near_full == [False, False, False, False, True, True, False]


def test_planar_distance_and_safe_ratio(spark):
    zero, three, four = map(F.lit, (0.0, 3.0, 4.0))
    result_df = spark.range(1).select(
        planar_distance((zero, zero), (three, four)),
        safe_ratio(three, four),
        safe_ratio(zero, zero),
    )
    assert collect_tuples(result_df) == [(5000.0, 0.75, 0.5)]
