"""Tests that month-partitioned fills and lags match a plain Python loop over each full series."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dockcast.operators.series import SeriesSpec
from dockcast.workspace import create_local_df
from tests.comparison import collect_tuples

SERIES = SeriesSpec(key="key", time="time", day="day", month="month")


def make_series_df(spark, rows):
    df = create_local_df(spark, rows, "key int, time timestamp_ntz, value double")
    day = F.col("time").cast("date")
    return df.withColumns({"day": day, "month": F.trunc(day, "month")})


def generate_random_series():
    """Generate series ranging from hourly to months between rows, and from no nulls to all nulls."""
    rng, series = random.Random(1), {}
    for key in range(80):
        timestamp = datetime(2013, 12, 30)
        max_gap_hours = rng.choice([1, 40, 400, 3000])
        non_null_rate = rng.choice([0, 0.03, 0.3, 1])
        series[key] = []
        for _ in range(rng.choice([1, 2, 25, 26, 27, 90])):
            timestamp += timedelta(hours=rng.randint(1, max_gap_hours))
            value = float(rng.randrange(1000)) if rng.random() < non_null_rate else None
            series[key].append((timestamp, value))
    return series


def forward_fill_reference(values):
    last_non_null, filled = None, []
    for value in values:
        last_non_null = last_non_null if value is None else value
        filled.append(last_non_null)
    return filled


@pytest.mark.parametrize("back_fill", [False, True])
def test_fill_and_lag_matches_reference_implementation(
    spark, many_partitions, back_fill
):
    series = generate_random_series()
    lags = {"a": 1, "b": 3, "c": 25}
    expected = []
    for key, rows in series.items():
        timestamps, values = zip(*rows)
        filled = forward_fill_reference(values)
        lagged = [([None] * lag + filled)[: len(rows)] for lag in lags.values()]
        if back_fill:
            lagged = [forward_fill_reference(column[::-1])[::-1] for column in lagged]
        expected += [(key, *row) for row in zip(timestamps, filled, *lagged)]

    df = make_series_df(
        spark, [(key, *row) for key, rows in series.items() for row in rows[::-1]]
    )
    result_df = SERIES.fill_and_lag(df, "value", lags, back_fill=back_fill)
    assert collect_tuples(result_df.drop("day", "month"), "key", "time") == expected
    filled = SERIES.fill_forward(df, "value").drop("day", "month")
    assert collect_tuples(filled, "key", "time") == [row[:3] for row in expected]


def test_back_fill_requires_a_non_null_lagged_value(spark):
    values = [None, 4.0, None, 7.0, 2.0, None]
    df = make_series_df(
        spark, [(0, datetime(2014, 1, 1, h), value) for h, value in enumerate(values)]
    )
    result_df = SERIES.fill_and_lag(
        df, "value", {"one": 1, "four": 4, "five": 5}, back_fill=True
    )
    columns = result_df.orderBy("time").toArrow().to_pydict()
    assert columns["value"] == [None, 4, 4, 7, 2, 2]
    assert columns["one"] == [4, 4, 4, 4, 7, 2]
    assert columns["four"] == [4] * 6
    assert columns["five"] == [None] * 6


def test_first_of_day_applies_first_non_null_value_to_same_day_only(spark):
    start = datetime(2014, 1, 1, 21)
    values = [None, 4.0, 5.0, None]
    df = make_series_df(
        spark, [(0, start + timedelta(hours=h), v) for h, v in enumerate(values)]
    )
    result_df = df.withColumn("first", SERIES.first_of_day("value")).orderBy("time")
    assert [row["first"] for row in result_df.collect()] == [4, 4, 4, None]
