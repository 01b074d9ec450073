"""Tests for jobs on two synthetic stations, checked against hand-calculated results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pytest import approx

from dockcast.jobs import JOBS
from tests.comparison import collect_tuples
from tests.made_up_inputs import make_hourly_readings, make_reading, write_inputs

JUNE, JULY, AUGUST = (date(2015, month, 1) for month in (6, 7, 8))


def make_timestamp(month, day, hour=0):
    return datetime(2015, month, day, hour)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a named job on the example data.

    Station 1 has two hours of readings on each of five Mondays. Station 2 has readings for
    part of one Monday and one Wednesday.
    """
    readings = [
        *make_hourly_readings(1, make_timestamp(6, 1), [4.0, 8.0]),
        *make_hourly_readings(1, make_timestamp(6, 8), [2.0, 2.0]),
        make_reading(1, make_timestamp(6, 8, 1), 2.0),
        *make_hourly_readings(1, make_timestamp(7, 6), [5.0, 10.0]),
        *make_hourly_readings(1, make_timestamp(8, 3), [3.0, 6.0]),
        *(
            make_reading(1, make_timestamp(8, 10), 7.0),
            make_reading(1, make_timestamp(8, 10, 1), None, 1),
        ),
        *make_hourly_readings(2, make_timestamp(6, 1), [2.0, None]),
        *make_hourly_readings(2, make_timestamp(6, 1, 3), [None, 1.0]),
        make_reading(2, make_timestamp(6, 3, 2), 3.0),
    ]
    landmark_name = "Grand Terminus, Port Velmar"
    input_dir = write_inputs(
        tmp_path_factory.mktemp("example"),
        station_status=readings,
        stations=[
            (1, 0.0, 0.0, 10, "Town", "1/1/2015"),
            (2, 3.0, 4.0, 4, "Town", "1/1/2015"),
        ],
        rail_stations=[
            (2, landmark_name, 9.0, 9.0, None),
            (1, landmark_name, 0.0, 0.0, None),
        ],
    )
    return lambda job, **kwargs: JOBS[job](spark, input_dir, **kwargs)


def test_city_profile_aggregates_stations_using_per_station_dock_counts(run):
    assert collect_tuples(run("city_slot_profile"), "week_num", "hour") == [
        ("Town", 0, 0, 3, approx(8 / 3), 0, approx(4 / 3), 2, 1),
        ("Town", 0, 1, 2, 5, 2, 18, 1, 1),
        ("Town", 0, 4, 1, 1, -1, None, 1, 0),
        ("Town", 2, 2, 1, 3, 0, None, 0, 1),
    ]


def test_hotspot_ranking_breaks_ties_by_station_and_slot(run):
    assert collect_tuples(run("empty_full_hotspots", top=2), "kind", "place") == [
        ("Town", "empty", 1, 1, 0, 0, 1, 2),
        ("Town", "empty", 2, 1, 0, 1, 1, 2),
        ("Town", "full", 1, 1, 0, 1, 1, 2),
        ("Town", "full", 2, 2, 0, 0, 1, 1),
    ]


def test_slot_profiles_include_all_readings_in_each_lookback_window(run):
    assert collect_tuples(
        run("slot_profiles_all_cutoffs").filter("hour = 1"), "cutoff"
    ) == [
        (JULY, 1, 0, 1, 2, 5, 2, 18, 1, 1),
        (AUGUST, 1, 0, 1, 3, approx(20 / 3), 3, approx(52 / 3), 1, 2),
    ]


def test_monthly_features_use_only_prior_months(run):
    result_df = (
        run("leak_free_monthly_features")
        .filter("station_id = 1 AND hour(ts) = 1")
        .orderBy("ts")
    )
    expected = [(JUNE, None)] * 2 + [(JULY, 5)] + [(AUGUST, approx(20 / 3))] * 2
    assert collect_tuples(result_df.select("cutoff", "mean_sid_level")) == expected


def test_baseline_uses_later_cutoff_for_score_split(run):
    assert collect_tuples(run("walk_forward_baseline").filter("fold >= 10"), "ts") == [
        (1, make_timestamp(7, 6, 1), 10, "holdout", JUNE, 10, 5 + 0),
        (1, make_timestamp(8, 3, 1), 11, "holdout", JULY, 6, 3 + 2),
        (1, make_timestamp(8, 10, 1), 11, "score", AUGUST, None, 7 + 3),
    ]


def test_leaderboard_scores_only_folds_with_train_and_test_rows(run):
    predictions = {
        "opening": 3,
        "opening_plus_change": 5,
        "slot_mean": 5,
        "train_mean": 3.5,
    }
    expected = [
        (name, 1, 1, 6 - p, 6 - p)
        for name, p in {"blend": 4.125, **predictions}.items()
    ]
    assert collect_tuples(run("backtest_leaderboard"), "model") == expected


def test_errors_are_aggregated_across_folds_by_station_and_hour(run):
    assert collect_tuples(run("forecast_error_breakdown"), "hour") == [
        (1, 1, 4, approx(((16 + 0 + 25 + 1) / 4) ** 0.5), 2.5, 5),
        (2, 2, 1, 0, 0, 0),
        (2, 4, 1, 1, 1, 1),
    ]


def test_fold_dataset_uses_features_as_of_each_split_cutoff(run):
    result_df = run("fold_dataset_build").filter("station_id = 1").orderBy("ts")
    assert collect_tuples(
        result_df.select("split", "cutoff", "actual", "ratio_at0", "target_enc_sid")
    ) == [
        ("train", JULY, 8, 0.4, 4),
        ("train", JULY, 2, 0.2, 4),
        ("valid", JULY, 10, 0.5, 4),
        ("holdout", JULY, 6, 0.3, 4),
        ("score", AUGUST, None, 0.7, approx(31 / 6)),
    ]


def test_outage_spans_missing_hour(run):
    assert collect_tuples(run("sensor_outages")) == [
        (2, make_timestamp(6, 1, 1), make_timestamp(6, 1, 3), 2, 2.0, 3)
    ]


def test_dense_panel_lags_are_based_on_elapsed_hours(run):
    lag_cols = (F.col(f"bikes_available_{lag}hour_lag") for lag in (1, 3, 24, 25))
    panel_df = run("dense_panel_repair").filter("station_id = 2")
    rows = collect_tuples(
        panel_df.orderBy("ts").select(
            "inserted", "predict", "bikes_available", *lag_cols
        )
    )
    assert len(rows) == 51
    assert rows[2] == (True, -1, 2, 2, None, None, None)
    assert rows[4] == (False, 0, 1, 2, 2, None, None)
    assert rows[28] == (True, -1, 1, 1, 1, 1, 2)


def test_landmark_distance_uses_lowest_id_and_is_null_if_missing(run):
    assert collect_tuples(run("landmark_distances"), "station_id") == [
        (1, 0, None),
        (2, 5000, None),
    ]
