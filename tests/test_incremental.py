"""Tests that incremental updates are idempotent, rewrite only affected files and match a full rebuild."""

from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from dockcast.plans.flow_profiles import flow_profile_slot
from dockcast.plans.incremental import FlowPanel, LagTable, RollingFlowProfile
from dockcast.plans.incremental_sql import APPENDED_FEATURES_SQL
from dockcast.plans.readings import SLOT_KEY, filter_date_range
from dockcast.sources import schemas
from dockcast.sources.inputs import Inputs
from dockcast.workspace import create_local_df
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.made_up_inputs import make_hourly_readings, make_reading

JULY, AUGUST = date(2015, 7, 1), date(2015, 8, 1)


def make_status_df(spark, rows):
    return create_local_df(spark, rows, schemas.STATUS.schema.toDDL())


def make_trips_df(spark, rows):
    return create_local_df(spark, rows, schemas.TRIPS.schema.toDDL())


def get_data_file_mtimes(base_dir, pattern):
    return {
        path: path.stat().st_mtime_ns for path in base_dir.glob(f"{pattern}/*.parquet")
    }


def test_merge_upserts_late_data_idempotently(spark, tmp_path):
    panel = FlowPanel(spark, str(tmp_path))
    may, june, july = (
        make_reading(1, datetime(2015, month, 1, 8), 5.0) for month in (5, 6, 7)
    )
    trip_before_reading = (1, "7/1/2015 8:00", 1, None, None, "Customer")
    late_trip = (2, "6/1/2015 8:00", 1, "7/1/2015 8:10", 1, "Subscriber")
    panel.merge(
        make_status_df(spark, [may, june]),
        make_trips_df(spark, [trip_before_reading]),
        1,
    )
    may_mtimes = get_data_file_mtimes(tmp_path, "panel/period=2015-05-01/*")

    for _ in range(2):
        panel.merge(
            make_status_df(spark, [june, july]),
            make_trips_df(spark, [late_trip, late_trip]),
            2,
        )
        assert collect_tuples(panel.read(2).orderBy("ts").drop("station_id", "ts")) == [
            (5.0, 0, 0, 0, 0, "kept"),
            (5.0, 0, 2, 0, 0, "updated"),
            (5.0, 1, 0, 0, 2, "inserted"),
        ]
    assert (
        may_mtimes
        and get_data_file_mtimes(tmp_path, "panel/period=2015-05-01/*") == may_mtimes
    )


def test_append_is_idempotent_and_does_not_rewrite_files(spark, awkward_dir, tmp_path):
    status_df = Inputs(spark, awkward_dir).status
    table = LagTable(spark, str(tmp_path))
    table.append(filter_date_range(status_df, end=AUGUST))
    initial_mtimes = get_data_file_mtimes(tmp_path, "*/*")
    table.append(filter_date_range(status_df, start=JULY))
    appended_mtimes = get_data_file_mtimes(tmp_path, "*/*")
    table.append(filter_date_range(status_df, start=AUGUST))

    assert initial_mtimes.items() < appended_mtimes.items()
    assert get_data_file_mtimes(tmp_path, "*/*") == appended_mtimes
    assert table.read().count() == status_df.distinct().count()


def test_intraday_append_overwrites_uncommitted_write(spark, tmp_path):
    rows = make_hourly_readings(
        1, datetime(2015, 7, 30, 20), [None, *map(float, range(12)), *[None] * 20, 3.0]
    )
    table = LagTable(spark, f"{tmp_path}/grown")
    rebuilt_table = LagTable(spark, f"{tmp_path}/rebuilt")
    table.append(make_status_df(spark, rows[:9]))
    table.append(make_status_df(spark, rows[9:11]))
    (tmp_path / "grown" / "append-00001" / "tails" / "_SUCCESS").unlink()
    table.append(make_status_df(spark, rows[9:]))

    rebuilt_table.append(make_status_df(spark, rows))
    is_appended = F.col("ts").cast("string") >= "2015-07-31 05"
    assert_same_rows(
        table.read().filter(is_appended), rebuilt_table.read().filter(is_appended)
    )


def test_multiple_appends_match_full_rebuild_for_returning_stations(
    spark, awkward_dir, tmp_path
):
    status_df = Inputs(spark, awkward_dir).status
    table = LagTable(spark, str(tmp_path))
    for start, end in pairwise([None, date(2014, 12, 31), JULY, AUGUST, None]):
        table.append(filter_date_range(status_df, start, end))
    expected = run_sql(APPENDED_FEATURES_SQL, awkward_dir)
    appended_df = table.read().filter(F.col("date") >= AUGUST)
    assert_same_rows(appended_df.select(expected.column_names), expected)


def test_append_rejects_out_of_order_reading(spark, tmp_path):
    older, newer = make_hourly_readings(1, datetime(2015, 7, 1), [1.0, 2.0])
    table = LagTable(spark, str(tmp_path))
    table.append(make_status_df(spark, [newer]))
    with pytest.raises(ValueError, match="station 1 has a new reading"):
        table.append(make_status_df(spark, [older]))


def test_rolling_profile_matches_full_rebuild_with_late_trips(
    spark, awkward_dir, tmp_path
):
    trips_df = Inputs(spark, awkward_dir).trips
    profile = RollingFlowProfile(spark, f"{tmp_path}/rolled")
    profile.add(trips_df.filter("trip_id % 5 > 0"), 1)
    profile.start(JULY)
    for _ in range(2):
        profile.add(trips_df.filter("trip_id % 5 = 0"), 2)
    changes = profile.roll_forward(JULY, AUGUST).toArrow()
    mtimes = get_data_file_mtimes(tmp_path, "rolled/*")

    assert set(changes["outcome"].to_pylist()) == {
        "inserted",
        "updated",
        "deleted",
        "kept",
    }
    assert_same_rows(profile.roll_forward(JULY, AUGUST), changes)
    assert get_data_file_mtimes(tmp_path, "rolled/*") == mtimes
    rebuilt_df = flow_profile_slot(spark, awkward_dir, AUGUST)
    rebuilt_df = rebuilt_df.selectExpr(
        *SLOT_KEY, "wh_start_total AS starts", "wh_end_total AS ends"
    )
    assert_same_rows(profile.read(AUGUST), rebuilt_df.filter("starts + ends > 0"))
