"""Tests for stage reuse, options and side outputs of the panel and feature jobs."""

import logging
import math
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.plans.dataset_sql import FOLD_DATASET_SQL
from dockcast.plans.features import (
    describe_features,
    get_feature_columns,
    load_or_build_features,
)
from dockcast.plans.lags import lag_noise
from dockcast.plans.lags_sql import ROW_LAGS_SQL
from dockcast.plans.panel import merged_panel_build
from dockcast.plans.readings import build_readings
from dockcast.plans.scaling import complete_column_selection, feature_map
from dockcast.plans.trips import trip_log_prepare
from dockcast.sources.inputs import Inputs
from dockcast.sources.schemas import PANEL_TABLES
from dockcast.sources.stages import Stage
from tests.comparison import assert_same_rows, run_sql, collect_tuples
from tests.made_up_inputs import (
    generate_edge_case_tables,
    make_hourly_readings,
    write_inputs,
)

# Synthetic trips. All but the first are intentionally invalid.
VALID_TRIP = (1, "1/5/2015 1:10", 7, "1/5/2015 1:10", 7, "Customer")
INVALID_TRIPS = {
    "bad_start": (2, "soon", None, "", 7, "Customer"),
    "bad_end": (3, "1/5/2015 1:10", 7, None, None, "Subscriber"),
    "no_station": (4, "1/5/2015 1:10", None, "1/5/2015 1:00", 7, None),
    "ends_before_start": (5, "1/5/2015 1:10", 8, "1/5/2015 1:09", 7, "Staff"),
}


@pytest.fixture
def input_dir(tmp_path):
    return write_inputs(
        tmp_path / "inputs",
        station_status=make_hourly_readings(7, datetime(2015, 1, 5), [4.0, None, 6.0]),
        trips=[VALID_TRIP, *INVALID_TRIPS.values()],
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_stages_are_reused_rebuilt_or_refreshed(
    spark, input_dir, tmp_path, file_format
):
    schemas = set()

    def run(source_dir=input_dir, **flags):
        result = load_or_build_features(
            Inputs(spark, source_dir), str(tmp_path), file_format=file_format, **flags
        )
        assert collect_tuples(describe_features(result.table))[0][:4] == (3, 1, 14.0, 2)
        schemas.add(result.table.schema.simpleString())
        return result.merged_stage, result.feature_stage

    missing_dir = str(tmp_path / "nothing here")
    assert run() == ("built", "built")
    assert run(missing_dir) == ("unused", "loaded")
    (tmp_path / f"features.{file_format}" / "_SUCCESS").unlink()
    assert run(missing_dir) == ("loaded", "built")
    assert run(missing_dir, refresh_features=True) == ("loaded", "built")
    assert run(refresh_merge=True) == ("built", "built")
    assert len(schemas) == 1


def test_features_are_rebuilt_when_groups_change_or_panel_is_newer(
    spark, input_dir, tmp_path
):
    inputs = Inputs(spark, input_dir)
    stage_dir = str(tmp_path)
    excluded_groups = ["category_codes", "lags", "opening"]
    all_columns = load_or_build_features(inputs, stage_dir).table.columns

    reduced_df = load_or_build_features(
        inputs, stage_dir, without=excluded_groups
    ).table
    assert len(all_columns) - len(reduced_df.columns) == 10
    assert collect_tuples(
        reduced_df.orderBy("ts").select("bikes_available", "fluctuation")
    ) == [
        (4.0, 0.0),
        (4.0, None),
        (6.0, 2.0),
    ]

    merged_panel_build(spark, input_dir, stage_dir, "parquet")
    assert (
        load_or_build_features(inputs, stage_dir, without=excluded_groups).feature_stage
        == "built"
    )


@pytest.mark.parametrize(("hour", "predict"), [(24, 0), (5, -1)])
def test_out_of_range_reading_fails_job(spark, tmp_path, hour, predict):
    source_dir = write_inputs(
        tmp_path, station_status=[(7, 2015, 1, 5, hour, 4.0, predict)]
    )
    with pytest.raises(Exception, match="hour outside 0-23"):
        build_readings(Inputs(spark, source_dir).status).collect()


def test_rejects_unknown_feature_group():
    with pytest.raises(ValueError, match="moon_phase"):
        get_feature_columns(without=["moon_phase"])


def test_merge_logs_unparseable_trips_and_writes_csv_headers(
    spark, input_dir, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING, "dockcast"):
        panel_df = merged_panel_build(spark, input_dir, str(tmp_path))
    assert "2 trips have an unreadable" in caplog.text
    headers = {
        part_file.read_text().split("\n")[0]
        for part_file in tmp_path.glob("merged.csv/part-*")
    }
    assert headers == {",".join(panel_df.columns)}


@pytest.mark.parametrize("counts", [[], [4.0]])
def test_merge_logs_unparseable_trips_when_join_input_is_empty(
    spark, tmp_path, caplog, counts
):
    status_rows = make_hourly_readings(7, datetime(2015, 1, 5), counts)
    source_dir = write_inputs(
        tmp_path, station_status=status_rows, trips=[INVALID_TRIPS["bad_start"]]
    )
    assert merged_panel_build(spark, source_dir).count() == len(counts)
    assert "1 trips have an unreadable" in caplog.text


def test_invalid_trips_are_quarantined_with_raw_text(spark, input_dir, tmp_path):
    assert trip_log_prepare(spark, input_dir, str(tmp_path)).count() == 5
    quarantine_df = Stage(spark, f"{tmp_path}/quarantine").load()
    assert collect_tuples(quarantine_df, "trip_id") == [
        (*row, reason) for reason, row in INVALID_TRIPS.items()
    ]


def test_column_selection_saves_only_columns_without_missing_values(
    spark, awkward_dir, tmp_path
):
    report = complete_column_selection(spark, awkward_dir, str(tmp_path)).collect()
    saved_df = Stage(spark, f"{tmp_path}/complete_columns").load()
    assert saved_df.columns == ["ts", *(row.column_name for row in report if row.kept)]
    assert saved_df.dropna().count() == report[0].n_rows


@pytest.mark.parametrize("inputs", ["tiny_dir", "awkward_dir"])
def test_feature_map_matches_svd_of_all_train_rows(spark, request, inputs):
    source_dir = request.getfixturevalue(inputs)
    key_columns = ["station_id", "ts"]
    train_pdf = (
        run_sql(FOLD_DATASET_SQL, source_dir).to_pandas().query("split == 'train'")
    )
    train_pdf = (
        train_pdf.set_index(key_columns).sort_index().drop(columns=["split", "cutoff"])
    )
    train_pdf = train_pdf.loc[:, train_pdf.nunique() > 1].fillna(train_pdf.mean())
    scaled_pdf = (train_pdf - train_pdf.mean()) / train_pdf.std(ddof=0)
    left_vectors, singular_values, _ = np.linalg.svd(scaled_pdf, full_matrices=False)

    coords = (
        feature_map(spark, source_dir)
        .toArrow()
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert coords.index.equals(train_pdf.index)
    for axis, expected in zip("xy", (left_vectors * singular_values).T):
        assert np.allclose(coords[axis], expected) or np.allclose(
            coords[axis], -expected
        )


def test_feature_map_separates_station_with_outlier_counts(spark, small_dir, tmp_path):
    station_id = run_sql(FOLD_DATASET_SQL, small_dir).to_pandas().station_id.mode()[0]
    for table in PANEL_TABLES:
        df = spark.read.parquet(f"{small_dir}/{table.name}.parquet")
        if "bikes_available" in df.columns:
            outlier_expr = f"if(station_id = {station_id} AND bikes_available >= 0, 9999, bikes_available)"
            df = df.withColumn("bikes_available", F.expr(outlier_expr))
        df.write.parquet(f"{tmp_path}/{table.name}.parquet")
    coords = feature_map(spark, str(tmp_path)).toArrow().to_pandas()
    outliers, inliers = (
        coords[(coords.station_id == station_id) == is_outlier][["x", "y"]]
        for is_outlier in (1, 0)
    )
    direction = outliers.mean() - inliers.mean()
    assert (outliers @ direction).quantile(0.05) > (inliers @ direction).max()


def test_lag_noise_replaces_20_percent_of_training_lags_independently(spark, small_dir):
    noisy_df = lag_noise(spark, small_dir)
    clean_columns = (
        F.col(f"clean_{k}").alias(f"bikes_available_{k}hour_lag") for k in (1, 2, 3)
    )
    expected = run_sql(ROW_LAGS_SQL, small_dir).select(range(5))
    assert_same_rows(noisy_df.select("station_id", "ts", *clean_columns), expected)

    noisy_pdf = noisy_df.toArrow().to_pandas()
    is_train = noisy_pdf.ts.between("2014-08-01", "2015-06-30 23:00")
    tolerance = 1 / math.sqrt(is_train.sum())
    replaced_masks = {k: noisy_pdf[f"replaced_{k}"] for k in (1, 2, 3)}
    for k, mask in replaced_masks.items():
        assert not mask[~is_train].any()
        assert mask[is_train].mean() == pytest.approx(0.2, abs=2 * tolerance)
        assert noisy_pdf[f"lag_{k}"].equals(
            noisy_pdf.opening.where(mask, noisy_pdf[f"clean_{k}"])
        )
    for mask_a, mask_b in combinations(replaced_masks.values(), 2):
        assert (mask_a & mask_b)[is_train].mean() == pytest.approx(0.04, abs=tolerance)


def test_lag_noise_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    reordered_dir = write_inputs(
        tmp_path, station_status=generate_edge_case_tables()["station_status"][::-1]
    )
    assert_same_rows(lag_noise(spark, reordered_dir), lag_noise(spark, awkward_dir))
    assert (
        not lag_noise(spark, reordered_dir, seed=1)
        .exceptAll(lag_noise(spark, reordered_dir))
        .isEmpty()
    )
