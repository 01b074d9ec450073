"""Tests for the disk usage of large stages, using lowered thresholds so small tables qualify."""

import gzip
import time
from pathlib import Path

import pytest

from dockcast.operators.partitions import SHUFFLE_ROWS_PER_TASK_KEY
from dockcast.plans.features import feature_table_build, load_or_build_features
from dockcast.plans.features_sql import FEATURE_TABLE_SQL
from dockcast.plans.panel import merged_panel_build
from dockcast.plans.panel_sql import MERGED_PANEL_SQL
from dockcast.sources import csv_files
from dockcast.sources.inputs import Inputs
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def low_limits(configure, monkeypatch):
    configure(SHUFFLE_ROWS_PER_TASK_KEY, 1000)
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 5000)


def assert_compressed(output_dir, header_prefix, by):
    compressed = [part.read_bytes() for part in output_dir.glob("part-*")]
    decompressed = [gzip.decompress(part) for part in compressed]
    assert all(content.startswith(header_prefix) for content in decompressed)
    assert 0 < by * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_large_panel_is_saved_as_compressed_csv(spark, tiny_dir, tmp_path):
    panel_df = merged_panel_build(spark, tiny_dir, str(tmp_path))
    assert_same_rows(panel_df, run_sql(MERGED_PANEL_SQL, tiny_dir))
    assert_compressed(tmp_path / "merged.csv", b"station_id,ts,date,", by=8)


def test_large_feature_table_is_saved_as_compressed_csv(spark, tiny_dir, tmp_path):
    features_df = feature_table_build(spark, tiny_dir, str(tmp_path))
    assert_same_rows(features_df, run_sql(FEATURE_TABLE_SQL, tiny_dir))
    assert_compressed(tmp_path / "features.csv", b"station_id,ts,date,", by=8)


def test_large_build_cleans_up_shuffle_files(spark, tiny_dir, tmp_path):
    local_dirs = spark._jsc.sc().env().blockManager().getLocalDiskDirs()

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    load_or_build_features(Inputs(spark, tiny_dir), str(tmp_path))
    deadline = time.monotonic() + 30
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list_shuffle_files() - files_before
