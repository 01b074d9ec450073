"""Tests for input readers and crash-safe table writes."""

import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dockcast.plans.ingest import ingest_csv
from dockcast.sources import csv_files
from dockcast.sources.csv_files import QUOTED_LINE_BREAKS_KEY, write_csv
from dockcast.sources.inputs import Inputs, read_csv_input, read_input
from dockcast.sources.keyed_table import BULK_LAYOUT, LIVE_LAYOUT, KeyedTable
from dockcast.sources.schemas import INPUT_TABLES, TRIPS, WEATHER
from dockcast.sources.stages import Stage
from dockcast.workspace import (
    run_concurrently,
    materialize,
    get_shared_folder,
    create_local_df,
)
from tests.comparison import assert_same_rows, collect_tuples
from tests.made_up_inputs import EDGE_CASE_STRINGS, generate_edge_case_tables

JANUARY = date(2015, 1, 1)
FEBRUARY = date(2015, 2, 1)
STATION_HEADER = "station_id,lat,long,dock_count,city,installation_date"


def test_ingests_externally_written_csv_without_data_loss(spark, awkward_dir, tmp_path):
    rows_by_table = generate_edge_case_tables()
    for table in INPUT_TABLES:
        with open(
            tmp_path / f"{table.name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            header = [list(table.columns)] if table.header else []
            csv.writer(file).writerows(header + rows_by_table[table.name])

    stats_df = ingest_csv(spark, str(tmp_path), f"{tmp_path}/typed")

    for table in INPUT_TABLES:
        expected_df = read_input(spark, awkward_dir, table).replace("", None)
        assert_same_rows(read_input(spark, f"{tmp_path}/typed", table), expected_df)
    column_stats = {row[:2]: row[2:] for row in collect_tuples(stats_df)}
    n_chars = sum(len(station[4] or "") for station in rows_by_table["stations"])
    assert len(column_stats) == sum(len(table.columns) for table in INPUT_TABLES)
    assert column_stats["stations", "city"] == (10, 2, n_chars, None, None)
    assert column_stats["stations", "lat"] == (10, 1, None, -7.0, 9.0)


# These files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            "station_id,long,lat,dock_count,city,installation_date\n1,2,3,4,a,b\n",
            "header",
        ),
        ("station_id,lat\n1,2\n", "header"),
        (f"{STATION_HEADER}\n1,north,3,4,a,b\n", "Malformed"),
        (f"{STATION_HEADER}\n1,2,3,4,a,b,surplus\n", "Malformed"),
        (f"{STATION_HEADER}\n,2,3,4,a,b\n", "row without station_id"),
    ],
)
def test_rejects_csv_that_violates_schema(spark, tmp_path, content, complaint):
    (tmp_path / "stations.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        Inputs(spark, str(tmp_path)).stations.collect()


# These values are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "start",
    ["2014,72", "2014-03,72", "2014-03-05 junk,72", "2014-02-30,72", "2014-03-05,72F"],
)
def test_rejects_dates_and_numbers_spark_would_parse_leniently(spark, tmp_path, start):
    (tmp_path / "weather.csv").write_text(
        f"{','.join(WEATHER.columns)}\n{start}{',' * 9}\n"
    )
    with pytest.raises(Exception, match="(?i)malformed"):
        Inputs(spark, str(tmp_path)).weather.select("events").collect()


def test_csv_is_staged_as_multiple_parquet_files_and_split_reads_are_opt_in(
    spark, configure, tmp_path
):
    lines = (f"{i},7/1/2015 8:00,{i},7/1/2015 8:05,2,Customer" for i in range(20_000))
    (tmp_path / "trips.csv").write_text("\n".join([",".join(TRIPS.columns), *lines]))
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 10_000)
    staged_df = Inputs(spark, str(tmp_path)).trips
    assert len(staged_df.inputFiles()) > 1 and staged_df.inputFiles()[0].endswith(
        ".parquet"
    )
    assert read_csv_input(spark, str(tmp_path), TRIPS).rdd.getNumPartitions() == 1

    configure(QUOTED_LINE_BREAKS_KEY, False)
    split_df = read_csv_input(spark, str(tmp_path), TRIPS)
    assert split_df.rdd.getNumPartitions() > 8
    assert_same_rows(split_df, staged_df)


def test_write_csv_rejects_exceeding_max_ordered_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_ORDERED_FILES", 3)
    write_csv(spark.range(9, numPartitions=3), f"{tmp_path}/fits")
    with pytest.raises(Exception, match="would not sort by name"):
        write_csv(spark.range(9, numPartitions=4), f"{tmp_path}/too-many")


def test_parses_byte_order_mark_and_both_nan_spellings(spark, tmp_path):
    (tmp_path / "stations.csv").write_text(
        f"{STATION_HEADER}\n1,NaN,nan,4,nan,\n", "utf-8-sig"
    )
    assert collect_tuples(Inputs(spark, str(tmp_path)).stations) == [
        (1, None, None, 4, "nan", None)
    ]


def test_missing_input_error_lists_expected_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="weather.parquet nor weather.csv"):
        Inputs(spark, str(tmp_path)).weather.collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_stage_round_trip_preserves_types_and_strings(spark, tmp_path, file_format):
    rows = [
        (text, i, 0.1 + i, datetime(2014, 3, 9, 2), JANUARY, i > 3, text)
        for i, text in enumerate([*EDGE_CASE_STRINGS, "long " * 50_000])
    ]
    schema = (
        "a string, n int, x double, ts timestamp_ntz, day date, flag boolean, z string"
    )
    df = create_local_df(spark, rows, schema).coalesce(1)
    Stage(spark, f"{tmp_path}/t", file_format).save(df.limit(1))
    Stage(spark, f"{tmp_path}/t", file_format).save(df)
    assert_same_rows(Stage(spark, f"{tmp_path}/t", file_format).load(), df)


def test_failed_save_leaves_stage_unfinished(spark, tmp_path):
    stage = Stage(spark, f"{tmp_path}/t")
    assert not stage.is_finished()
    stage.save(spark.range(10))
    assert stage.is_finished()

    fails_on_last_row = F.assert_true(F.col("id") < 9, "made-up failure").isNull()
    with pytest.raises(Exception, match="made-up failure"):
        stage.save(spark.range(10).filter(fails_on_last_row))

    assert not stage.is_finished()
    with pytest.raises(FileNotFoundError):
        stage.load()


def test_writes_never_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Stage(spark, str(tmp_path)).save(spark.range(1))
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), f"{tmp_path}/notes.txt")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


COUNTS_SCHEMA = "key int, day date, n bigint"


def make_counts_table(spark, table_dir, layout=LIVE_LAYOUT):
    return KeyedTable(
        spark,
        str(table_dir),
        COUNTS_SCHEMA,
        ["key", "day"],
        layout,
        "day",
        {"n": F.sum("n")},
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partition(spark, tmp_path):
    table = make_counts_table(spark, tmp_path / "table")
    assert table.read().isEmpty()
    initial_rows = [
        (key, day, 1) for key in range(40) for day in (JANUARY, JANUARY.replace(day=2))
    ]
    table.merge(create_local_df(spark, initial_rows, COUNTS_SCHEMA), 0)
    files_before = set(tmp_path.glob("table/period=*/*/*.parquet"))

    file_counts = []
    for batch_id in (2, 2, 1, 3, 2, 4):
        table.merge(create_local_df(spark, [(7, JANUARY, 10)], COUNTS_SCHEMA), batch_id)
        file_counts.append(len(list(tmp_path.rglob("*"))))
    table.merge(create_local_df(spark, [], COUNTS_SCHEMA), 5)

    assert collect_tuples(table.read().filter("n > 1")) == [(7, JANUARY, 41)]
    assert table.read().count() == 80
    assert len(files_before) == 16 and sum(path.exists() for path in files_before) == 15
    assert len(set(file_counts)) == 1
    with pytest.raises(ValueError, match="was made with"):
        make_counts_table(spark, tmp_path / "table", BULK_LAYOUT).read()


def test_merge_recovers_from_interrupted_partition_overwrite(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    interrupted_table = make_counts_table(spark, tmp_path)
    table.merge(
        create_local_df(spark, [(1, JANUARY, 1), (1, FEBRUARY, 1)], COUNTS_SCHEMA), 0
    )
    interrupted_table._put_in_place = lambda: None
    interrupted_table.merge(create_local_df(spark, [(1, JANUARY, 1)], COUNTS_SCHEMA), 1)
    (stale_file,) = tmp_path.glob(f"period={JANUARY}/*/*.parquet")
    stale_file.unlink()

    assert collect_tuples(table.read(), "day") == [(1, JANUARY, 2), (1, FEBRUARY, 1)]
    table.merge(create_local_df(spark, [(1, FEBRUARY, 5)], COUNTS_SCHEMA), 2)
    assert collect_tuples(table.read(), "day") == [(1, JANUARY, 2), (1, FEBRUARY, 6)]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert collect_tuples(materialized_df, "id") == [(0,), (1,), (2,)]
    assert all(
        Path(get_shared_folder(spark)).name in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
