"""Tests for large batches and files. Size thresholds are lowered so that small inputs count as large."""

from datetime import date, datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dockcast.operators.partitions import SHUFFLE_ROWS_PER_TASK_KEY
from dockcast.plans.trips import aggregate_hourly_flows, parse_trips
from dockcast.sources.csv_files import storage_options, write_csv
from dockcast.sources.inputs import Inputs
from dockcast.sources.keyed_table import BULK_LAYOUT, KeyedTable, Layout
from dockcast.sources.schemas import STATUS
from dockcast.streaming.readings import GapFill
from dockcast.streaming.trips import TripIngest
from dockcast.workspace import cached
from tests.comparison import assert_same_rows, get_executed_plan, collect_tuples
from tests.made_up_inputs import make_reading


def test_large_single_partition_merge_is_split_across_tasks(spark, configure, tmp_path):
    configure(SHUFFLE_ROWS_PER_TASK_KEY, 100)
    schema = "key bigint, day date, n bigint"
    day = date(2015, 1, 1)
    table_args = ["key", "day"], Layout(days=1, buckets=1), "day", {"n": F.sum("n")}
    table = KeyedTable(spark, str(tmp_path), schema, *table_args)
    batch_df = (
        spark.range(1200).select("id", F.lit(day), F.lit(1)).toDF("key", "day", "n")
    )
    for batch_id in (1, 2, 2):
        table.merge(batch_df, batch_id)

    assert collect_tuples(table.read(), "key") == [(key, day, 2) for key in range(1200)]
    part_files = tmp_path.glob("period=*/*/*.parquet")
    assert max(pq.read_metadata(part_file).num_rows for part_file in part_files) <= 100


def test_hourly_flow_aggregation_bounds_partition_size(spark, configure, tiny_dir):
    configure(SHUFFLE_ROWS_PER_TASK_KEY, 2000)
    trips_df = parse_trips(Inputs(spark, tiny_dir).trips)
    flows_df = aggregate_hourly_flows(trips_df, n_trips=12_000)
    assert flows_df.rdd.getNumPartitions() == 12
    assert_same_rows(flows_df, aggregate_hourly_flows(trips_df))


def test_gap_fill_detects_changed_rows_without_anti_join(spark, tmp_path):
    job = GapFill(spark, str(tmp_path))
    merged_batches = []
    original_merge = job._filled.merge

    def spy_merge(df, batch_id):
        assert "LeftAnti" not in get_executed_plan(df)
        merged_batches.append(
            [(row.ts.hour, row.bikes_available) for row in df.collect()]
        )
        original_merge(df, batch_id)

    job._filled.merge = spy_merge
    for batch_id, counts in enumerate([{0: 5.0, 2: None, 3: 1.0}, {0: 5.0, 1: 7.0}]):
        rows = [
            make_reading(1, datetime(2015, 1, 1, hour), count)
            for hour, count in counts.items()
        ]
        job.save_batch(spark.createDataFrame(rows, STATUS.schema), batch_id)
    assert list(map(sorted, merged_batches)) == [
        [(0, 5), (2, 5), (3, 1)],
        [(1, 7), (2, 7)],
    ]


def test_ingests_many_compressed_csv_files_without_shuffle(spark, tmp_path):
    n_files = spark.sparkContext.defaultParallelism
    template_df = spark.range(10 * n_files, numPartitions=n_files).withColumn(
        "forecast", F.lit(0.0)
    )
    write_csv(
        template_df,
        f"{tmp_path}/forecast_template.csv",
        header=False,
        **storage_options(10**9),
    )
    ingested_df = Inputs(spark, str(tmp_path)).template
    assert (
        len(list(tmp_path.glob("*/part-*.csv.gz")))
        == len(ingested_df.inputFiles())
        == n_files
    )
    assert_same_rows(ingested_df, template_df)


def test_trips_are_cached_once_with_raw_text_only_for_invalid_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    cached_dfs = []

    def spy_cached(df):
        cached_dfs.append(df)
        return cached(df)

    for module in ("streaming.trips", "sources.keyed_table"):
        monkeypatch.setattr(f"dockcast.{module}.cached", spy_cached)
    TripIngest(spark, str(tmp_path), BULK_LAYOUT).save_batch(
        Inputs(spark, awkward_dir).trips, 0
    )
    assert len(cached_dfs) == 1
    verdicts_with_raw_text = {
        row.verdict for row in cached_dfs[0].collect() if row.start_date or row.end_date
    }
    assert verdicts_with_raw_text and "accepted" not in verdicts_with_raw_text
