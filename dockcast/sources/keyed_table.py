"""Parquet tables with one row per key and exactly-once upserts of numbered batches.

A table is partitioned by date period and by a hash bucket of its first key column. A merge reads
and overwrites only the affected partitions, so its cost scales with the batch, and the file count
does not grow with the number of batches. Merged partitions are written to a staging table first. A
failure before staging is committed leaves the table unchanged; after that, recovery simply
publishes the staged partitions again.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import nullcontext, suppress
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockcast.operators.partitions import required_partitions
from dockcast.sources import files
from dockcast.sources.stages import Stage
from dockcast.workspace import cached

_PARTITION_COLUMNS = ("period", "bucket")


class Layout(NamedTuple):
    """The number of days per partition period and the number of hash buckets in each period."""

    days: int
    buckets: int


# LIVE_LAYOUT suits batches covering minutes or hours; BULK_LAYOUT suits batches of whole months.
LIVE_LAYOUT = Layout(days=1, buckets=8)
BULK_LAYOUT = Layout(days=28, buckets=4)


class _MergeProgress(NamedTuple):
    """Committed batch IDs, and whether the last batch is still staged and was range-partitioned."""

    version: int
    layout: Sequence[int]
    deliveries: list[int]
    aside: bool
    in_ranges: bool = False


def _clone_session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Return a copy of the session whose scans never pack multiple files into one task."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return session


class KeyedTable:
    """A Parquet table that supports upserts by `key`, with its schema given as DDL in `columns`.

    The `day` column must be determined by the key; if omitted, rows are partitioned by bucket only.
    `combine` maps columns to the aggregates that merge rows with the same key. Other columns take
    the new value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        key: Sequence[str],
        layout: Layout,
        day: str | None = None,
        combine: Mapping[str, Column] | None = None,
    ):
        self.spark, self.folder = spark, folder
        self._key = key
        self._layout = layout
        self._day = day
        self._combine = combine or {}
        self._fields = StructType.fromDDL(columns)
        self._schema = f"{columns}, period date, bucket int"
        self._aside = Stage(spark, f"{folder}/_progress/rows")

    def read(self, since: date | None = None) -> DataFrame:
        """Read the table as of the last batch, optionally from the period containing `since` on."""
        df = self._stored([self.folder])
        if self._progress().aside:
            staged_df = self._aside.load()
            staged_partitions_df = staged_df.select(*_PARTITION_COLUMNS).distinct()
            df = staged_df.unionByName(
                df.join(staged_partitions_df, list(_PARTITION_COLUMNS), "left_anti")
            )
        if since:
            df = df.filter(F.col("period") >= self._period(F.lit(since)))
        return df.select(*self._fields.names)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` map to, without listing files in the others."""
        self._put_in_place()
        # Safe to collect: at most one row per bucket and calendar period.
        partitions = self._placed(df).select(*_PARTITION_COLUMNS).distinct().collect()
        folders = [
            f"{self.folder}/period={period}/bucket={bucket}"
            for period, bucket in partitions
        ]
        return self._stored(folders).select(*self._fields.names)

    def has(self, delivery: int) -> bool:
        return delivery in self._progress().deliveries

    def merge(self, df: DataFrame, delivery: int, *, from_cache: bool = False) -> None:
        """Upsert `df` into the table, unless the batch ID `delivery` has already been merged.

        Large merges are shuffled only once, into equal ranges of the table's sort order. Each range
        is staged as one file and published by one task. The input is read several times, so it is
        cached unless `from_cache` indicates that it already is.
        """
        if not self.has(delivery):
            agg_exprs = (
                self._combine.get(name, F.max_by(name, "_is_new")).alias(name)
                for name in self._fields.names
                if name not in self._key
            )
            updates_df = df.to(self._fields)
            with nullcontext() if from_cache else cached(updates_df):
                existing_df = self.read_around(updates_df).withColumn(
                    "_is_new", F.lit(False)
                )
                combined_df = self._placed(
                    existing_df.unionByName(
                        updates_df.withColumn("_is_new", F.lit(True))
                    )
                )
                sort_cols = (*_PARTITION_COLUMNS, *self._key)
                if n_partitions := required_partitions(self.spark, combined_df.count()):
                    combined_df = combined_df.repartitionByRange(
                        n_partitions, *sort_cols
                    )
                self._aside.save(
                    combined_df.groupBy(*sort_cols)
                    .agg(*agg_exprs)
                    .sortWithinPartitions(*sort_cols)
                )
            batch_ids = [*self._progress().deliveries, delivery]
            self._advance(
                deliveries=batch_ids, aside=True, in_ranges=bool(n_partitions)
            )
        self._put_in_place()

    def _put_in_place(self) -> None:
        if (progress := self._progress()).aside:
            if progress.in_ranges:
                staged_df = replace(
                    self._aside, spark=_clone_session_without_file_packing(self.spark)
                ).load()
            else:
                staged_df = self._aside.load().hint("rebalance", *_PARTITION_COLUMNS)
            writer = staged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*_PARTITION_COLUMNS).parquet(self.folder)
            self._advance(aside=False)

    def _period(self, day: Column) -> Column:
        epoch_day = F.zeroifnull(F.unix_date(day.cast("date")))
        return F.date_from_unix_date(
            epoch_day - F.pmod(epoch_day, F.lit(self._layout.days))
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        period = self._period(F.col(self._day) if self._day else F.lit(None))
        bucket = F.pmod(F.xxhash64(self._key[0]), F.lit(self._layout.buckets)).cast(
            "int"
        )
        return df.withColumns({"period": period, "bucket": bucket})

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        if existing_folders := [
            folder for folder in folders if files.exists(self.spark, folder)
        ]:
            reader.option("basePath", self.folder)
        return reader.parquet(*existing_folders)

    def _progress_file(self, version: int) -> str:
        """Return a version's progress file. Two files alternate so that one survives a torn write."""
        return f"{self.folder}/_progress/{version % 2}.json"

    def _progress(self) -> _MergeProgress:
        candidates = [_MergeProgress(0, self._layout, [], False)]
        for path in map(self._progress_file, (0, 1)):
            if files.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    candidates.append(
                        _MergeProgress(**json.loads(files.read_text(self.spark, path)))
                    )
        if (saved_layout := Layout(*max(candidates).layout)) != self._layout:
            raise ValueError(f"{self.folder} was made with {saved_layout}")
        return max(candidates)

    def _advance(self, **changes: object) -> None:
        previous = self._progress()
        progress = previous._replace(version=previous.version + 1, **changes)
        path = self._progress_file(progress.version)
        files.write_text(self.spark, path, json.dumps(progress._asdict()))
