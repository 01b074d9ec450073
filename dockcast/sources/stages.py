"""Persisted stage outputs with success markers, so that incomplete writes are ignored."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockcast.sources import csv_files, files
from dockcast.workspace import materialize

FileFormat = Literal["parquet", "csv"]


@dataclass(frozen=True)
class Stage:
    """A table persisted in its own folder.

    The `_SUCCESS` marker is written last and contains the schema. A folder without a valid marker
    was left by an interrupted run and is treated as incomplete. CSV output is compressed when
    `expected_rows` is large; reads do not need this hint.
    """

    spark: SparkSession
    folder: str
    file_format: FileFormat = "parquet"
    expected_rows: int = 0

    def expecting(self, n_rows: int) -> Stage:
        """Return a copy of this stage with `expected_rows` set to `n_rows`."""
        return replace(self, expected_rows=n_rows)

    @property
    def _marker(self) -> str:
        return f"{self.folder}/_SUCCESS"

    def saved_schema(self) -> StructType | None:
        """Return the schema the table was saved with, or None if the stage is incomplete."""
        if not files.exists(self.spark, self._marker):
            return None
        try:
            return StructType.fromJson(
                json.loads(files.read_text(self.spark, self._marker))
            )
        except (json.JSONDecodeError, KeyError):
            return None

    def is_finished(self) -> bool:
        return self.saved_schema() is not None

    def is_newer_than(self, other: Stage) -> bool:
        """Return whether this stage completed after `other`, which must itself be complete."""
        if not self.is_finished():
            return False
        mtime, other_mtime = (
            files.get_modification_time(self.spark, stage._marker)
            for stage in (self, other)
        )
        return mtime > other_mtime

    def void(self) -> None:
        """Invalidate the stage by truncating its success marker."""
        if files.exists(self.spark, self._marker):
            files.write_text(self.spark, self._marker, "")

    def save(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame that reads the saved files."""
        files.require_replaceable(self.spark, self.folder)
        # Invalidate first, because overwriting a folder is not atomic on object stores.
        self.void()
        writer = df.write.mode("overwrite").format(self.file_format)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        if self.file_format == "csv":
            writer.options(**csv_files.write_options())
            writer.options(**csv_files.storage_options(self.expected_rows))
        writer.save(self.folder)
        files.write_text(self.spark, self._marker, df.schema.json())
        return self._read(df.schema)

    def load(self) -> DataFrame:
        """Read the completed table using its saved schema."""
        schema = self.saved_schema()
        if schema is None:
            raise FileNotFoundError(f"{self.folder} holds no finished table")
        return self._read(schema)

    def load_columnar(self) -> DataFrame:
        """Load the table for repeated scans, parsing CSV only once into a temporary table."""
        return (
            materialize(self.load(), "parsed")
            if self.file_format == "csv"
            else self.load()
        )

    def _read(self, schema: StructType) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(schema)
        if self.file_format == "csv":
            reader.options(**csv_files.read_options(schema, keep_empty_text=True))
        return reader.load(self.folder)


def find_latest_completed_stage(
    stage_for_format: Callable[[FileFormat], Stage],
) -> Stage | None:
    """Return a table's most recently completed stage across all file formats, if there is one."""
    latest = None
    for stage in map(stage_for_format, get_args(FileFormat)):
        if stage.is_newer_than(latest) if latest else stage.is_finished():
            latest = stage
    return latest


def load_stages(stages: Sequence[Stage]) -> DataFrame:
    """Read completed Parquet stages that share a schema in a single scan."""
    first_stage = stages[0]
    reader = first_stage.spark.read.schema(first_stage.load().schema)
    return reader.parquet(*(stage.folder for stage in stages))
