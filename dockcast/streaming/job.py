"""File stream reader and checkpointed base class shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.sources import csv_files
from dockcast.sources.inputs import enforce_not_null, without_nan
from dockcast.sources.schemas import InputTable
from dockcast.sources.stages import FileFormat

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    input_folder: str,
    table: InputTable,
    file_format: FileFormat = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream new files from `input_folder` and its subfolders using the table's declared schema.

    In CSV files with CRLF line endings, Spark converts CRLF inside quoted fields to LF.
    """
    reader = spark.readStream.format(file_format)
    reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "parquet":
        return without_nan(reader.schema(table.schema).load(input_folder))
    reader.options(**csv_files.input_options(spark, table.schema, header=table.header))
    raw_df = reader.schema(csv_files.raw_schema(table.schema)).load(input_folder)
    return without_nan(
        enforce_not_null(csv_files.cast_strictly(raw_df, table.schema), table)
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in one folder.

    Restarting with the same folder resumes from the checkpoint. After a failure, Spark replays the
    micro-batch with the same batch ID, so `save_batch` must be idempotent.
    """

    source: ClassVar[InputTable]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `save_batch`."""
        return stream_df

    @abstractmethod
    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query.

        By default it processes the available data and stops. With a `trigger_interval`, such as
        `5 minutes`, it keeps running.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.save_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_folder: str, file_format: FileFormat = "parquet") -> None:
        """Process all unprocessed files in `input_folder`, blocking until the query finishes."""
        self.start(
            read_file_stream(self.spark, input_folder, self.source, file_format)
        ).awaitTermination()
