"""Readers that load the raw input tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dockcast.functions.measures import nan_to_null
from dockcast.sources import files, schemas
from dockcast.sources.csv_files import read_csv
from dockcast.sources.schemas import InputTable
from dockcast.workspace import materialize


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so that missing values are always null."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in double_cols})


def enforce_not_null(df: DataFrame, table: InputTable) -> DataFrame:
    """Add checks that fail the job on a null in any required column, such as a key."""
    checked_cols = {
        name: F.coalesce(name, F.raise_error(f"{table.name} has a row without {name}"))
        for name in table.required
    }
    return df.withColumns(checked_cols)


def read_csv_input(spark: SparkSession, folder: str, table: InputTable) -> DataFrame:
    """Read `<name>.csv`, a file or a folder of files. Empty strings and NaN become null."""
    df = read_csv(
        spark, f"{folder}/{table.name}.csv", table.schema, header=table.header
    )
    return without_nan(enforce_not_null(df, table))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance rows across partitions, skipping the shuffle if there is at least one file per core."""
    has_enough_files = (
        len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism
    )
    return df if has_enough_files else df.hint("rebalance")


def resolve_input_path(spark: SparkSession, folder: str, table: InputTable) -> str:
    """Return the path to `<name>.parquet` in the folder, falling back to `<name>.csv`."""
    for path in (f"{folder}/{table.name}.parquet", f"{folder}/{table.name}.csv"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{folder} has neither {table.name}.parquet nor {table.name}.csv"
    )


def read_input(spark: SparkSession, folder: str, table: InputTable) -> DataFrame:
    """Read a table from Parquet, or from CSV materialized as a multi-file temporary table.

    All CSV columns are parsed and validated once, so jobs can scan the result repeatedly and in
    parallel.
    """
    path = resolve_input_path(spark, folder, table)
    if path.endswith(".parquet"):
        return without_nan(spark.read.schema(table.schema).parquet(path))
    return materialize(
        repartition_for_parallelism(read_csv_input(spark, folder, table)), table.name
    )


class Inputs:
    """Lazily loaded tables of an input folder. A table need not exist until it is first accessed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def fingerprint(self, *tables: InputTable) -> str:
        """Return a fingerprint that changes whenever the given tables' files change."""
        paths = (resolve_input_path(self.spark, self.folder, table) for table in tables)
        return files.fingerprint(self.spark, *paths)

    @cached_property
    def status(self) -> DataFrame:
        return read_input(self.spark, self.folder, schemas.STATUS)

    @cached_property
    def n_readings(self) -> int:
        """Row count of the status table, including duplicates. Jobs use it to size partitions."""
        return self.status.count()

    @cached_property
    def trips(self) -> DataFrame:
        return read_input(self.spark, self.folder, schemas.TRIPS)

    @cached_property
    def weather(self) -> DataFrame:
        return read_input(self.spark, self.folder, schemas.WEATHER)

    @cached_property
    def stations(self) -> DataFrame:
        return read_input(self.spark, self.folder, schemas.STATIONS)

    @cached_property
    def rail_stations(self) -> DataFrame:
        return read_input(self.spark, self.folder, schemas.RAIL_STATIONS)

    @cached_property
    def template(self) -> DataFrame:
        return read_input(self.spark, self.folder, schemas.TEMPLATE)
