"""Ingest the raw CSV inputs into typed tables, with column statistics to check for data loss."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from dockcast.sources.inputs import repartition_for_parallelism, read_csv_input
from dockcast.sources.schemas import INPUT_TABLES, InputTable
from dockcast.sources.stages import Stage
from dockcast.workspace import run_concurrently


def _column_stats(field: StructField) -> Column:
    column, null_lit = F.col(field.name), F.lit(None)
    is_string = isinstance(field.dataType, StringType)
    is_numeric = isinstance(field.dataType, NumericType)
    n_chars = F.zeroifnull(F.sum(F.length(column))) if is_string else null_lit
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(column.isNull()).alias("n_missing"),
        n_chars.cast("bigint").alias("n_chars"),
        (F.min(column) if is_numeric else null_lit).cast("double").alias("min_number"),
        (F.max(column) if is_numeric else null_lit).cast("double").alias("max_number"),
    )


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's row, null and character counts and numeric min/max in a single pass."""
    stats_df = df.agg(F.array(*map(_column_stats, df.schema)).alias("figures"))
    return stats_df.select(F.lit(table_name).alias("table_name"), F.inline("figures"))


def ingest_csv(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Write the six CSV inputs as typed Parquet tables and return per-column statistics.

    The job fails if a file's header or values do not match its schema. `output_dir` can then be
    used as the input directory of every other job, and is much faster to read than CSV.
    """

    def ingest_table(table: InputTable) -> DataFrame:
        stage = Stage(spark, f"{output_dir}/{table.name}.parquet")
        df = repartition_for_parallelism(read_csv_input(spark, csv_dir, table))
        return describe_columns(stage.save(df), table.name)

    stats_dfs = run_concurrently(
        spark, [partial(ingest_table, table) for table in INPUT_TABLES]
    )
    return reduce(DataFrame.unionByName, stats_dfs)
