"""Helpers for generating small synthetic corpora and querying corpus tables with DuckDB."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.workspace import create_local_df


def make_words(seed: int, count: int) -> list[str]:
    """Generate random words, such that different seeds are very unlikely to share an n-gram."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(count)]


def make_text(seed: int, count: int) -> str:
    return " ".join(make_words(seed, count))


def replace_words(words: list[str], positions, prefix: str = "x") -> str:
    """Join words into a text, substituting a new word at each of the given positions."""
    return " ".join(
        f"{prefix}y{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name requires quoting, all set to "extra"."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "a.b")})


def save(df: DataFrame, folder: Path, name: str) -> str:
    df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def run_sql(sql: str, folder: str, table: str) -> pa.Table:
    path = Path(folder, f"{table}.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
        return connection.sql(sql).to_arrow_table()
