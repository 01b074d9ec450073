"""Left joins that tolerate skewed join keys, such as the largest city holding most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dockcast.functions.names import quoted_col, unique_column_name

# Session config key for the maximum size of a broadcast lookup table, and its default.
BROADCAST_LIMIT_KEY = "spark.dockcast.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = str(64 * 1024 * 1024)

# A key is hot if it accounts for this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_NUM_SALTS = 512


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a DataFrame of scalar columns and return its size in Spark's row format."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name) + 8, F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `measure_size_bytes(df)` is within the session's broadcast limit."""
    limit = int(df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, _DEFAULT_BROADCAST_LIMIT))
    return measure_size_bytes(df) <= limit


def content_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps. Column names may have special characters."""
    return F.xxhash64(
        *(quoted_col(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    match_nulls: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a typically small lookup table without sending a hot key to a single task.

    `lookup_df` is scanned first to measure its size, so it should be cheap to read twice. If it
    fits, it is broadcast and `df` is not shuffled. Otherwise this falls back to `salted_join`.
    """
    if can_broadcast(lookup_df):
        return _left_join(df, F.broadcast(lookup_df), on, match_nulls)
    return salted_join(
        df, lookup_df, on, match_nulls=match_nulls, key_source=key_source
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    match_nulls: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join with a shuffle, salting the hot keys of `df` to distribute them across tasks.

    Hot keys are detected by scanning `df`, or a `key_source` that has the same keys and is cheaper
    to read. Only lookup rows with hot keys are replicated. Join key types must match in all inputs.
    """
    key_hash = F.xxhash64(*on)
    salt_col = unique_column_name(df, "_salt")
    keys_df = (df if key_source is None else key_source).select(key_hash.alias("key"))
    hot_keys = keys_df.freqItems(["key"], _HOT_KEY_FRACTION).first()[0]
    n_salts = F.when(key_hash.isin(hot_keys), _NUM_SALTS).otherwise(1).cast("bigint")
    # Derive the salt from the row's content so that a retried task partitions rows identically.
    salted_df = df.withColumn(salt_col, F.pmod(content_hash(df), n_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    return _left_join(salted_df, replicated_df, [*on, salt_col], match_nulls).drop(
        salt_col
    )


def _left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], match_nulls: bool
) -> DataFrame:
    aliases = {key: unique_column_name(df, f"_table_{key}") for key in on}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )
