"""Row and feature sampling for fits on packed rows.

Uses Spark's JVM samplers, seeded the same way as in MLlib, so that a seed produces the same trees
whether or not the rows are packed. The PySpark equivalents would generate different random numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One record per partition and tree. `draws` holds a one-byte sample count per row position.
_DRAWS_SCHEMA = "part int, tree int, draws binary"


def _create_rng(spark: SparkSession, seed: int):
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)


def _draws_to_batch(
    partition_id: int, counts_by_tree: Iterable[np.ndarray]
) -> pa.RecordBatch:
    draws = [counts.astype(np.uint8).tobytes() for counts in counts_by_tree]
    tree_ids = np.arange(len(draws), dtype=np.int32)
    return pa.record_batch(
        {"part": np.full_like(tree_ids, partition_id), "tree": tree_ids, "draws": draws}
    )


def sample_for_bin_edges(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows used to compute the bin edges."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    sampled_rdd = df._jdf.javaRDD().sample(
        False, fraction, _create_rng(spark, seed).nextInt()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def draw_subsamples(
    spark: SparkSession,
    n_partitions: int,
    partition_size: int,
    fraction: float,
    seeds: Sequence[int],
) -> DataFrame:
    """Return sample counts for a fraction of the rows, without replacement, one tree per seed."""

    def pack_draws(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_ids, *masks = pa.Table.from_batches(batches).columns
        yield _draws_to_batch(
            partition_ids[0].as_py(), (mask.to_numpy() for mask in masks)
        )

    mask_cols = (
        (F.rand(seed + 1) < fraction).alias(f"tree_{i}") for i, seed in enumerate(seeds)
    )
    positions_df = spark.range(
        0, n_partitions * partition_size, numPartitions=n_partitions
    )
    return positions_df.select(F.spark_partition_id(), *mask_cols).mapInArrow(
        pack_draws, _DRAWS_SCHEMA
    )


def draw_bootstrap_samples(
    spark: SparkSession, n_partitions: int, partition_size: int, n_trees: int, seed: int
) -> DataFrame:
    """Return each tree's bootstrap sample counts, which sum to about the number of rows."""
    size = partition_size * n_trees

    def count_draws(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            np.add.at(counts, batch[0].to_numpy() % size, np.uint8(1))
        yield _draws_to_batch(
            TaskContext.get().partitionId(), counts.reshape(partition_size, n_trees).T
        )

    java = spark._jvm.org.apache.spark
    long_encoder = java.sql.Encoders.LONG()
    positions_df = spark.range(
        0, n_partitions * size, numPartitions=n_partitions
    ).select(F.lit(0), "id")
    pairs = getattr(positions_df._jdf, "as")(
        java.sql.Encoders.tuple(java.sql.Encoders.INT(), long_encoder)
    )
    pair_rdd = java.api.java.JavaPairRDD.fromJavaRDD(pairs.javaRDD())
    sampled_rdd = pair_rdd.sampleByKey(True, {0: 1.0}, seed + 1).values().rdd()
    ids_df = DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd, long_encoder).toDF(), spark
    )
    return ids_df.mapInArrow(count_draws, _DRAWS_SCHEMA)


def sample_feature_subsets(
    spark: SparkSession, n_features: int, fraction: float, seed: int
) -> Iterator[list]:
    """Yield the candidate split features for each successive node, using reservoir sampling."""
    seed_rng = spark._jvm.java.util.Random(seed)
    size = math.ceil(fraction * n_features)
    while True:
        reservoir = list(range(size))
        rng = _create_rng(spark, seed_rng.nextLong())
        for candidate in range(size, n_features):
            if (idx := int(rng.nextDouble() * (candidate + 1))) < size:
                reservoir[idx] = candidate
        yield reservoir
