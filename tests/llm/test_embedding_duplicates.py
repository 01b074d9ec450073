"""Tests for p-stable LSH, and for embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pytest

from dockcast.llm import embedding_duplicates
from dockcast.llm.embedding_duplicates import embedding_duplicate_groups
from dockcast.llm.queries import embedding_near_duplicates, read_table
from dockcast.llm.queries_sql import EMBEDDING_DUPLICATE_GROUPS_SQL
from dockcast.llm.stable_hashing import (
    SignSketching,
    StableHashing,
    collision_probability,
)
from dockcast.workspace import create_local_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up_corpus import run_sql, save, with_conflicting_columns


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


@pytest.mark.parametrize("table_size", [1000, 10**8])
def test_recall_at_threshold_meets_target_for_any_table_size(table_size):
    base, orthogonal = l2_normalize(np.random.default_rng(0).normal(size=(2, 2000, 64)))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    hashing = StableHashing.sized_for(table_size, 0.95, 1e-4)
    collisions = hashing.buckets(base) == hashing.buckets(
        0.95 * base + math.sqrt(0.0975) * orthogonal
    )
    expected_rate = (
        collision_probability(math.sqrt(0.1), hashing.width) ** hashing.projections
    )
    assert collisions.mean() == pytest.approx(expected_rate, rel=0.1)
    assert collisions.any(axis=1).mean() >= 0.999
    assert (hashing.buckets(base) == hashing.buckets(orthogonal)).mean() < 0.005


@pytest.mark.parametrize("miss_rate", [0.1, 1e-6])
def test_sketches_keep_pairs_at_threshold_and_reject_unrelated_pairs(miss_rate):
    base, orthogonal = l2_normalize(
        np.random.default_rng(0).normal(size=(2, 1000, 256))
    )
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    sketching = SignSketching.sized_for(0.95, miss_rate)
    signs = sketching.signs(
        np.vstack([base, 0.95 * base + math.sqrt(0.0975) * orthogonal])
    )
    is_candidate = sketching.may_be_close(signs)
    assert is_candidate.diagonal(1000).mean() >= 1 - miss_rate
    assert np.array_equal(is_candidate[:1000, :1000], np.eye(1000, dtype=bool))


def test_groups_match_brute_force_with_and_without_bucket_splitting(spark, tmp_path):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(200, 32))
    # A third of the rows cluster around one vector, with cosine similarities above and below
    # the threshold.
    cluster = centers[0] + rng.normal(size=(150, 32)) * rng.uniform(
        0.05, 0.35, (150, 1)
    )
    neighbors = centers[1:61] + 0.3 * rng.normal(size=(60, 32))
    vectors = rng.permutation(
        np.vstack([centers, cluster, neighbors, cluster[:20], 3 * neighbors[:20]])
    )
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )
    folder = save(df, tmp_path, "embeddings")
    expected = run_sql(EMBEDDING_DUPLICATE_GROUPS_SQL, folder, "embeddings")
    assert_same_rows(embedding_near_duplicates(spark, folder), expected)
    split_bucket_groups = embedding_duplicate_groups(
        read_table(spark, folder, "embeddings"), block_rows=16
    )
    assert_same_rows(split_bucket_groups, expected)


@pytest.fixture
def travelled(monkeypatch):
    """Record the number of vectors each run shuffles for exact verification."""
    counts = []
    original_tiles = embedding_duplicates._tiles

    def spy_tiles(*args):
        counts.append((tiles := original_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(embedding_duplicates, "_tiles", spy_tiles)
    return counts


def test_shuffles_pairs_once_and_skips_singletons(spark, travelled):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(2000, 128))
    vectors = np.vstack(
        [originals, originals[:100] + 0.2 * rng.normal(size=(100, 128))]
    )
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )
    duplicates_df = embedding_duplicate_groups(df).filter("n_links > 0")
    paired_ids = [*range(100), *range(2000, 2100)]
    assert collect_tuples(duplicates_df, "vec_id") == [
        (n, 1, n % 2000, n < 2000) for n in paired_ids
    ]
    assert travelled == [200]


def test_shuffles_dense_cluster_once_per_hash_table(spark, travelled):
    cluster = 1 + 0.03 * np.random.default_rng(2).normal(size=(2000, 32))
    df = create_local_df(
        spark, enumerate(cluster.tolist()), "vec_id bigint, embedding array<float>"
    )
    groups = embedding_duplicate_groups(df, block_rows=50)
    assert set(collect_tuples(groups.select("n_links", "component_id"))) == {(1999, 0)}
    buckets = StableHashing.sized_for(2000, 0.95, 1e-4).buckets(l2_normalize(cluster))
    bucket_sizes = np.concatenate(
        [np.unique(keys, return_counts=True)[1] for keys in buckets.T]
    )
    assert travelled == [bucket_sizes[bucket_sizes > 1].sum()]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, 2.0]), (23, [-1.0, 2.0]), (24, [1.0])]
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    df = with_conflicting_columns(df, "vector", "digest", "n_links")
    assert collect_tuples(embedding_duplicate_groups(df), "vec_id") == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)),
        *((23, 1, 23, True), (23, 1, 23, True), (24, 0, 24, True)),
    ]
    assert embedding_duplicate_groups(df.limit(0)).count() == 0
