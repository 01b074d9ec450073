"""Tests for min-max hash signatures, and for near-duplicate groups against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dockcast.llm import near_duplicates
from dockcast.llm.minmax_hashing import MinMaxHashing
from dockcast.llm.near_duplicates import near_duplicate_groups
from dockcast.llm.queries import minhash_near_duplicates
from dockcast.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up_corpus import (
    make_documents_df,
    replace_words,
    make_text,
    run_sql,
    save,
    with_conflicting_columns,
    make_words,
)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hashing = MinMaxHashing(85)
    pairs = [(make_text(seed, 104), make_text(seed, 64)) for seed in range(400)]
    left, right = (
        hashing.signatures(hashing.shingle_sets(pa.array(texts)))
        for texts in zip(*pairs)
    )
    min_matches, max_matches = np.hsplit(left == right, 2)
    assert np.less(*np.hsplit(left, 2)).all()
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert (left == right).mean(axis=1).var() < 0.65 * min_matches.mean(axis=1).var()


def test_pairs_at_threshold_share_a_bucket():
    pairs = [(make_text(seed, 104), make_text(seed, 89)) for seed in range(1000)]
    left, right = (
        MinMaxHashing(85).sketches(pa.array(texts)).to_pylist() for texts in zip(*pairs)
    )
    assert all(set(a["buckets"]) & set(b["buckets"]) for a, b in zip(left, right))


def test_query_matches_brute_force(spark, small_dir):
    expected = run_sql(NEAR_DUPLICATE_GROUPS_SQL, small_dir, "documents")
    assert False in expected["kept"].to_pylist()
    assert_same_rows(minhash_near_duplicates(spark, small_dir), expected)


def test_clusters_spanning_multiple_blocks_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    base_words = make_words(1, 200)
    chain_words = make_words(2, 700)
    texts = [
        replace_words(base_words, rng.sample(range(200), rng.randrange(7)), f"e{n}")
        for n in range(150)
    ]
    # Add a subcluster whose members match each other but are too far from the cluster center.
    subcluster_words = replace_words(base_words, range(0, 200, 40)).split()
    texts += [replace_words(subcluster_words, [7 * n], f"b{n}") for n in range(20)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 12)]
    texts += [make_text(3, 104), make_text(3, 89), make_text(4, 104), make_text(4, 88)]
    rng.shuffle(texts)
    docs = make_documents_df(spark, enumerate(texts))
    expected = run_sql(
        NEAR_DUPLICATE_GROUPS_SQL, save(docs, tmp_path, "documents"), "documents"
    )
    assert_same_rows(
        near_duplicate_groups(docs, MinMaxHashing(85), block_bytes=20_000), expected
    )


def test_shuffles_dense_cluster_about_once_in_small_tiles(spark, monkeypatch):
    tile_sizes = []
    original_links = near_duplicates._links

    def spy_links(tiles, hashing):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_links(tiles, hashing)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    docs = make_documents_df(
        spark, [(n, f"{make_text(0, 100)} own{n}") for n in range(3000)]
    )
    assert near_duplicate_groups(docs, block_bytes=60_000).filter("kept").count() == 1
    assert sum(tile_sizes) < 3100 and max(tile_sizes) < 100


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 400_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (5, "Two\x0bWORDS"),
        (6, " two words "),
    ]
    rows += [
        (7, "É b"),
        (8, "é b"),
        (None, "two words"),
        (9, long_text),
        (10, f"other start {long_text}"),
    ]
    rows += [(11, "a a a a a a a"), (11, "a a a a a a a"), (12, "two\xa0words")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "digest", "kept", "anchor"
    )
    assert collect_tuples(near_duplicate_groups(docs), "doc_id") == [
        (None, 1, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)),
        *((5, 1, 5, True), (6, 1, 5, False), (7, 1, 7, True), (8, 1, 8, True)),
        *((9, 399_996, 9, True), (10, 399_998, 9, False)),
        *((11, 1, 11, True), (11, 1, 11, True), (12, 1, 12, True)),
    ]


def test_handles_empty_input(spark):
    groups = near_duplicate_groups(make_documents_df(spark, []))
    assert (groups.columns, groups.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )
