"""Tests for consistent hashing with bounded loads against a sequential reference."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockcast.llm.queries import ring_sharding
from dockcast.llm.sharding import assign_shards, build_hash_ring, shard_capacities
from tests.comparison import get_executed_plan, collect_tuples
from tests.llm.made_up_corpus import make_documents_df, save, with_conflicting_columns


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_balanced_without_gaps(rows, n_shards):
    loads = Counter(row.shard for row in rows)
    assert {loads[shard] - len(rows) // n_shards for shard in range(n_shards)} <= {0, 1}
    expected_slots = {
        (shard, slot) for shard, load in loads.items() for slot in range(load)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


@pytest.mark.parametrize("slack", [0.0, 0.05])
def test_assigns_rows_to_next_shard_on_ring_with_capacity(
    spark, many_partitions, slack
):
    node_hashes, node_shards = zip(*build_hash_ring(spark, 7, 4))
    capacities = shard_capacities(1000, 7, slack)
    loads = Counter()
    expected = []
    for key_hash, doc_id in sorted(
        collect_tuples(ids(spark, 1000).select(F.xxhash64("doc_id"), "doc_id"))
    ):
        node = bisect_right(node_hashes, key_hash)
        while loads[shard := node_shards[node % len(node_shards)]] == capacities[shard]:
            node += 1
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    sharded_df = assign_shards(ids(spark, 1000), 7, virtual_nodes=4, slack=slack)
    assert collect_tuples(sharded_df, "doc_id") == sorted(expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = ids(spark, 50_001)
    before, after = (assign_shards(docs, n).sort("doc_id").collect() for n in (24, 25))
    assert_balanced_without_gaps(before, 24)
    assert_balanced_without_gaps(after, 25)
    assert sum(old.shard != new.shard for old, new in zip(before, after)) < 0.1 * len(
        before
    )


def test_balances_skewed_and_null_keys_and_preserves_other_columns(
    spark, many_partitions
):
    rows = (
        [(7, "same")] * 100
        + [(None, f"t{n}") for n in range(100)]
        + [(1, None), (2, "")]
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "shard", "_spot", "_PLACE"
    )
    docs = docs.withColumn("tags", F.create_map(F.lit("k"), F.lit(1)))
    sharded_df = assign_shards(docs, 24)
    assert sharded_df.columns == [*docs.columns, "slot"]
    actual = sharded_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert {row["_spot"] for row in actual} == {"extra"}
    assert_balanced_without_gaps(actual, 24)
    assert assign_shards(docs.limit(0), 24).count() == 0


def test_query_computes_size_and_checksum_without_python_udfs(spark, tmp_path):
    rows = [(1, None), (2, "123456789"), (3, "é" * 2_000_000)]
    result = ring_sharding(
        spark, save(make_documents_df(spark, rows), tmp_path, "documents")
    )
    actual = result.sort("doc_id").collect()
    assert [row.size for row in actual] == [8, 17, 4_000_008]
    assert [row.text_crc32 for row in actual[:2]] == [0, 0xCBF43926]
    assert {(row.law, row.grown_shard) for row in actual} == {("rows", None)}
    assert_balanced_without_gaps(actual, 24)
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
