"""Near-duplicate document grouping using banded min-max hash LSH and exact verification.

Any two documents that share a bucket are compared on their full shingle sets, unless they are
already known to be connected. Pairs are never materialized, and no task receives more than two
blocks of text:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each document is assigned an *anchor*: of the documents it shares a bucket with, the one with the
   largest total bucket size. This groups near duplicates across all bands, so that each text is
   shuffled about once.
3. An anchor group too large for one block is split, and each block is compared with the anchor.
   Documents connected to the anchor form the group's *core*, which needs no further internal
   comparison.
4. Each core and each group's remainder is a *cluster* (the `camp` column), split into blocks. A
   *tile* is a pair of blocks and receives those of their documents that share a bucket with the
   other cluster. It returns a spanning forest.

The cost is therefore linear for near duplicates of a single text. Only documents that share buckets
with many others but are not similar to the anchor cost their count times their group's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col, unique_column_name
from dockcast.llm.columns import text_or_empty
from dockcast.llm.components import EDGE_SCHEMA, with_components
from dockcast.llm.minmax_hashing import SKETCH_SCHEMA, MinMaxHashing
from dockcast.llm.tasks import (
    apply_text_udf,
    map_batches,
    text_slices,
    rebatch_by_group,
)
from dockcast.workspace import materialize

# Fixed overhead added to each document's text size, so blocks of short documents are bounded too.
_ROW_OVERHEAD_BYTES = 512


def near_duplicate_groups(
    docs: DataFrame,
    hashing: MinMaxHashing = MinMaxHashing(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in a connected component of similar documents, and that
    document is marked as `kept`. Texts are compared in full, regardless of length. A text that is
    null or has no words matches nothing. A row with a null id also matches nothing, is kept, and
    has a null component. Rows with the same id, such as duplicate rows, are treated as one document
    with the union of their matches. Empty input returns no rows, and other columns are ignored.
    """
    df = docs.select(
        quoted_col(doc_id).cast("bigint").alias("doc_id"),
        quoted_col(text).alias("text"),
    )
    sketched = df.select(
        "doc_id",
        apply_text_udf(df, "text", hashing.sketches, SKETCH_SCHEMA).alias("of"),
    )
    sketches = materialize(sketched.select("doc_id", "of.*"), "sketches")
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.first("buckets").alias("buckets")
        ),
        "distinct-sets",
    )
    exact_match_edges = (
        valid_sketches.join(distinct_sets, "digest")
        .select("first", "doc_id")
        .toDF("a", "b")
    )

    members = _shared_bucket_members(distinct_sets)
    texts = df.dropna().join(_assign_anchors(members), "doc_id")
    texts = materialize(
        texts.select("doc_id", "anchor", text_or_empty("text").alias("text"))
        .distinct()
        .withColumn(
            "weight", F.octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES
        ),
        "candidate-texts",
    )
    num_blocks = F.ceil(F.sum("weight") / block_bytes).alias("blocks")
    anchor_edges = materialize(
        _links(_build_anchor_tiles(texts, num_blocks), hashing), "family-links"
    )
    cross_cluster_edges = _links(
        _build_cross_cluster_tiles(texts, members, anchor_edges, num_blocks), hashing
    )
    edges = exact_match_edges.union(anchor_edges).union(cross_cluster_edges)
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", edges)


def _shared_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and bucket size (`count`) for buckets with multiple documents."""
    members = distinct_sets.select(
        F.explode("buckets").alias("bucket"), F.col("first").alias("doc_id")
    )
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    return materialize(members.join(shared_buckets, "bucket"), "bucket-members")


def _assign_anchors(members: DataFrame) -> DataFrame:
    doc_scores = members.groupBy("doc_id").agg(F.sum("count").alias("reach"))
    top_doc = F.max(F.struct("reach", "doc_id")).alias("best")
    bucket_anchors = materialize(
        members.join(doc_scores, "doc_id").groupBy("bucket").agg(top_doc), "leaders"
    )
    anchor = F.max("best")["doc_id"].alias("anchor")
    return members.join(bucket_anchors, "bucket").groupBy("doc_id").agg(anchor)


def _block_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("blocks"))


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)


def _build_anchor_tiles(texts: DataFrame, blocks: Column) -> DataFrame:
    """Build one tile per block of each multi-block anchor group, replicating the anchor to each."""
    large_groups = materialize(
        texts.groupBy("anchor").agg(blocks).filter("blocks > 1"), "large-families"
    )
    is_anchor = F.col("doc_id") == F.col("anchor")
    block_ids = F.when(is_anchor, _all_block_ids("blocks")).otherwise(
        F.array(_block_id())
    )
    texts_with_block = texts.join(large_groups, "anchor").withColumn(
        "block", F.explode(block_ids)
    )
    return texts_with_block.withColumn("tile", F.xxhash64("anchor", "block"))


def _build_cross_cluster_tiles(
    texts: DataFrame, members: DataFrame, anchor_edges: DataFrame, blocks: Column
) -> DataFrame:
    """Build tiles that co-locate every pair of documents sharing a bucket but not a core."""
    endpoints_sql = "explode(array(a, b)) AS doc_id"
    cores = anchor_edges.selectExpr(
        "a AS anchor", endpoints_sql, "true AS core"
    ).distinct()
    cluster_key = F.struct("anchor", F.col("core").isNotNull().alias("core")).alias(
        "camp"
    )
    doc_clusters = texts.join(cores, ["anchor", "doc_id"], "left").select(
        "doc_id", cluster_key, "weight"
    )
    clusters = materialize(doc_clusters.groupBy("camp").agg(blocks), "camps")
    cluster_members = materialize(
        members.join(doc_clusters.join(clusters, "camp"), "doc_id"), "camp-members"
    )
    bucket_clusters = materialize(
        cluster_members.selectExpr(
            "bucket", "camp AS host", "blocks AS host_blocks"
        ).distinct(),
        "hosts",
    )
    source_block = F.xxhash64("camp", _block_id())
    target_block = F.xxhash64("host", "host_block")
    tile_assignments = (
        cluster_members.join(bucket_clusters, "bucket")
        .filter((F.col("camp") != F.col("host")) | ~F.col("camp.core"))
        .select("doc_id", "camp", "blocks", "host", "host_blocks")
        .distinct()
        .withColumn("host_block", F.explode(_all_block_ids("host_blocks")))
        .select(
            "doc_id",
            F.xxhash64(
                F.least(source_block, target_block),
                F.greatest(source_block, target_block),
            ).alias("tile"),
        )
    )
    return tile_assignments.join(texts, "doc_id")


def _links(tiles: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    """Return each tile's components as star edges, rooted at an anchor or else the smallest id."""
    sorted_tiles = (
        tiles.select("tile", "doc_id", "anchor", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", F.col("doc_id") != F.col("anchor"), "doc_id")
    )
    return map_batches(sorted_tiles, partial(_compare_tile_pairs, hashing), EDGE_SCHEMA)


def _compare_tile_pairs(
    hashing: MinMaxHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        ids = batch["doc_id"].to_pylist()
        shingle_sets = chain.from_iterable(
            map(hashing.shingle_sets, text_slices(batch["text"]))
        )
        yield [
            {"a": ids[start + root], "b": ids[start + member]}
            for start, end in pairwise(offsets.tolist())
            for root, member in hashing.connections(
                list(islice(shingle_sets, end - start))
            )
        ]


def drop_near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHashing = MinMaxHashing(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per group from `near_duplicate_groups`, preserving all input columns.

    If several rows share the kept id, one whose text sorts last is retained. All rows with a null
    id are retained.
    """
    id_col = unique_column_name(docs, "_kept_id")
    count_col = unique_column_name(docs, "_rows")
    groups = near_duplicate_groups(docs, hashing, doc_id=doc_id, text=text)
    kept_ids = materialize(
        groups.filter("kept").groupBy("doc_id").count().toDF(id_col, count_col),
        "kept-ids",
    )

    def filter_kept_docs(condition: Column) -> DataFrame:
        return docs.join(
            kept_ids.filter(condition), quoted_col(doc_id) == F.col(id_col), "left_semi"
        )

    max_text_row = F.max_by(F.struct("*"), text_or_empty(text)).alias(id_col)
    deduplicated = (
        filter_kept_docs(F.col(count_col) > 1)
        .groupBy(quoted_col(doc_id))
        .agg(max_text_row)
        .select(f"{id_col}.*")
    )
    return (
        filter_kept_docs(F.col(count_col) == 1)
        .union(deduplicated)
        .union(docs.filter(quoted_col(doc_id).isNull()))
    )
