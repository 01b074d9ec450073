"""Near-duplicate vector grouping using Euclidean p-stable LSH and exact cosine similarity.

Identical vectors are deduplicated before comparison. Buckets are first screened using sketches of a
few bytes, so the vector itself is shuffled only to oversized buckets and to buckets that may hold a
new match. A vector with no near duplicate is not shuffled to any other bucket, and an isolated pair
is compared once regardless of the number of hash tables.

An oversized bucket is split into blocks, and each pair of blocks (a *tile*) is compared with one
matrix multiplication. A pair is counted only in the first table where it collides, so a tile emits
one count and one edge per vector and pairs are never materialized.

Dense clusters of near duplicates skip pairwise comparison. By the triangle inequality, all vectors
within half the threshold angle of an oversized bucket's *pivot* match each other, forming a
*clique*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from dockcast.functions.names import quoted_col
from dockcast.llm.components import local_connected_components, with_components
from dockcast.llm.stable_hashing import SignSketching, StableHashing
from dockcast.llm.tasks import to_list_array, map_batches, rebatch_by_group
from dockcast.llm.words import HASH_STEP, mix_hashes
from dockcast.operators.joins import lookup_join
from dockcast.workspace import materialize

# Fraction of the miss rate budget allocated to the sketches; the hash tables get the remainder.
_SKETCH_MISS_RATE = 0.01
# Safety margin on the clique's cosine bound, so that rounding errors cannot create a false edge.
_CLIQUE_MARGIN = 1e-9
_BUCKET_KEYS = ["dimensions", "table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_HASHED_SCHEMA = (
    "digest binary, vec_id bigint, dimensions int, keys array<int>, signs array<bigint>"
)
_CANDIDATE_SCHEMA = "node bigint, table int, partners bigint"
_MATCH_SCHEMA = "node bigint, vec_id bigint, n_links bigint, linked_to bigint"


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    miss_rate: float = 1e-4,
    block_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows match if they share an LSH bucket and their double-precision cosine similarity is at
    least `threshold`. A pair exactly at the threshold is missed with probability at most
    `miss_rate`, regardless of table size. `n_links` counts a row's matches. `component_id` is the
    smallest id in its connected component, and that id is marked as `kept`.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, never match,
    nor do vectors of different lengths. A row with a null id matches nothing, is kept, and has a
    null component. Duplicate rows match each other, and rows with the same id share a component.
    Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    df = embeddings.select(quoted_col(vec_id).cast("bigint"), quoted_col(vector)).toDF(
        "vec_id", "vector"
    )
    is_float32 = df.schema["vector"].dataType.elementType == FloatType()
    vector_type = "array<float>" if is_float32 else "array<double>"
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "vector")), 16, "0") for seed in (1, 2)
    ]
    # xxhash64 skips null elements, so include the array length in the digest.
    digest = F.unhex(F.concat(F.hex(F.size("vector")), *hex_hashes))
    df = df.withColumn("vector", F.col("vector").cast(vector_type))
    df = df.withColumn("digest", F.when(F.col("vec_id").isNotNull(), digest))

    sketch_miss_rate = _SKETCH_MISS_RATE * miss_rate
    sketching = SignSketching.sized_for(threshold, sketch_miss_rate)
    hashing = StableHashing.sized_for(
        embeddings.count(), threshold, miss_rate - sketch_miss_rate
    )
    nodes = materialize(
        _build_distinct_nodes(df.dropna(), hashing, sketching), "hashed"
    )
    oversized_buckets = materialize(
        _find_oversized_buckets(nodes, block_rows), "full-buckets"
    )
    candidates = materialize(
        _find_candidate_nodes(nodes, oversized_buckets, sketching), "suspects"
    )
    vectors = df.join(candidates, ["digest", "vec_id"]).dropDuplicates(["node"])
    matches = _find_edges(
        materialize(vectors, "suspect-vectors"),
        oversized_buckets,
        threshold,
        block_rows,
    )
    matches = materialize(matches, "close-vectors")
    match_counts = materialize(
        nodes.join(
            matches.groupBy("node").agg(F.sum("n_links").alias("others")),
            "node",
            "left",
        )
        .selectExpr(
            "digest", "vec_id AS first", "copies - 1 + zeroifnull(others) AS n_links"
        )
        .filter("n_links > 0"),
        "link-counts",
    )
    rows_with_counts = materialize(
        df.join(match_counts, "digest", "left").select("vec_id", "first", "n_links"),
        "linked-vectors",
    )
    edges = rows_with_counts.select("first", "vec_id").union(
        matches.select("linked_to", "vec_id")
    )
    result = rows_with_counts.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return with_components(result, "vec_id", edges.toDF("a", "b"))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first so squares cannot overflow or underflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        yield from (
            batch.filter(lengths == length)
            for length in np.unique(lengths[lengths > 0])
        )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return np.asarray(list_array.flatten()).reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _build_distinct_nodes(
    df: DataFrame, hashing: StableHashing, sketching: SignSketching
) -> DataFrame:
    """Hash and deduplicate the finite, non-zero vectors.

    Returns the `_HASHED_SCHEMA` columns plus a unique `node` id and the row count as `copies`.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _split_by_dimension(batches):
            matrix = _to_matrix(batch["vector"])
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            normalized = _l2_normalize(matrix[is_valid])
            yield {
                "digest": batch["digest"].filter(is_valid),
                "vec_id": batch["vec_id"].filter(is_valid),
                "dimensions": np.full(len(normalized), normalized.shape[1], np.int32),
                "keys": _to_list_array(hashing.buckets(normalized)),
                "signs": _to_list_array(sketching.signs(normalized)),
            }

    first_values = (
        F.first(name).alias(name) for name in ("dimensions", "keys", "signs")
    )
    return (
        map_batches(df, hash_batches, _HASHED_SCHEMA)
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), *first_values
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.select("*", F.posexplode("keys").alias("table", "bucket"))


def _find_oversized_buckets(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Return the buckets larger than one block, with their `size` and pivot node (`clique`)."""
    pivot = F.min_by("node", F.xxhash64("digest")).alias("clique")
    buckets = (
        _explode_buckets(nodes)
        .groupBy(*_BUCKET_KEYS)
        .agg(pivot, F.count("*").alias("size"))
    )
    return buckets.filter(F.col("size") > block_rows)


def _find_candidate_nodes(
    nodes: DataFrame, full: DataFrame, sketching: SignSketching
) -> DataFrame:
    """Return the nodes that may have matches, each with the hash `tables` to check it in.

    A table is skipped if an earlier one gave the node exactly the same candidate neighbours.
    Nodes in `full`, the oversized buckets, bypass screening for those buckets.
    """
    members = _explode_buckets(nodes)
    sketches = (
        members.join(full, _BUCKET_KEYS, "left_anti")
        .select(F.xxhash64(*_BUCKET_KEYS).alias("place"), "node", "table", "signs")
        .repartition("place")
        .sortWithinPartitions("place")
    )
    return (
        map_batches(sketches, partial(_screen_buckets, sketching), _CANDIDATE_SCHEMA)
        .groupBy("node", "partners")
        .agg(F.min("table").alias("table"))
        .drop("partners")
        .union(members.join(full, _BUCKET_KEYS, "left_semi").select("node", "table"))
        .groupBy("node")
        .agg(F.collect_set("table").alias("tables"))
        .join(nodes.drop("signs"), "node")
    )


def _screen_buckets(
    sketching: SignSketching, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield bucket members that have candidate neighbours, with a hash of that set as `partners`."""
    for batch, offsets in rebatch_by_group(batches, "place"):
        signs = _to_matrix(batch["signs"])
        node_hashes = mix_hashes(batch["node"].to_numpy().view(np.uint64) + HASH_STEP)
        neighbour_hashes = np.zeros_like(node_hashes)
        for bucket_idx in np.flatnonzero(np.diff(offsets) > 1):
            bucket = slice(offsets[bucket_idx], offsets[bucket_idx + 1])
            is_candidate = sketching.may_be_close(signs[bucket])
            if np.count_nonzero(is_candidate) > len(is_candidate):
                neighbour_hashes[bucket] = (
                    is_candidate @ node_hashes[bucket] - node_hashes[bucket]
                )
        has_neighbours = neighbour_hashes != 0
        yield {
            "node": batch["node"].filter(has_neighbours),
            "table": batch["table"].filter(has_neighbours),
            "partners": neighbour_hashes[has_neighbours].view(np.int64),
        }


def _find_edges(
    nodes: DataFrame, full: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return `_MATCH_SCHEMA` rows whose `n_links` sum to each node's matches with other nodes."""
    cliques = materialize(_assign_cliques(nodes, full, threshold), "cliques")
    clique_sizes = materialize(
        cliques.groupBy("clique").agg(F.sum("copies").alias("all")), "clique-sizes"
    )
    clique_matches = cliques.join(clique_sizes, "clique").withColumn(
        "n_links", F.expr("all - copies")
    )

    nodes_with_clique = materialize(
        nodes.join(cliques.select("node", "clique"), "node", "left"), "placed"
    )
    members = _explode_buckets(nodes_with_clique).filter(
        F.array_contains("tables", F.col("table"))
    )
    tiles = _tiles(
        members.drop("digest", "tables"), full.select(*_BUCKET_KEYS, "size"), block_rows
    )
    tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")
    tile_matches = map_batches(
        tiles, partial(_compare_tile_pairs, threshold), _MATCH_SCHEMA
    )
    return tile_matches.union(clique_matches.select(tile_matches.columns))


def _assign_cliques(nodes: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes close to a pivot of their buckets, with the lowest-ranked one as `clique`."""
    min_cosine = math.sqrt((1 + threshold) / 2) + _CLIQUE_MARGIN

    def filter_near_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _split_by_dimension(batches):
            cosines = (
                _l2_normalize(_to_matrix(batch["vector"]))
                * _l2_normalize(_to_matrix(batch["pivot"]))
            ).sum(axis=1)
            yield dict(
                zip(batch.column_names, batch.filter(cosines >= min_cosine).columns)
            )

    pivots = nodes.select("node", "vector", "vec_id", F.xxhash64("digest"))
    pairs = (
        _explode_buckets(nodes)
        .join(full, _BUCKET_KEYS)
        .select("node", "clique")
        .distinct()
        .join(pivots.toDF("clique", "pivot", "linked_to", "rank"), "clique")
        .join(nodes.drop("keys"), "node")
    )
    output_cols = ("node", "vec_id", "copies", "rank", "clique", "linked_to")
    near_pivot = map_batches(
        pairs, filter_near_pivot, ", ".join(f"{name} bigint" for name in output_cols)
    )
    first_pivot = F.min(F.struct("rank", "clique", "linked_to")).alias("first")
    return (
        near_pivot.groupBy("node", "vec_id", "copies")
        .agg(first_pivot)
        .select("*", "first.*")
        .drop("first")
    )


def _tiles(members: DataFrame, full: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every tile of its block, truncating `keys` to the earlier tables.

    An oversized bucket's largest clique gets negative block ids, which are paired only with the
    non-negative blocks.
    """
    largest_clique = F.max(
        F.struct(F.expr("if(clique IS NULL, 0, count) AS n"), "clique")
    ).alias("core")
    block_counts = (
        members.join(full, _BUCKET_KEYS)
        .groupBy(*full.columns, "clique")
        .count()
        .groupBy(*full.columns)
        .agg(largest_clique)
        .selectExpr(
            *_BUCKET_KEYS,
            "core.clique AS core",
            f"int(ceil(core.n / {block_rows})) AS core_blocks",
            f"int(greatest(ceil((size - core.n) / {block_rows}), 1)) AS blocks",
        )
    )
    block_sql = "if(clique = core, -1 - pmod(hash(node), core_blocks), pmod(hash(node), blocks))"
    paired_blocks_sql = "sequence(if(clique = core, 0, -core_blocks), blocks - 1)"
    return (
        lookup_join(members, materialize(block_counts, "bucket-blocks"), _BUCKET_KEYS)
        .fillna({"core_blocks": 0, "blocks": 1})
        .selectExpr(
            *members.columns,
            f"{block_sql} AS block",
            f"explode({paired_blocks_sql}) AS other",
        )
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
                "keys": F.slice("keys", 1, F.col("table")),
                "clique": F.coalesce("clique", -1 - F.col("node")),
            }
        )
        .drop("other")
    )


def _compare_tile_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch, offsets in rebatch_by_group(batches, *_TILE_KEYS):
        ids, copies, cliques = (
            batch[name].to_numpy() for name in ("vec_id", "copies", "clique")
        )
        in_low, in_high = (
            np.equal(batch["block"], batch[name]) for name in _TILE_KEYS[-2:]
        )
        vectors, keys = batch["vector"], batch["keys"]
        n_links = np.zeros_like(ids)
        linked_to = ids.copy()
        for start, end in pairwise(offsets.tolist()):
            if end - start < 2:
                continue
            tile = slice(start, end)
            normalized = _l2_normalize(_to_matrix(vectors[tile]))
            low = np.flatnonzero(in_low[tile])
            high = np.flatnonzero(in_high[tile])
            is_match = (normalized[low] @ normalized[high].T >= threshold) & (
                low[:, None] < high
            )
            if not is_match.any():
                continue
            src, dst = np.nonzero(is_match)
            src, dst = low[src], high[dst]
            for counted_group_ids in (cliques[tile], *_to_matrix(keys[tile]).T):
                is_new_pair = counted_group_ids[src] != counted_group_ids[dst]
                src, dst = src[is_new_pair], dst[is_new_pair]
            np.add.at(n_links[tile], src, copies[tile][dst])
            np.add.at(n_links[tile], dst, copies[tile][src])
            linked_to[tile] = ids[tile][
                local_connected_components(end - start, src, dst)
            ]
        has_matches = n_links > 0
        yield {
            "node": batch["node"].filter(has_matches),
            "vec_id": ids[has_matches],
            "n_links": n_links[has_matches],
            "linked_to": linked_to[has_matches],
        }
