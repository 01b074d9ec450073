"""Pack documents into training sequences with first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. The pieces are hashed into groups, Spark
sorts each group by descending length, and a task streams through it. The task's only state is a
tournament tree of the remaining capacity of the group's sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col
from dockcast.llm.tasks import map_batches
from dockcast.llm.tokenizing import TOKEN_ID_DTYPE, Tokenization

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)
# Added to each row's text size so that groups of empty documents are also bounded.
_ROW_OVERHEAD_BYTES = 64


class FirstFitPacker:
    """Equal-capacity bins indexed by a tournament tree of the maximum free space per subtree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._bins = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin that fits it; return the bin index and the item's offset."""
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._bins:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        placement = node - self._bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self._room[self._bins :] + [self._capacity] * self._bins
        self._bins *= 2
        self._room = free_space = [0] * self._bins + leaves
        for node in reversed(range(1, self._bins)):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    capacity: int = 2048,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    group_bytes: int = 4 * 1024 * 1024,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence of at most `capacity` tokens.

    Each output row is one piece of document `doc_id`, which has `doc_tokens` tokens in total. The
    piece holds `length` tokens (`ids`) beginning at `start`, and is placed at `offset` in
    `sequence_id`. Sequences have no gaps, but sequence ids may not be consecutive. Each group holds
    about `group_bytes` of text. The result depends on the seed, not on the input partitioning.

    Every input row is treated as a document, including duplicates and rows with a null id. A null
    or empty text yields only the end token. Pieces of a very long text are spread across groups.
    Ties in length are broken by a seeded hash. Empty input gives empty output, and other columns
    are ignored.
    """
    if min(capacity, group_bytes) < 1:
        raise ValueError("capacity and group_bytes must be positive")
    row_bytes = (
        F.coalesce(F.octet_length(quoted_col(text)), F.lit(0)).cast("bigint")
        + _ROW_OVERHEAD_BYTES
    )
    groups = math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / group_bytes)

    token_bytes = TOKEN_ID_DTYPE.itemsize
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("doc_tokens") - 1, F.lit(capacity)
    )
    piece_ids = F.substring(
        "ids", (F.col("start") * token_bytes + 1).cast("int"), capacity * token_bytes
    )
    n_tokens = (F.octet_length("ids") / token_bytes).cast("bigint")
    pieces = (
        docs.select(
            quoted_col(doc_id).cast("bigint").alias("doc_id"),
            tokenization.ids(docs, text).alias("ids"),
        )
        .withColumn("doc_tokens", n_tokens)
        .withColumn("start", F.explode(starts))
        .withColumn("ids", piece_ids)
        .withColumn("length", n_tokens)
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "start", "ids"))
        .withColumn("group", F.pmod("draw", F.lit(groups)))
    )
    sorted_pieces = pieces.repartition("group").sortWithinPartitions(
        "group", F.desc("length"), "draw", "doc_tokens"
    )
    return map_batches(
        sorted_pieces, partial(_assign_sequences, capacity, groups), _PIECE_SCHEMA
    )


def _assign_sequences(
    capacity: int, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    current_group, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(capacity)
            bin_idx, offset = packer.place(length)
            sequence_ids.append(bin_idx * groups + group)
            offsets.append(offset)
        columns = dict(zip(batch.column_names, batch.columns))
        yield columns | {"sequence_id": sequence_ids, "offset": offsets}


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one training row per `sequence_id`.

    Each row has `ids` padded to `capacity`, the unpadded length `n_tokens`, and the
    `piece_offsets` at which the attention mask must reset.
    """
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    concatenated_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            "n_tokens",
            F.col("pieces.offset").alias("piece_offsets"),
        )
    )
