"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A mask selects some positions in a short window of words and ignores the rest. The selected words
are hashed into a seed, documents are joined to benchmark items on that seed, and each candidate
alignment is verified word by word. Almost no corpus seeds have a match, so a bounded-size Bloom
filter of the benchmark's seeds prunes them before the shuffle, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col, unique_column_name
from dockcast.llm.tasks import (
    to_binary_array,
    apply_text_udf,
    to_list_array,
    map_batches,
    sizes_to_offsets,
)
from dockcast.llm.words import HASH_STEP, normalize_words, split_words
from dockcast.operators.joins import lookup_join
from dockcast.workspace import materialize

_SEEDED_TEXT_SCHEMA = (
    "struct<words: binary, seeds: array<struct<seed: bigint, at: int>>>"
)
_OVERLAP_SCHEMA = "digest string, item_id bigint, start int, end int, item_start int, substitutions int"
_WORD_BYTES = 8
# A seed's top bits select a 64-bit cell; its 6-bit fields at these offsets select the bits to set.
_BLOOM_BIT_OFFSETS = (16, 22, 28, 34)
_MAX_BLOOM_INDEX_BITS = 22


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed matcher for overlaps: `window` aligned words with at most `substitutions` changes.

    Words are split on whitespace and compared by their lowercased letters and digits. An item
    shorter than the window must match exactly and in full. Items with fewer than `min_words` words
    are ignored, as they are too short to indicate contamination. In a mask, `#` marks a word to
    hash. Raises `ValueError` if the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    def __post_init__(self) -> None:
        cases = [
            (self.window, combo)
            for combo in combinations(range(self.window), self.substitutions)
        ]
        for length, substituted in [(self.min_words, ()), *cases]:
            if not any(
                all(start + pos not in substituted for pos in _mask_positions(mask))
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            ):
                raise ValueError(
                    f"no mask fits {length} words with changes at {substituted}"
                )

    def seeded(self, bloom_filter: np.ndarray | None, texts: pa.Array) -> pa.Array:
        """Return each text's seeds that pass the Bloom filter, if given, with their positions.

        Word hashes are included only for texts that have at least one such seed.
        """
        words = split_words(texts)
        words = words._replace(
            vocabulary=normalize_words(words.vocabulary)
        ).without_empty()
        hashes = words.hashes()
        seeds_by_mask = []
        positions_by_mask = []
        for mask_idx, mask in enumerate(self.masks):
            seeds = np.full(max(len(hashes) - len(mask) + 1, 0), mask_idx, np.uint64)
            for offset in _mask_positions(mask):
                seeds *= HASH_STEP
                seeds += hashes[offset : offset + len(seeds)]
            pos = (
                np.arange(len(seeds))
                if bloom_filter is None
                else _probe_bloom_filter(bloom_filter, seeds)
            )
            pos = pos[
                pos + len(mask)
                <= words.offsets[np.searchsorted(words.offsets, pos, "right")]
            ]
            seeds_by_mask.append(seeds[pos].view(np.int64))
            positions_by_mask.append(pos)
        order = np.argsort(np.concatenate(positions_by_mask), kind="stable")
        seeds = np.concatenate(seeds_by_mask)[order]
        pos = np.concatenate(positions_by_mask)[order]
        seed_offsets = np.searchsorted(pos, words.offsets)
        pos -= np.repeat(words.offsets[:-1], np.diff(seed_offsets))
        has_seeds = np.diff(seed_offsets) > 0
        lengths = np.diff(words.offsets)
        columns = [
            to_binary_array(
                hashes[np.repeat(has_seeds, lengths)],
                sizes_to_offsets(lengths * has_seeds),
            ),
            to_list_array(
                pa.StructArray.from_arrays([seeds, pos], ["seed", "at"]), seed_offsets
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["words", "seeds"])

    def overlaps(
        self, is_match: np.ndarray, item_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, substitutions) for each merged span of overlaps in an alignment."""
        window = min(self.window, max(item_length, self.min_words))
        min_matches = window - (self.substitutions if window == self.window else 0)
        prefix_sums = sizes_to_offsets(is_match)
        starts = np.flatnonzero(
            prefix_sums[window:] - prefix_sums[:-window] >= min_matches
        )
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1):
            if len(run):
                matched = (
                    run[0] + np.flatnonzero(is_match[run[0] : run[-1] + window])
                ).tolist()
                yield matched[0], matched[-1] + 1, matched[-1] + 1 - matched[0] - len(
                    matched
                )


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter with about four 64-bit cells per seed, capped at 32 MiB."""
    index_bits = min(seeds.count().bit_length() + 2, _MAX_BLOOM_INDEX_BITS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {offset}) & 63))"
        for offset in _BLOOM_BIT_OFFSETS
    )
    cells = (
        seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits).alias("cell"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cells = bloom_filter.take(
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    )
    indices = np.flatnonzero(cells)
    for offset in _BLOOM_BIT_OFFSETS:
        indices = indices[cells[indices] >> (seeds[indices] >> offset & 63) & 1 == 1]
    return indices


def _digest(text: str) -> Column:
    return F.md5(quoted_col(text).cast("binary"))


def _find_text_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, text: str
) -> DataFrame:
    """Return the benchmark overlaps of each distinct text, keyed by its `digest`."""

    def extract_seeds(
        df: DataFrame, column: str, key: Column, bloom_filter: np.ndarray | None
    ):
        seeded = apply_text_udf(
            df, column, partial(seeds.seeded, bloom_filter), _SEEDED_TEXT_SCHEMA
        ).alias("of")
        return (
            df.select(key.alias("key"), seeded)
            .select("key", "of.*")
            .filter("size(seeds) > 0")
        )

    def slice_aligned_words(words_col: str, offset_col: str) -> Column:
        start = F.col(offset_col) * _WORD_BYTES + 1
        return F.substring(words_col, start, F.col("length") * _WORD_BYTES).alias(
            words_col
        )

    def count_words(words_col: str) -> Column:
        return (F.octet_length(words_col) / _WORD_BYTES).cast("int")

    item_key = F.struct(
        F.col("item_id").cast("bigint").alias("id"), _digest("text").alias("digest")
    )
    items = materialize(
        extract_seeds(benchmark, "text", item_key, None).dropDuplicates(["key"]),
        "items",
    )
    item_seeds = items.select("key", F.inline("seeds")).toDF("item", "seed", "item_at")
    candidates = extract_seeds(
        docs, text, _digest(text), _build_bloom_filter(item_seeds)
    )
    candidates = materialize(candidates.dropDuplicates(["key"]), "suspects")

    shift = F.col("at") - F.col("item_at")
    remaining_words = count_words("words") - F.col("skipped"), count_words(
        "item_words"
    ) - F.col("item_skipped")
    alignments = (
        candidates.select(F.col("key").alias("digest"), F.inline("seeds"))
        .join(item_seeds, "seed")
        .select(
            "digest", "item", F.greatest(shift, F.lit(0)), F.greatest(-shift, F.lit(0))
        )
        .toDF("digest", "item", "skipped", "item_skipped")
        .distinct()
        .join(items.selectExpr("key AS item", "words AS item_words"), "item")
        .join(candidates.selectExpr("key AS digest", "words"), "digest")
        .withColumn("length", F.least(*remaining_words))
        .select(
            "digest",
            F.col("item.id").alias("item_id"),
            count_words("item_words").alias("item_length"),
            "skipped",
            "item_skipped",
            slice_aligned_words("words", "skipped"),
            slice_aligned_words("item_words", "item_skipped"),
        )
    )
    return map_batches(alignments, partial(_verify_candidates, seeds), _OVERLAP_SCHEMA)


def _verify_candidates(
    seeds: SpacedSeeds, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    for batch in batches:
        yield [
            {
                "digest": row["digest"],
                "item_id": row["item_id"],
                "start": row["skipped"] + start,
                "end": row["skipped"] + end,
                "item_start": row["item_skipped"] + start,
                "substitutions": substitutions,
            }
            for row in batch.to_pylist()
            for start, end, substitutions in seeds.overlaps(
                np.frombuffer(row["words"], "u8")
                == np.frombuffer(row["item_words"], "u8"),
                row["item_length"],
            )
        ]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document/item overlap, the detail that `flag_contamination` summarizes.

    `start` and `end` (in the document) and `item_start` are zero-based word offsets.
    """
    doc_digests = docs.select(
        quoted_col(doc_id).alias("doc_id"), _digest(text).alias("digest")
    )
    return doc_digests.join(
        _find_text_overlaps(docs, benchmark, seeds, text), "digest"
    ).drop("digest")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    text: str = "text",
    output: str = "contamination",
) -> DataFrame:
    """Add a struct column summarizing each text's overlaps with a benchmark (`item_id`, `text`).

    The struct holds `n_items`, `first_item_id` (the smallest matching id) and `longest_overlap` (in
    words), and is null if there is no overlap. The result depends only on a row's full text, so
    duplicate rows get the same result and no id column is needed. Null and empty texts never match,
    in either table. Items that share an id count as one, as do all items with a null id. Either
    table may be empty. Other columns pass through, but an existing `output` column is replaced.
    """
    join_key, *stat_cols = (
        unique_column_name(docs, f"_{name}")
        for name in ("digest", "n", "first", "longest")
    )
    overlap_stats = (
        _find_text_overlaps(docs, benchmark, seeds, text)
        .groupBy("digest", "item_id")
        .agg(F.max(F.col("end") - F.col("start")).alias("longest"))
        .groupBy("digest")
        .agg(F.count("*"), F.min("item_id"), F.max("longest"))
        .toDF(join_key, *stat_cols)
    )
    field_names = ("n_items", "first_item_id", "longest_overlap")
    summary = F.struct(
        *(F.col(column).alias(name) for column, name in zip(stat_cols, field_names))
    )
    return (
        lookup_join(
            docs.withColumn(join_key, _digest(text)),
            materialize(overlap_stats, "leaks"),
            [join_key],
        )
        .withColumn(output, F.when(F.col(stat_cols[0]).isNotNull(), summary))
        .drop(join_key, *stat_cols)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `flag_contamination`, preserving all input columns."""
    flag_col = unique_column_name(docs, "_contamination")
    flagged = flag_contamination(docs, benchmark, seeds, text=text, output=flag_col)
    return flagged.filter(F.col(flag_col).isNull()).drop(flag_col)
