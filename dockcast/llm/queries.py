"""Queries that run each corpus operator on a full input table with production settings.

Most return audit tables, with counts and checksums instead of texts, token ids and payloads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import web_archives
from dockcast.llm.chat import format_chats
from dockcast.llm.decontamination import flag_contamination
from dockcast.llm.embedding_duplicates import embedding_duplicate_groups
from dockcast.llm.minmax_hashing import MinMaxHashing
from dockcast.llm.near_duplicates import near_duplicate_groups
from dockcast.llm.packing import pack_documents
from dockcast.llm.secret_scan import GENERIC_RULES, find_secrets, format_spans
from dockcast.llm.sharding import assign_shards
from dockcast.llm.token_files import read_token_files, write_token_files
from dockcast.llm.tokenizing import Tokenization
from dockcast.llm.toxicity import score_toxicity, train_toxicity
from dockcast.workspace import create_scratch_folder


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def word_tokenization(end_id: int, tokenizer_dir: str | None = None) -> Tokenization:
    """Return the lowercase BPE tokenization (49,408 ids), by default from `$TOKENIZER_DIR`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenization(
        os.path.join(folder, "word_bpe_49k.json"), end_id, word_by_word=True
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document counts and a digest of generic-rule matches, plus all secret spans.

    Spans cover the rule's full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(
        read_table(spark, input_dir, "documents"), with_context=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def minhash_near_duplicates(
    spark: SparkSession, input_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles) and whether it is kept."""
    return near_duplicate_groups(
        read_table(spark, input_dir, "documents"), MinMaxHashing(percent)
    )


def ring_sharding(spark: SparkSession, input_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard, slot, stored size and text checksum.

    The balancing criterion (`law`) is `rows`: shard row counts differ by at most one.
    `grown_shard` is null because full shards overflow into others, so the key alone does not
    determine a row's shard after scaling out.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_stats = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_stats, shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def sequence_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents (end token id 1) into 2048-token sequences and return each piece's position."""
    docs = read_table(spark, input_dir, "documents")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, word_tokenization(1, tokenizer_dir)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine >= 0.95), its group and whether it is kept."""
    return embedding_duplicate_groups(read_table(spark, input_dir, "embeddings"))


def token_file_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents (end token id 2) to token files, then read back and checksum each one."""
    folder = create_scratch_folder(spark, "token-files")
    docs = read_table(spark, input_dir, "documents")
    write_token_files(docs, word_tokenization(2, tokenizer_dir), folder)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def chat_formatting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair and render each conversation, and return it with its message offsets."""
    return format_chats(read_table(spark, input_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag benchmark overlap per document, with the item count and longest overlap in words."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "contamination IS NOT NULL AS contaminated",
        "coalesce(contamination.n_items, 0) AS n_items",
        "coalesce(contamination.longest_overlap, 0) AS longest_overlap",
        "contamination.first_item_id",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences.

    A fifth of the ids are `held_out` from training so their labels can be used for evaluation.
    """
    docs = read_table(spark, input_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.sentences").alias("offending_sentences"),
    )


def web_archive_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write pages to ZIP-packaged web archives, then read back and summarize each record."""
    folder = create_scratch_folder(spark, "web-archives")
    web_archives.write_packages(read_table(spark, input_dir, "pages"), folder)
    index = web_archives.read_index(web_archives.list_packages(spark, folder))
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return web_archives.read_records(index).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )
