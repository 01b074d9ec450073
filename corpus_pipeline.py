"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input directory, which
contains `documents`, `labels` and `benchmark`. All stages but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.names import unique_column_name
from dockcast.llm.decontamination import drop_contaminated
from dockcast.llm.near_duplicates import drop_near_duplicates
from dockcast.llm.packing import pack_documents
from dockcast.llm.queries import read_table, word_tokenization
from dockcast.llm.secret_scan import redact_secrets
from dockcast.llm.toxicity import drop_toxic, train_toxicity
from dockcast.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents with a classifier trained on the labelled documents in `sf_dir`.

    Each row is classified on its full text. Null and empty texts are kept unless nearly all labels
    are toxic. If there are no labels, all rows are kept.
    """
    training_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity(training_df, labels_df))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by a word 5-gram similarity of at least 0.8.

    Duplicate rows are collapsed into one. Texts with no words and rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update `n_chars` on changed rows. Keeps all rows."""
    original_col = unique_column_name(docs, "_original")
    redacted_df = redact_secrets(docs.withColumn(original_col, F.col("text")))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col(original_col), F.length("text"))
        redacted_df = redacted_df.withColumn(
            "n_chars", F.coalesce(new_length, F.col("n_chars"))
        )
    return redacted_df.drop(original_col)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning segments with token ids and their CRC32.

    Each input row is one document, terminated by token id 1. A null or empty text yields only
    that token.
    """
    return pack_documents(docs, word_tokenization(1)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
