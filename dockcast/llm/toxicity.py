"""Score documents for toxicity and locate their toxic sentences.

The model is a `NoisyOrModel` trained on document-level labels. Spark draws a size-bounded sample
and ranks its cues (words and stems) by association with the label; only the occurrences of the
top cues are collected to the driver. Scoring uses each full text and requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col, unique_column_name
from dockcast.llm.columns import text_or_empty
from dockcast.llm.noisy_or import (
    ASSESSMENT_SCHEMA,
    CUE_OCCURRENCES_SCHEMA,
    NoisyOrModel,
    cue_counts,
    cue_places,
    fit_noisy_or,
)
from dockcast.llm.tasks import apply_text_udf, map_batches, text_slices
from dockcast.workspace import materialize


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    documents_per_label: int = 5000,
    bytes_per_label: int = 16 * 1024 * 1024,
    max_cues: int = 4096,
    sparsity: float = 6.0,
) -> NoisyOrModel:
    """Fit a model on a stratified random sample of the labelled documents, using only their text.

    Each class contributes at most `documents_per_label` full texts and `bytes_per_label` bytes, and
    is reweighted to its true proportion. A cue's L1 penalty is `sparsity` divided by its
    log-likelihood ratio, so words that appear in a few toxic texts by chance keep a zero weight.

    Rows with a null id or label are ignored. A document with multiple labels is toxic if any is 1,
    identical texts are deduplicated, and null text is treated as empty. Unless both classes are
    present, the model gives every text the same score.
    """
    join_key = quoted_col(doc_id).cast("bigint").alias("doc_id")
    doc_labels = (
        labels.select(join_key, (quoted_col(label).cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(join_key, quoted_col(text).alias("text"))
    sample = _sample_documents(texts, doc_labels, documents_per_label, bytes_per_label)
    label_counts, sample_counts = (
        dict(df.groupBy("toxic").count().collect()) for df in (doc_labels, sample)
    )
    penalties = {}
    if len(sample_counts) == 2:
        top_cues = _rank_cues(sample, sample_counts[False], sample_counts[True]).take(
            max_cues
        )
        penalties = {cue: sparsity / ratio for cue, ratio in top_cues}

    occurrences = apply_text_udf(
        sample, "text", partial(cue_places, list(penalties)), CUE_OCCURRENCES_SCHEMA
    )
    train_table = (
        sample.select("draw", "toxic", occurrences.alias("places"))
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = train_table["toxic"].to_numpy()
    sample_weights = np.array(
        [label_counts[toxic] / sample_counts[toxic] for toxic in is_toxic]
    )
    return fit_noisy_or(
        train_table["places"].combine_chunks(), is_toxic, sample_weights, penalties
    )


def _sample_documents(
    texts: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    hashed_df = doc_labels.withColumn("draw", F.xxhash64("doc_id"))
    toxic_df, clean_df = (
        hashed_df.filter(cond).orderBy("draw").limit(max_rows)
        for cond in ("toxic", "NOT toxic")
    )
    candidates = materialize(
        texts.join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
        .groupBy(text_or_empty("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"), F.min("draw").alias("draw"))
        .withColumn("size", F.octet_length("text")),
        "toxicity-sample",
    )
    bytes_used, hash_cutoffs = Counter(), {}
    for id_hash, label, size in sorted(
        candidates.select("draw", "toxic", "size").collect()
    ):
        bytes_used[label] += size if size <= max_bytes else 0
        if bytes_used[label] <= max_bytes:
            hash_cutoffs[label] = id_hash
    cutoff = F.when(F.col("toxic"), hash_cutoffs.get(True)).otherwise(
        hash_cutoffs.get(False)
    )
    return candidates.filter((F.col("draw") <= cutoff) & (F.col("size") <= max_bytes))


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for is_toxic in (False, True):
            texts = batch["text"].filter(np.asarray(batch["toxic"]) == is_toxic)
            for counts in map(cue_counts, text_slices(texts)):
                count = counts["count"].to_numpy()
                cues = counts["cue"].combine_chunks()
                yield {
                    "cue": cues,
                    "toxic": count * is_toxic,
                    "clean": count * (not is_toxic),
                }


def _rank_cues(sample: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Rank cues that are at least twice as common in toxic texts by descending log-likelihood ratio."""

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0)
            for n in (hits, total - hits)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    per_class_ll = log_likelihood(toxic, n_toxic) + log_likelihood(clean, n_clean)
    repartitioned_df = sample.repartition("draw")
    return (
        map_batches(
            repartitioned_df, _count_cues, "cue string, toxic bigint, clean bigint"
        )
        .groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(toxic * n_clean >= 2 * clean * n_toxic)
        .select(
            "cue",
            (per_class_ll - log_likelihood(toxic + clean, n_toxic + n_clean)).alias(
                "ratio"
            ),
        )
        .filter("ratio > 0")
        .orderBy(F.desc("ratio"), "cue")
    )


def score_toxicity(
    docs: DataFrame,
    model: NoisyOrModel,
    *,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a struct column with the text's `score`, from 0 to 1, and its toxic `sentences`.

    Each sentence has `start` and `end` offsets in code points, and its own `score`. Every row,
    including duplicates, is scored independently on its full text. A null or empty text gets the
    model's leak probability. Other columns pass through; an existing `output` column is replaced.
    """
    return docs.withColumn(
        output, apply_text_udf(docs, text, model.assess, ASSESSMENT_SCHEMA)
    )


def drop_toxic(
    docs: DataFrame, model: NoisyOrModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, keeping all columns."""
    toxicity_col = unique_column_name(docs, "_toxicity")
    scored_df = score_toxicity(docs, model, text=text, output=toxicity_col)
    return scored_df.filter(F.col(toxicity_col)["score"] < threshold).drop(toxicity_col)
