"""Tests for the noisy-OR toxicity model, using synthetic insults and held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockcast.llm.noisy_or import NoisyOrModel, cue_places, fit_noisy_or
from dockcast.llm.queries import read_table, toxicity_scores
from dockcast.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from dockcast.workspace import create_local_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up_corpus import (
    make_documents_df,
    make_text,
    save,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
MODEL = NoisyOrModel({"grumpf": 8.0, "snarl-": 3.0}, leak=0.01)


def test_sentence_scores_combine_by_noisy_or():
    texts = [
        "",
        "Snarly.",
        "Snarly. Snarls!\nsnarl",
        "Snarly snarls.",
        "É ok? You GRUMPF!\nBye.",
    ]
    empty, single_cue, multi_sentence, same_sentence, toxic = MODEL.assess(
        pa.array(texts)
    ).to_pylist()
    clean_prob = (1 - single_cue["score"]) / 0.99
    assert empty == {"score": pytest.approx(0.01), "sentences": []}
    assert single_cue["score"] < 0.5 and single_cue["sentences"] == []
    assert multi_sentence["score"] == pytest.approx(1 - 0.99 * clean_prob**3)
    assert same_sentence["score"] > multi_sentence["score"] > 0.5
    assert [texts[4][span["start"] : span["end"]] for span in toxic["sentences"]] == [
        "You GRUMPF!"
    ]


def test_learns_rare_insult_that_always_cooccurs_with_common_one():
    toxic_texts = ["You grumpf. All is well."] * 30 + [
        "You grumpf. So blorbish. All is well."
    ] * 20
    texts = toxic_texts + ["You are so well. All is well."] * 200
    labels = np.arange(len(texts)) < len(toxic_texts)
    penalties = {"grumpf": 0.05, "blorbish": 0.2, "well": 1.0}
    cue_positions = cue_places(list(penalties), pa.array(texts))
    model = fit_noisy_or(cue_positions, labels, np.ones(len(texts)), penalties)
    rare_score, clean_score = (
        model.assess(pa.array(["How blorbish.", texts[-1]])).field("score").to_pylist()
    )
    assert rare_score > 0.5
    assert clean_score == pytest.approx(model.leak) and model.leak < 0.005


def test_learns_toxic_sentence_spans_from_document_labels(spark):
    rng = random.Random(0)
    rows = []
    toxic_sentences = {}
    for doc_id in range(600):
        sentences = [
            f"{make_text(rng.random(), 8)}." for _ in range(rng.randint(1, 20))
        ]
        if doc_id % 4 == 0:
            insult = rng.choice(["grumpf", "blorbish", "blorbing"])
            toxic_sentences[doc_id] = [
                f"{make_text(rng.random(), 3)} {insult} {make_text(rng.random(), 3)}!"
            ]
            sentences.insert(rng.randrange(len(sentences)), *toxic_sentences[doc_id])
        rows.append((doc_id, " ".join(sentences)))
    docs_df = make_documents_df(spark, rows)
    labels_df = create_local_df(
        spark, [(n, int(n in toxic_sentences)) for n in range(400)], LABELS_SCHEMA
    )
    model = train_toxicity(docs_df, labels_df, documents_per_label=80)
    for row in score_toxicity(docs_df.filter("doc_id >= 400"), model).collect():
        flagged = [row.text[span.start : span.end] for span in row.toxicity.sentences]
        assert flagged == toxic_sentences.get(row.doc_id, [])
        assert (row.toxicity.score >= 0.5) == bool(flagged)


def test_predicts_held_out_labels_without_leakage(spark, small_dir, tmp_path):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    scores_df = toxicity_scores(spark, small_dir).drop("offending_sentences")
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    n_errors = sum(row.predicted != row.toxic for row in held_out)
    assert n_errors <= 0.5 * sum(row.toxic for row in held_out)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    save(labels_df.withColumn("toxic", flipped_label), tmp_path, "labels")
    input_dir = save(
        docs_df.drop("lang", "source").repartition(3), tmp_path, "documents"
    )
    assert_same_rows(
        toxicity_scores(spark, input_dir).drop("offending_sentences"), scores_df
    )


def test_scoring_handles_edge_case_rows(spark):
    clean_text = "All is well. " * 300_000
    rows = [
        (None, "grumpf"),
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, clean_text + "grumpf"),
    ] + [(5, ".")] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "toxicity", "_toxicity"
    )
    scored_df = score_toxicity(docs_df, MODEL).select(
        F.round("toxicity.score", 2), "doc_id"
    )
    scores = [score for score, _ in collect_tuples(scored_df, "doc_id")]
    assert scores == [0.98, 0.01, 0.01, 0.01, 0.98, 0.01, 0.01]
    assert_same_rows(drop_toxic(docs_df, MODEL), docs_df.filter("doc_id <> 4"))
    assert drop_toxic(docs_df.limit(0), MODEL).count() == 0


def test_training_handles_edge_case_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, "word " * 100),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "toxic", "draw")
    label_rows = [(1, 0), (2, 0), (3, 0), (3, 1), (4, 0), (None, 1), (5, 1), (2, None)]
    labels_df = with_conflicting_columns(
        create_local_df(spark, label_rows, LABELS_SCHEMA), "text"
    )
    model = train_toxicity(docs_df, labels_df, bytes_per_label=100, sparsity=0.01)
    assert set(model.weights) == {"same", "same-"}
    clean_only_model = train_toxicity(docs_df, labels_df.filter("toxic = 0"))
    assert clean_only_model.weights == {} and clean_only_model.leak < 0.5
    assert train_toxicity(docs_df, labels_df.limit(0)) == NoisyOrModel({}, 0.0)
    assert drop_toxic(
        docs_df, train_toxicity(docs_df.limit(0), labels_df)
    ).count() == len(rows)
