"""Tests for the five pipeline stages on synthetic data. The insult and the credential are fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dockcast.workspace import materialize, create_local_df
from tests.llm.made_up_corpus import (
    make_documents_df,
    replace_words,
    make_text,
    save,
    with_conflicting_columns,
    make_words,
)

CLEAN = list(range(100, 160))
TOXIC = list(range(200, 230))


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rows = [(n, make_text(n, 60)) for n in CLEAN] + [
        (n, f"{make_text(n, 60)}. You grumpf!") for n in TOXIC
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, make_text(3, 50)),
        (3, make_text(3, 50)),
    ]
    rows += [
        (4, make_text(4, 200)),
        (5, make_text(4, 200)),
        (6, replace_words(make_words(4, 200), [50, 100, 150])),
    ]
    rows += [(7, f"{make_text(7, 100_000)} {replace_words(make_words(0, 20), [9])}")]
    rows += [(8, "my password: qqqqqqqqqqqqqqqq here"), (9, make_text(9, 30_000))]
    folder = tmp_path_factory.mktemp("planted")
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs = with_conflicting_columns(
        docs, "kept", "toxicity", "secrets", "_rows", "_original"
    )
    save(docs, folder, "documents")
    labels = [(n, int(n in TOXIC)) for n in CLEAN[:50] + TOXIC[:20]]
    save(create_local_df(spark, labels, "doc_id bigint, toxic int"), folder, "labels")
    benchmark = create_local_df(
        spark, [(0, make_text(0, 20))], "item_id bigint, text string"
    )
    return save(benchmark, folder, "benchmark")


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    input_dtypes, remaining_ids = docs.dtypes, [
        row.doc_id for row in docs.sort("doc_id").collect()
    ]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, [5, 6], [7], []]
    ):
        docs = materialize(stage(spark, docs, planted_dir), name)
        remaining_ids = [
            doc_id for doc_id in remaining_ids if doc_id not in removed_ids
        ]
        if name == "near_duplicates":
            remaining_ids.remove(3)
        assert [row.doc_id for row in docs.sort("doc_id").collect()] == remaining_ids
        assert docs.dtypes == input_dtypes
    assert docs.filter("doc_id = 8").first()[1:3] == ("my password: [SECRET] here", 26)
    assert docs.filter("doc_id = 1").first()[1:4] == (None, None, "extra")

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, planted_dir).collect()
    assert {row.doc_id for row in chunks} == set(remaining_ids)
    assert sum(row.length for row in chunks) == sum(
        r.doc_tokens for r in chunks if r.start == 0
    )


def test_pipeline_handles_empty_tables(spark, planted_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        save(
            spark.read.parquet(f"{planted_dir}/{name}.parquet").limit(0), tmp_path, name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
