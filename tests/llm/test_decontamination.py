"""Tests for spaced-seed decontamination against a brute-force sliding-window comparison."""

import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from dockcast.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from dockcast.llm.queries import benchmark_contamination, read_table
from dockcast.workspace import create_local_df
from tests.comparison import collect_tuples
from tests.llm.made_up_corpus import (
    make_documents_df,
    replace_words,
    make_text,
    with_conflicting_columns,
    make_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def has_overlap_brute_force(text, item):
    doc_windows, item_windows = (
        sliding_window_view(np.array(s.split()), 13) for s in (text, item)
    )
    return ((doc_windows[:, None] == item_windows).sum(axis=2) >= 11).any()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(masks=("#######",))


def test_overlaps_match_brute_force_under_random_substitutions(spark):
    rng = random.Random(0)
    items = [make_text(n, 30) for n in range(5)]
    texts = []
    for n in range(400):
        passage = rng.choice(items).split()[rng.randrange(12) :][: rng.randint(9, 20)]
        mutated = replace_words(
            passage, rng.sample(range(len(passage)), rng.randrange(6))
        )
        texts.append(
            f"{make_text(100 + n, rng.choice([4, 9]))} {mutated} {make_text(900 + n, n % 3)}"
        )
    docs = make_documents_df(spark, enumerate(texts))
    benchmark = create_local_df(spark, enumerate(items), ITEMS_SCHEMA)
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap_brute_force(text, item)
    }
    assert 100 < len(expected) < 300
    assert (
        set(
            collect_tuples(
                find_benchmark_overlaps(docs, benchmark).select("doc_id", "item_id")
            )
        )
        == expected
    )


def test_locates_overlap_without_exact_5gram_match(spark):
    passage = (
        replace_words(make_words(1, 30)[6:], range(4, 24, 5)).upper().replace(" ", ", ")
    )
    docs = make_documents_df(
        spark, [(7, f"{make_text(2, 10)} - {passage}\n{make_text(3, 10)}")]
    )
    overlaps = find_benchmark_overlaps(
        docs, create_local_df(spark, [(3, make_text(1, 30))], ITEMS_SCHEMA)
    )
    assert collect_tuples(overlaps) == [(7, 3, 10, 34, 6, 4)]


def test_handles_edge_case_rows(spark):
    leaked_text = make_text(1, 20)
    short_words = make_words(2, 9)
    items = [
        (5, leaked_text),
        (5, leaked_text),
        (None, leaked_text),
        (6, None),
        (7, ""),
    ]
    items += [(8, " ".join(short_words)), (9, "a b")]
    rows = [
        (None, leaked_text),
        (1, None),
        (2, ""),
        (3, f"{make_text(3, 400_000)} {leaked_text}"),
        (4, "a b"),
    ]
    rows += [(5, " ".join(short_words))] * 2 + [(6, replace_words(short_words, [8]))]
    rows += [
        (7, " ".join(leaked_text.split()[:10])),
        (8, " ".join(leaked_text.split()[10:])),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(1), "contamination", "_digest", "key"
    )
    benchmark = with_conflicting_columns(
        create_local_df(spark, items, ITEMS_SCHEMA), "key", "of"
    )
    flagged_df = flag_contamination(docs, benchmark)
    assert flagged_df.columns == docs.columns
    contamination_by_id = {None: (2, 5, 20), 3: (2, 5, 20), 5: (1, 8, 9)}
    expected = [
        (doc_id, contamination_by_id.get(doc_id), "extra") for doc_id, _ in rows
    ]
    assert (
        collect_tuples(
            flagged_df.select("doc_id", "contamination", "_digest"), "doc_id"
        )
        == expected
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, small_dir):
    items = [row.text for row in read_table(spark, small_dir, "benchmark").collect()]
    docs = read_table(spark, small_dir, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    rows = benchmark_contamination(spark, small_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(docs)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(exact_match_ids)
    )
