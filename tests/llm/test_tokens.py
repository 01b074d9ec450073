"""Tests for tokenization, sequence packing and token files against full-text tokenizer output."""

import os
import random
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockcast.llm.packing import FirstFitPacker, assemble_sequences, pack_documents
from dockcast.llm.queries import (
    sequence_packing,
    token_file_round_trip,
    word_tokenization,
)
from dockcast.llm.token_files import read_token_files, write_token_files
from dockcast.llm.tokenizing import Tokenization
from tests.comparison import collect_tuples
from tests.llm.made_up_corpus import (
    make_documents_df,
    make_text,
    with_conflicting_columns,
)

EDGE_CASE_ROWS = [
    (None, "no id"),
    (-1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, make_text(0, 30_000)),
]
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "'s",
    "Σ",
    "İ",
    "́",
    "<|endoftext|>",
    "word",
    "12",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(word_tokenization(0).path)
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def tiny_texts(tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, texts):
    ids, offsets = word_tokenization(2).encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode(t, 2) for t in texts
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenization = Tokenization(path, 50256)
    text = "two  words"
    expected = [*Tokenizer.from_file(path).encode(text).ids, 50256]
    assert tokenization.encode(pa.array([text]))[0].tolist() == expected
    with pytest.raises(ValueError, match="word by word"):
        replace(tokenization, word_by_word=True).encode(pa.array([text]))


def test_first_fit_packer_selects_first_bin_with_capacity():
    rng = random.Random(0)
    packer = FirstFitPacker(100)
    loads = [0] * 1000
    for size in (rng.randint(1, 100) for _ in range(1000)):
        expected_bin = next(i for i, load in enumerate(loads) if load + size <= 100)
        assert packer.place(size) == (expected_bin, loads[expected_bin])
        loads[expected_bin] += size


def test_packs_group_in_decreasing_length_order(spark):
    docs = make_documents_df(spark, [(n, "a " * (n - 1)) for n in (2, 3, 4, 5, 7, 8)])
    chunks = pack_documents(docs, word_tokenization(1), 10)
    placements = sorted(
        collect_tuples(chunks.select("sequence_id", "offset", "length"))
    )
    assert placements == [
        (0, 0, 8),
        (0, 8, 2),
        (1, 0, 7),
        (1, 7, 3),
        (2, 0, 5),
        (2, 5, 4),
    ]


def test_packs_edge_case_rows_across_multiple_groups(spark, encode, many_partitions):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "ids", "start", "group"
    )
    chunks, repartitioned_chunks = (
        pack_documents(df, word_tokenization(1), 256, group_bytes=20_000)
        for df in (docs, docs.repartition(3))
    )
    rows = chunks.sort("sequence_id", "offset").collect()
    assert rows == repartitioned_chunks.sort("sequence_id", "offset").collect()
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    expected = defaultdict(list)
    for row in rows:
        assert row.offset == len(by_sequence[row.sequence_id])
        by_sequence[row.sequence_id] += unpack_token_ids(row.ids)
    for row in sorted(rows, key=lambda row: row.start):
        by_document[row.doc_id] += unpack_token_ids(row.ids)
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += encode(text, 1)
    assert by_document == expected
    padded = {
        sequence_id: ids + [9] * (256 - len(ids))
        for sequence_id, ids in by_sequence.items()
    }
    sequences = assemble_sequences(chunks, 256, pad_id=9).collect()
    assert {row.sequence_id: unpack_token_ids(row.ids) for row in sequences} == padded
    assert pack_documents(docs.limit(0), word_tokenization(1)).count() == 0


def test_packing_query_covers_all_tokens_with_little_padding(
    spark, tiny_dir, tiny_texts, encode
):
    chunks = sequence_packing(spark, tiny_dir).collect()
    expected = [
        (doc_id, start, len(chunk), checksum(chunk), len(ids))
        for doc_id, text in tiny_texts.items()
        for ids in [encode(text, 1)]
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert sorted(row[:5] for row in chunks) == expected
    assert max(row.offset + row.length for row in chunks) <= 2048
    assert sum(row.length for row in chunks) > 0.97 * 2048 * len(
        {r.sequence_id for r in chunks}
    )


def test_token_file_query_round_trips_all_documents(
    spark, tiny_dir, tiny_texts, encode
):
    ids = [encode(text, 2) for text in tiny_texts.values()]
    starts = accumulate(map(len, ids), initial=0)
    expected = list(zip(tiny_texts, starts, map(len, ids), map(checksum, ids)))
    assert sorted(collect_tuples(token_file_round_trip(spark, tiny_dir))) == expected


@pytest.mark.parametrize(("end_id", "kind"), [(2, "<u2"), (70_000, "<u4")])
def test_part_files_form_contiguous_token_stream_for_edge_case_rows(
    spark, encode, many_partitions, tmp_path, end_id, kind
):
    rows = EDGE_CASE_ROWS + [(n, make_text(n, 5)) for n in range(10, 50)]
    docs = with_conflicting_columns(make_documents_df(spark, rows[::-1]), "tie")
    folder = tmp_path / "with space"
    write_token_files(docs, word_tokenization(end_id), str(folder))
    ids = [encode(text, end_id) for _, text in rows]
    parts = [np.memmap(path, kind, "r") for path in sorted(folder.glob("*.tokens"))]
    assert len(parts) > 1 and np.array_equal(np.concatenate(parts), np.concatenate(ids))

    # An orphaned file from a failed task is not in the manifest, so the reader must ignore it.
    (folder / "part-00000000-999999.tokens").write_bytes(b"half")
    actual = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.ids) for row in actual] == ids
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, ids))
    )


def test_token_files_handle_empty_input_and_reject_overwrite(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(make_documents_df(spark, []), word_tokenization(2), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), word_tokenization(2), str(tmp_path)
        )
