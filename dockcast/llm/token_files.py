"""Read and write a corpus as flat token id files that a trainer can memory-map.

Each part consists of three headerless files of little-endian integers:

- `NAME.tokens`: the token ids, as uint16 if the vocabulary fits, otherwise uint32;
- `NAME.offsets`: the uint64 start offset of each document, plus the end offset of the last;
- `NAME.docs`: the int64 document ids.

The Parquet table `manifest` lists the parts. A part's `base` is the total token count of the
preceding parts, so the parts can be written in parallel and still form a single token stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col
from dockcast.llm import storage
from dockcast.llm.columns import text_or_empty
from dockcast.llm.tasks import to_binary_array, map_batches, bounded_slices, text_slices
from dockcast.llm.tokenizing import TOKEN_ID_DTYPE, Tokenization
from dockcast.sources import files
from dockcast.workspace import create_local_df

_FILE_SUFFIXES = ("tokens", "offsets", "docs")
_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_MANIFEST_SCHEMA = (
    "name string, token_bytes int, n_docs bigint, n_without_id bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenization: Tokenization,
    folder: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text once and write the token ids to a new folder, sorted by document id.

    Each row is one document; duplicates are kept. Null ids sort first, and ties are broken by a
    hash of the text. A null or empty text produces only the end-of-text token. An empty DataFrame
    produces a manifest with no parts. Other columns are ignored.
    """
    spark = docs.sparkSession
    output_uri = storage.prepare_output_folder(spark, folder)
    token_type = (
        np.dtype("<u2") if tokenization.largest_id() < 1 << 16 else TOKEN_ID_DTYPE
    )
    sorted_df = (
        docs.select(
            quoted_col(doc_id).cast("bigint").alias("doc_id"),
            text_or_empty(text).alias("text"),
        )
        .withColumn("tie", F.xxhash64("text"))
        .orderBy("doc_id", "tie")
    )
    parts_df = map_batches(
        sorted_df,
        partial(_write_part, tokenization, token_type, output_uri),
        _MANIFEST_SCHEMA,
    )
    # Safe to collect: one row per partition.
    parts = sorted(parts_df.collect())
    base_offsets = accumulate((part.n_tokens for part in parts), initial=0)
    entries = [(*part, base) for part, base in zip(parts, base_offsets)]
    storage.write_manifest(
        create_local_df(spark, entries, f"{_MANIFEST_SCHEMA}, base bigint"), folder
    )


def _write_part(
    tokenization: Tokenization,
    token_type: np.dtype,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[dict]]:
    if (first_batch := next(batches, None)) is None:
        return
    name = storage.task_attempt_name()
    n_docs = n_without_id = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(storage.create(f"{folder}/{name}.{suffix}"))
            for suffix in _FILE_SUFFIXES
        )
        offsets_file.write(np.zeros(1, _OFFSET))
        for batch in chain([first_batch], batches):
            doc_ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype(_DOC_ID))
            n_docs += len(batch)
            n_without_id += batch["doc_id"].null_count
            for token_ids, offsets in map(
                tokenization.encode, text_slices(batch["text"])
            ):
                tokens_file.write(token_ids.astype(token_type))
                offsets_file.write((offsets[1:] + n_tokens).astype(_OFFSET))
                n_tokens += len(token_ids)
    counts = {"n_docs": n_docs, "n_without_id": n_without_id, "n_tokens": n_tokens}
    yield [{"name": name, "token_bytes": token_type.itemsize, **counts}]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Token ids are always returned as uint32. Fails if a part's file sizes do not match the manifest.
    """
    read_fn = partial(_read_parts, files.get_qualified_uri(spark, folder))
    return map_batches(storage.read_manifest(spark, folder), read_fn, _DOCUMENT_SCHEMA)


def _read_parts(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ExitStack() as stack:
            part_files = [
                stack.enter_context(
                    storage.open_random_access(f"{folder}/{part['name']}.{suffix}")
                )
                for suffix in _FILE_SUFFIXES
            ]
            yield from _read_part(part, *part_files)


def _read_part(
    part: dict,
    tokens_file: pa.NativeFile,
    offsets_file: pa.NativeFile,
    doc_ids_file: pa.NativeFile,
) -> Iterator[dict]:
    token_type = np.dtype(f"<u{part['token_bytes']}")
    n_docs = part["n_docs"]
    expected_sizes = (
        part["n_tokens"] * token_type.itemsize,
        8 * (n_docs + 1),
        8 * n_docs,
    )
    if (tokens_file.size(), offsets_file.size(), doc_ids_file.size()) != expected_sizes:
        raise ValueError(
            f"the files of {part['name']} do not have the sizes in the manifest"
        )
    all_offsets = storage.read_array_range(offsets_file, _OFFSET, 0, n_docs + 1).view(
        "<i8"
    )
    for rows in bounded_slices(all_offsets, _TOKENS_PER_BATCH):
        offsets = all_offsets[rows.start : rows.stop + 1]
        token_ids = storage.read_array_range(
            tokens_file, token_type, offsets[0], offsets[-1]
        ).astype(TOKEN_ID_DTYPE)
        doc_ids = storage.read_array_range(
            doc_ids_file, _DOC_ID, rows.start, rows.stop
        ).copy()
        yield {
            "doc_id": pa.array(
                doc_ids, mask=np.arange(rows.start, rows.stop) < part["n_without_id"]
            ),
            "start": offsets[:-1] + part["base"],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(token_ids, offsets - offsets[0]),
        }
