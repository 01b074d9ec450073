"""Tokenize full texts using a tokenizer file from the `tokenizers` library.

Token ids are packed into binary values as little-endian uint32. Spark can move and slice these
without per-token overhead, and `numpy.frombuffer(ids, "<u4")` reads them zero-copy.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from dockcast.llm.tasks import (
    to_binary_array,
    apply_text_udf,
    sizes_to_offsets,
    text_slices,
)
from dockcast.llm.words import split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

# The tokenizer's working memory is roughly a hundred times the size of the text in one call.
_ENCODE_BATCH_BYTES = 64 * 1024
_MAX_CACHE_BYTES = 40 * 1024 * 1024
# The word cache is paged so that appending never copies the entire cache.
_CACHE_PAGE_BYTES = 1024 * 1024
_CACHE_PAGE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WHITESPACE_PROBE_TEXT = " It's 12 o'clock,\tor\r\nso .  Élan (vital)\n"


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer file, which must exist at `path` on every executor, and its end-of-text token id.

    Set `word_by_word` if the tokenizer discards whitespace and encodes each word independently.
    Each distinct word is then encoded once and cached, which produces the same ids several times
    faster. This is checked on a probe text, and a tokenizer that fails the check is rejected.
    """

    path: str
    end_id: int
    word_by_word: bool = False

    def largest_id(self) -> int:
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and their offsets."""
        ids, offsets = _get_encoder(self.path, self.word_by_word).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def ids(self, docs: DataFrame, text: str = "text") -> Column:
        """Return a column of each full text's token ids; null or empty text gives only `end_id`."""
        return apply_text_udf(
            docs, text, lambda texts: to_binary_array(*self.encode(texts)), "binary"
        )


class _CachingEncoder:
    """Per-worker tokenizer that caches token ids by word, up to a fixed size and without eviction."""

    def __init__(self, path: str, word_by_word: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pages: list[pa.RecordBatch] = []
        self.encode = self._by_word if word_by_word else self._directly
        probe = pa.array([_WHITESPACE_PROBE_TEXT])
        if not np.array_equal(self.encode(probe)[0], self._directly(probe)[0]):
            raise ValueError(
                f"{path} cannot encode word by word: white space matters to it"
            )

    def _directly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = []
        for text_batch in text_slices(texts, _ENCODE_BATCH_BYTES):
            strings = text_batch.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, ids))
            id_chunks.append(np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE))
        return np.concatenate(id_chunks), sizes_to_offsets(lengths)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        ids_per_word = self._ids_of(words.vocabulary).take(words.codes)
        _, offsets_buffer, data_buffer = ids_per_word.buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int32)[words.offsets].astype(np.int64)
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(data_buffer or b"", TOKEN_ID_DTYPE, offsets[-1]), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value. The words must be distinct."""
        cache = pa.Table.from_batches(self._pages, _CACHE_PAGE_SCHEMA)
        word_indices = pc.index_in(cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        new_ids = to_binary_array(*self._directly(new_words))
        if cache.nbytes + new_words.nbytes + new_ids.nbytes <= _MAX_CACHE_BYTES:
            self._remember(pa.record_batch([new_words, new_ids], _CACHE_PAGE_SCHEMA))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

    def _remember(self, page: pa.RecordBatch) -> None:
        if self._pages and self._pages[-1].nbytes < _CACHE_PAGE_BYTES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)


@lru_cache(maxsize=1)
def _get_encoder(path: str, word_by_word: bool) -> _CachingEncoder:
    return _CachingEncoder(path, word_by_word)
