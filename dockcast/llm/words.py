"""Dictionary-encode the words of a text batch so string operations run once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dockcast.llm.tasks import sizes_to_offsets

# SplitMix64 constants (all odd): the increment and the two finalizer multipliers.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` is `vocabulary[codes[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word occurrence, in order and stable across processes."""
        return hash_strings(self.vocabulary)[self.codes]

    def without_empty(self) -> EncodedWords:
        is_nonempty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        if is_nonempty.all():
            return self
        return EncodedWords(
            self.vocabulary,
            self.codes[is_nonempty],
            sizes_to_offsets(is_nonempty)[self.offsets],
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace (space and control characters 9 to 13)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    ).without_empty()


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove everything except letters, combining marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)
