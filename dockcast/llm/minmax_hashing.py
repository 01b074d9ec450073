"""Word shingling, min-max hash signatures and exact Jaccard similarity verification.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased values per
permutation, with slightly lower variance than two minima (Ji et al., "Min-Max Hash for Jaccard
Similarity", ICDM 2013).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dockcast.llm.tasks import to_list_array, sizes_to_offsets, bounded_slices
from dockcast.llm.words import HASH_STEP, mix_hashes, split_words

SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>"

# Sized so that a batch of shingles stays in the CPU cache while all permutations are applied.
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinMaxHashing:
    """Min-max hash LSH for texts whose shingle sets have a Jaccard similarity of at least `percent`%.

    Texts are split on ASCII whitespace, with only ASCII letters lowercased. A shingle set holds the
    64-bit hash of every n-gram of `shingle_words` words, or of the whole text if it is shorter. The
    number of bands, each of `band_rows` values, is chosen so that a pair exactly at the threshold
    shares no band with probability at most `miss_rate`. The probability is far lower for more
    similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 8
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_rate between 0 and 1"
            )

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        word_counts = np.diff(words.offsets)
        padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        word_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], padding), 0
        )
        ngram_hashes = word_hashes.copy()
        for shift in range(1, width):
            ngram_hashes[:-shift] = (
                ngram_hashes[:-shift] * HASH_STEP + word_hashes[shift:]
            )
        ngram_hashes, sets = mix_hashes(ngram_hashes), []
        for start, end in pairwise(sizes_to_offsets(word_counts + padding).tolist()):
            shingles = np.sort(ngram_hashes[start : max(start, end - width + 1)])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the minima under all permutations, then the maxima.

        Sets must be non-empty. The ordering keeps a permutation's minimum and maximum, which are
        correlated, out of the same band.
        """
        num_permutations = math.ceil(self.bands * self.band_rows / 2)
        coefficients = mix_hashes(
            np.arange(1, 2 * num_permutations + 1, dtype=np.uint64) * HASH_STEP
            + self.seed
        )
        multipliers, increments = np.split(coefficients.astype(np.uint32), 2)
        extrema = np.empty((2, num_permutations, len(sets)), np.uint32)
        offsets = sizes_to_offsets([len(shingles) for shingles in sets])
        for rows in bounded_slices(offsets, _SHINGLE_BATCH_SIZE):
            values = np.concatenate(sets[rows]).astype(np.uint32)
            starts = offsets[rows] - offsets[rows.start]
            for perm_idx, (multiplier, increment) in enumerate(
                zip(multipliers | 1, increments)
            ):
                permuted = values * multiplier + increment
                extrema[0, perm_idx, rows] = np.minimum.reduceat(permuted, starts)
                extrema[1, perm_idx, rows] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * num_permutations, len(sets))[
            : self.bands * self.band_rows
        ].T

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text: set size, 128-bit digest and bucket per band."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        signatures = self.signatures([shingles for shingles in sets if len(shingles)])
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = mix_hashes(
                buckets * HASH_STEP + signatures[:, row :: self.band_rows]
            )
        columns = [
            pa.array(sizes),
            pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            to_list_array(
                buckets.ravel().view(np.int64),
                sizes_to_offsets((sizes > 0) * self.bands),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])

    def _enough(self, intersection: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self.percent * (size_sum - intersection)

    def connections(self, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield (root, member) index pairs for the connected components of the similarity graph.

        The root is the component's lowest index. The breadth-first search skips visited sets and
        prunes any pair in which either set has too few shingles that occur in any other set.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared = [
            set_codes[counts[set_codes] > 1]
            for set_codes in np.split(codes, np.cumsum(sizes[:-1]))
        ]
        n_shared = np.array([len(set_codes) for set_codes in shared])
        unvisited = (sizes > 0) & self._enough(n_shared, sizes + n_shared)
        in_current_set = np.zeros(len(counts), bool)
        for root in np.flatnonzero(unvisited).tolist():
            component = [root] if unvisited[root] else []
            unvisited[root] = False
            for current in component:
                may_match = self._enough(
                    np.minimum(n_shared, n_shared[current]), sizes + sizes[current]
                )
                if not len(candidates := np.flatnonzero(unvisited & may_match)):
                    continue
                in_current_set[shared[current]] = True
                hits = in_current_set[
                    np.concatenate([shared[candidate] for candidate in candidates])
                ]
                in_current_set[shared[current]] = False
                intersection = np.add.reduceat(
                    hits, sizes_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
                )
                matches = candidates[
                    self._enough(intersection, sizes[candidates] + sizes[current])
                ]
                unvisited[matches] = False
                component.extend(matches.tolist())
            yield from ((root, member) for member in component[1:])
