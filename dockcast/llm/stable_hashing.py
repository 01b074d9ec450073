"""Locality-sensitive hashing (LSH) of unit vectors: p-stable hash tables and SimHash sketches.

For unit vectors, high cosine similarity means small Euclidean distance, and Gaussian projections
preserve distances in distribution. Quantizing several projections therefore gives buckets in which
nearby vectors tend to collide (Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions", 2004).

A projection's sign differs between two vectors with probability angle / pi (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). A few bytes of sign bits are therefore
enough to filter out most false-positive bucket collisions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from dockcast.llm.words import HASH_STEP, mix_hashes

# A cell width of about six times the search radius needs the fewest tables for a given bucket size.
_CELL_WIDTH_IN_RADII = 6.0
_MIN_PROJECTIONS = 8
_UNRELATED_PER_BUCKET = 256
_SIGN_BITS = 192


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps points `distance` apart to the same cell."""
    ratio = width / distance
    return math.erf(ratio / 2**0.5) + (2 / math.pi) ** 0.5 / ratio * math.expm1(
        -(ratio**2) / 2
    )


@dataclass(frozen=True)
class StableHashing:
    """P-stable LSH with `tables` tables, each keyed by `projections` shifted, quantized projections."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float
    ) -> StableHashing:
        """Choose enough projections to keep buckets small and enough tables to meet `miss_rate`."""
        radius = math.sqrt(2 - 2 * threshold)
        width = _CELL_WIDTH_IN_RADII * radius
        required_projections = math.log(
            _UNRELATED_PER_BUCKET / max(n_vectors, 1),
            collision_probability(2**0.5, width),
        )
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        table_recall = collision_probability(radius, width) ** projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-table_recall)),
            projections,
            width,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        rng = np.random.RandomState(self.seed)
        n_directions = self.tables * self.projections
        directions = rng.standard_normal((unit_vectors.shape[1], n_directions))
        cells = np.floor(
            unit_vectors @ directions / self.width + rng.uniform(size=n_directions)
        )
        keys = np.zeros((len(unit_vectors), self.tables), np.uint64)
        for projection_cells in np.hsplit(
            cells.astype(np.int64).view(np.uint64), self.projections
        ):
            keys = mix_hashes(keys * HASH_STEP + projection_cells)
        return keys.astype(np.int32)


@dataclass(frozen=True)
class SignSketching:
    """SimHash filter that accepts pairs whose sketches differ in at most `max_differing` bits."""

    max_differing: int
    seed: int = 1

    @classmethod
    def sized_for(cls, threshold: float, miss_rate: float) -> SignSketching:
        """Choose the smallest Hamming distance limit that meets `miss_rate` at the threshold."""
        flip_prob = math.acos(threshold) / math.pi
        binomial_probs = [
            math.comb(_SIGN_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (_SIGN_BITS - n)
            for n in range(_SIGN_BITS, 0, -1)
        ]
        return cls(int(np.count_nonzero(np.cumsum(binomial_probs) > miss_rate)))

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bits, packed into 64-bit words."""
        shape = unit_vectors.shape[1], _SIGN_BITS
        directions = np.random.RandomState(self.seed).standard_normal(shape)
        return np.packbits(unit_vectors @ directions > 0, axis=1).view(np.int64)

    def may_be_close(self, signs: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the sketches within Hamming distance `max_differing`."""
        hamming_distances = np.zeros((len(signs), len(signs)), np.uint16)
        for word in np.ascontiguousarray(signs.T).view(np.uint64):
            hamming_distances += np.bitwise_count(word[:, None] ^ word)
        return hamming_distances <= self.max_differing
