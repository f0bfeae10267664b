"""MinHash signatures with locality-sensitive hashing (LSH) banding."""

import math
from typing import NamedTuple

import numpy as np

from rxledger.llm.shingles import HASH_MULTIPLIERS

# Permute shingles in chunks of this size to bound memory use on very long paragraphs.
_CHUNK_SIZE = 1 << 14


class Banding(NamedTuple):
    """LSH parameters: `bands` keys per set, each combining `rows` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that reaches `recall` at similarity `threshold`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per band for a non-empty set of hashed `shingles`."""
        # Multiplying by an odd number permutes the hashes.
        permutations = HASH_MULTIPLIERS[-self.bands * self.rows :, None]
        signature = (permutations * shingles[:_CHUNK_SIZE]).min(axis=1)
        for start in range(_CHUNK_SIZE, len(shingles), _CHUNK_SIZE):
            chunk_hashes = permutations * shingles[start : start + _CHUNK_SIZE]
            signature = np.minimum(signature, chunk_hashes.min(axis=1))
        return signature.reshape(self.bands, self.rows) @ HASH_MULTIPLIERS[: self.rows]
