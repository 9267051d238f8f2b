"""Fast similarity sketches of word shingles, with locality-sensitive hashing (LSH) banding.

Based on Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each pass hashes every
shingle to a bin and a value, and each bin keeps the minimum value from the earliest pass that hits
it. After as many passes as there are bins, each further pass assigns all shingles to one fixed bin,
so no bin stays empty. Two sketches match in a bin with probability equal to the Jaccard similarity
of their sets. The fraction of matching bins is as concentrated as with independent MinHashes, even
though a long text is hashed only once.
"""

import math
from dataclasses import dataclass

import numpy as np

from odograph.llm.blocks import combine_hashes, hash_ngrams, hash_items

# Each bin stores the hash value in this many low bits and the pass index in the high bits.
_VALUE_BITS = 44
_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Banding:
    """LSH banding: documents are candidates if their sketches match in all ``rows`` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, n_bins: int = 512, max_miss_rate: float = 1e-5
    ) -> "Banding":
        """Return the most selective banding within ``max_miss_rate`` at the given similarity."""
        options = (cls(n_bins // rows, rows) for rows in range(n_bins, 0, -1))
        return next(
            (x for x in options if x.miss_probability(similarity) <= max_miss_rate),
            cls(n_bins, 1),
        )

    def miss_probability(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return bucket keys, one row per set and one column per band. Sets must be non-empty."""
        sketches = np.array(
            [compute_sketch(hashes, self.bands * self.rows) for hashes in hash_sets],
            np.uint64,
        )
        bins = sketches.reshape(len(hash_sets), self.rows, self.bands)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = combine_hashes(keys, bins[:, row])
        return keys.view(np.int64)


def get_shingles(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    """Return the distinct lowercase shingles of ``length`` words. A shorter text is one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(length, len(words))))))


def hash_shingles(text: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash for each distinct shingle of the text (see :func:`get_shingles`)."""
    hashes = np.sort(hash_ngrams(hash_items(text.lower().split()), length))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_sketch(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set of hashes."""
    sketch = np.full(n_bins, _EMPTY, np.uint64)
    # Extra passes have no effect once every bin is filled, so passes can run in batches.
    batch_size = math.ceil(n_bins * (math.log(n_bins) + 1) / len(hashes))
    for first_pass in range(0, 2 * n_bins, batch_size):
        passes = np.arange(
            first_pass, min(first_pass + batch_size, 2 * n_bins), dtype=np.uint64
        )[:, None]
        pass_hashes = combine_hashes(passes, hashes)
        values = passes << _VALUE_BITS | pass_hashes & (2**_VALUE_BITS - 1)
        bin_indices = (pass_hashes >> _VALUE_BITS) * n_bins >> (64 - _VALUE_BITS)
        fixed_bin_passes = slice(max(n_bins - first_pass, 0), None)
        bin_indices[fixed_bin_passes] = passes[fixed_bin_passes] - n_bins
        np.minimum.at(sketch, bin_indices.view(np.int64).ravel(), values.ravel())
        if sketch.max() != _EMPTY:
            break
    return sketch
