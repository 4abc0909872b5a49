"""Partition-based (pigeonhole) signatures for a set similarity join (Deng, Li, Wen and Feng, VLDB 2015).

The shingle space is hash-partitioned into segments, which splits every set into subsets. Similar sets
differ in at most ``h`` shingles. If a set allocates a budget of ``h + 1`` units across its segments (0, 1
or 2 each), then in some segment it differs from a similar set by less than the allocation: the two
subsets are equal, or equal after one deletion.

The number of segments depends on the set size. Sizes are grouped into power-of-two bands, and two sets
are compared using the partitioning of the smaller set's band.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# Even tiny sets get this many segments, so that they rarely have to allocate budget to an empty one.
MIN_SEGMENTS = 32

# Arbitrary odd constants for combining word hashes and for salting segment and deletion signatures.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_SALT = np.uint64(0xC2B2AE3D27D4EB4F)
_DELETION_SALT = np.uint64(0x165667B19E3779F9)

# Penalise empty subsets, whose inverted lists contain a fixed fraction of the whole band.
_EMPTY_LIST_COST = 1e15


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``words``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word or more, and the similarity is from 1 to 100 percent."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text shorter than ``words`` is one shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.words, len(words))
        hashes = word_hashes[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * _ROLLING_HASH_MULTIPLIER
                + word_hashes[offset : offset + len(hashes)]
            )
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def holds(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def bands(self, size: int) -> range:
        """Return the size bands in which a set is compared with candidates, ending with its own."""
        min_match_size = -(-size * self.percent // 100)
        return (
            range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else range(0)
        )

    def subsets(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return the signatures of the non-empty subsets, and how many of them a match in the band must share."""
        signatures, sizes = self._divide(shingles, band)
        size = len(shingles)
        max_match_size = size * 100 // self.percent if size <= 1 << band else 1 << band
        non_empty = signatures[sizes > 0]
        return non_empty, len(non_empty) - self._max_difference(size, max_match_size)

    def index_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's inverted index keys in its own band: each subset and its single-deletion variants."""
        signatures, sizes = self._divide(shingles, self.bands(len(shingles))[-1])
        return np.concatenate(
            [signatures, (signatures.repeat(sizes) - shingles) ^ _DELETION_SALT]
        )

    def probe_keys(
        self, shingles: np.ndarray, list_length: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the keys of short inverted lists that together cover every similar set of equal or smaller size.

        A segment's first budget unit costs the length of its subset's list. The second adds the lists of
        the subset's deletion variants, and the list of sets that yield the subset by a deletion, assumed to
        be as long as the first. Marginal costs thus rise within a segment, so greedy allocation is optimal.
        """
        keys, size = [], len(shingles)
        for band in self.bands(size):
            signatures, sizes = self._divide(shingles, band)
            segment = np.arange(len(sizes)).repeat(sizes)
            deletions = signatures[segment] - shingles
            base_cost = np.where(sizes > 0, list_length(signatures), _EMPTY_LIST_COST)
            extra_cost = np.where(
                sizes > 1,
                np.bincount(segment, list_length(deletions), len(sizes)),
                _EMPTY_LIST_COST,
            )

            budget = self._max_difference(size, min(size, 1 << band)) + 1
            cheapest = np.argsort(
                np.concatenate([base_cost, base_cost + extra_cost]), kind="stable"
            )[:budget]
            alloc = np.bincount(cheapest % len(sizes), minlength=len(sizes))
            keys += [
                signatures[alloc > 0],
                signatures[alloc > 1] ^ _DELETION_SALT,
                deletions[alloc[segment] > 1],
            ]
        return np.concatenate(keys)

    def _max_difference(self, size: int, other_size: int) -> int:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _divide(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition a set into segments and return each subset's signature and size.

        A band has 1.5 times as many segments as its maximum set difference, so probing can skip costly ones.
        """
        n_segments = max(
            MIN_SEGMENTS, (3 * (100 - self.percent) << band) // (2 * self.percent)
        )
        segment = (
            (shingles >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(32)
        ).view(np.int64)
        signatures = (
            np.arange(band + 1, 64 * n_segments + 1, 64, dtype=np.uint64)
            * _SEGMENT_SALT
        )
        np.add.at(signatures, segment, shingles)
        return signatures, np.bincount(segment, minlength=n_segments)
