"""Multi-probe locality-sensitive hashing for Euclidean distance (Lv, Josephson, Wang, Charikar and Li, VLDB 2007).

Each table buckets a vector by its cell in several Gaussian projections. These are 2-stable: the projections
of two vectors at distance ``r`` differ by a normal variable with standard deviation ``r``. That gives, for
every bucket adjacent to the query's, the probability that it contains a neighbour at a given distance.
"""

import itertools
import math

import numpy as np

from rollwatch.llm.vectors import squared_distances

TABLES = 24
PROJECTIONS = 10
PROBES_PER_TABLE = 128

# Cell width as a multiple of the typical distance to the k-th nearest neighbour.
CELL_WIDTH = 2.5

# The number of probed buckets grows by this factor between early-stopping checks.
_GROWTH = 1.5

_NORMAL_GRID = np.linspace(-8, 8, 4001)
_NORMAL_TAIL = np.array([math.erfc(x / math.sqrt(2)) / 2 for x in _NORMAL_GRID])


def median_neighbour_distance(sample: np.ndarray, k: int) -> float:
    """Return the median distance to the ``k``-th nearest neighbour within a sample, ignoring duplicates."""
    sample = np.unique(sample, axis=0)
    if len(sample) < 2:
        return 1.0
    sample = sample - sample.mean(axis=0)
    sq_distances = np.sort(
        squared_distances(sample[:: max(1, len(sample) // 256)], sample), axis=1
    )
    return float(np.sqrt(np.median(sq_distances[:, min(k, len(sample) - 1)]))) or 1.0


class HashFamily:
    """The random projections for all tables, and the most promising perturbation vectors to probe.

    For each projection, a perturbation stays in the query's cell (0), crosses the nearer boundary (1) or
    crosses the further boundary (-1). Projections are ordered by distance to their nearest boundary.
    """

    def __init__(self, dimensions: int, radius: float):
        rng = np.random.default_rng(0)
        self.dimensions = dimensions
        self.radius = radius
        self.width = CELL_WIDTH * radius
        self._directions = rng.normal(size=(dimensions, TABLES * PROJECTIONS))
        self._shifts = rng.random((TABLES, PROJECTIONS))
        self._table_keys = rng.integers(1 << 62, size=TABLES)
        self.strides = rng.integers(1 << 62, size=(TABLES, PROJECTIONS))

        perturbations = np.array(
            list(itertools.product((0, 1, -1), repeat=PROJECTIONS))
        )
        expected_gaps = np.arange(1, PROJECTIONS + 1) / (2 * PROJECTIONS + 2)
        expected_costs = (perturbations == 1) @ expected_gaps**2 + (
            perturbations == -1
        ) @ (1 - expected_gaps) ** 2
        self.moves = perturbations[
            np.argsort(expected_costs, kind="stable")[:PROBES_PER_TABLE]
        ].T
        self._choices = np.vstack([self.moves == delta for delta in (0, 1, -1)]).astype(
            float
        )

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket key per table, and its offset within each cell, from 0 to 1."""
        positions = (vectors @ self._directions / self.width).reshape(
            -1, TABLES, PROJECTIONS
        ) + self._shifts
        cells, offsets = np.divmod(np.clip(positions, -(2.0**52), 2.0**52), 1)
        return (cells.astype(np.int64) * self.strides).sum(
            axis=2
        ) + self._table_keys, offsets

    def success(self, gaps: np.ndarray, distance: float) -> np.ndarray:
        """Return, per table and perturbation, the probability that a vector at ``distance`` hashes to that bucket."""
        sigma = max(distance / self.width, 1e-12)
        tails = np.interp(
            np.stack([gaps, gaps + 1, 1 - gaps, 2 - gaps]) / sigma,
            _NORMAL_GRID,
            _NORMAL_TAIL,
        )
        probabilities = np.hstack(
            [1 - tails[0] - tails[2], tails[0] - tails[1], tails[2] - tails[3]]
        )
        return np.exp(np.log(np.maximum(probabilities, 1e-30)) @ self._choices)


class HashTables:
    """An LSH index that stores all tables in one sorted array of bucket keys."""

    def __init__(self, family: HashFamily, ids: np.ndarray, vectors: np.ndarray):
        self._family = family
        self._ids = ids
        self._vectors = vectors
        batches = np.array_split(vectors, 1 + len(ids) // 4096)
        keys = np.concatenate([family.locate(batch)[0].ravel() for batch in batches])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = order // TABLES

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the ``k`` nearest neighbours found, breaking ties by smaller id.

        Buckets are probed across all tables, most likely first, until a vector as close as the k-th result
        would have been found with probability ``recall``. If the probes run out, fall back to a full scan.
        """
        family = self._family
        (base_keys,), (offsets,) = family.locate(query[None])
        gaps = np.minimum(offsets, 1 - offsets)
        gap_order = np.argsort(gaps, axis=1)
        gaps = np.take_along_axis(gaps, gap_order, axis=1)
        steps = np.take_along_axis(
            np.where(offsets < 0.5, -family.strides, family.strides), gap_order, axis=1
        )
        keys = (base_keys[:, None] + steps @ family.moves).ravel()
        probe_order = np.argsort(-family.success(gaps, family.radius), axis=None)

        is_compared = self._ids == query_id
        is_probed = np.zeros((TABLES, PROBES_PER_TABLE))
        top_k = self._ids[:0], np.empty(0)
        n_probed = 0
        while n_probed < len(probe_order):
            probes = probe_order[n_probed : max(TABLES, int(n_probed * _GROWTH))]
            n_probed, is_probed.flat[probes] = n_probed + len(probes), 1
            is_new = self._members(keys[probes]) & ~is_compared
            is_compared |= is_new
            top_k = self._rerank(top_k, is_new, query, k)
            if len(top_k[0]) == k:
                recall_by_table = (family.success(gaps, top_k[1][-1]) * is_probed).sum(
                    axis=1
                )
                if 1 - np.prod(1 - recall_by_table) > recall:
                    return top_k
        return self._rerank(top_k, ~is_compared, query, k)

    def _members(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any of the given buckets."""
        starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, side="right") - starts
        is_member = np.zeros(len(self._ids), bool)
        is_member[
            self._rows[
                np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(sizes)
            ]
        ] = True
        return is_member

    def _rerank(
        self, top_k: tuple, is_new: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        differences = self._vectors[is_new] - query
        ids = np.concatenate([top_k[0], self._ids[is_new]])
        distances = np.concatenate([top_k[1], np.sqrt((differences**2).sum(axis=1))])
        if len(ids) > k:
            is_close = distances <= np.partition(distances, k - 1)[k - 1]
            ids = ids[is_close]
            distances = distances[is_close]
        order = np.lexsort((ids, distances))[:k]
        return ids[order], distances[order]
