"""Inverted lists with product-quantised residuals (Jégou, Douze and Schmid, TPAMI 2011), for unit vectors."""

import math
from typing import NamedTuple

import numpy as np

from rollwatch.llm.vectors import squared_distances

SUBSPACE_DIMENSIONS = 4
CODES = 32
MIN_SAMPLE_PER_CENTROID = 16
_KMEANS_PASSES = 8
_ROWS_PER_BATCH = 2048


class Level(NamedTuple):
    """Coarse ``centroids``. A vector probes those whose squared distance is within ``margin`` of the minimum."""

    centroids: np.ndarray
    margin: float


class Quantiser(NamedTuple):
    """An IVF-PQ quantiser with coarse ``levels`` and one codebook per subspace of the final residual.

    Each level quantises the previous level's residuals, and an inverted list is identified by one centroid
    per level. A bounded sample can therefore produce enough lists for a corpus of any size.
    """

    levels: list[Level]
    codebooks: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.levels[0].centroids.shape[1]

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each vector's assigned inverted list and the lists it probes."""
        rows = np.arange(len(vectors))
        list_ids = np.zeros(len(vectors), np.int64)
        is_assigned = np.ones(len(vectors), bool)
        for centroids, margin in self.levels:
            distances = squared_distances(vectors, centroids)
            probe, cell = np.nonzero(
                distances <= distances.min(axis=1, keepdims=True) + margin
            )
            is_assigned = is_assigned[probe] & (cell == distances.argmin(axis=1)[probe])
            rows = rows[probe]
            list_ids = list_ids[probe] * len(centroids) + cell
            vectors = vectors[probe] - centroids[cell]
        return list_ids[is_assigned], np.split(
            list_ids, np.flatnonzero(np.diff(rows)) + 1
        )

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes within its inverted list, and its L2 reconstruction error."""
        tables = squared_distances(
            _split_subspaces(vectors - self._centres(lists)), self.codebooks
        )
        return tables.argmin(axis=2).T.astype(np.uint8), np.sqrt(
            tables.min(axis=2).sum(axis=0)
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from encoded vectors (rows) to unquantised queries by table lookup."""
        tables = squared_distances(
            self.codebooks, _split_subspaces(queries - self._centres(list_id))
        ).astype(np.float32)
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for table, code in zip(tables, codes.T):
            sq_distances += table.take(code, axis=0)
        return np.sqrt(sq_distances)

    def _centres(self, lists: np.ndarray | int) -> np.ndarray:
        cells = np.unravel_index(lists, [len(level.centroids) for level in self.levels])
        return sum(level.centroids[cell] for level, cell in zip(self.levels, cells))


def fit_quantiser(
    sample: np.ndarray, lists: int, min_cosine: float, recall: float
) -> Quantiser:
    """Fit on unit vectors, calibrating probe margins to reach ``recall`` for pairs at exactly ``min_cosine``.

    Each sample vector is rotated towards another by the maximum allowed angle to create a synthetic
    neighbour, and the margins are chosen so that the probes cover that neighbour's inverted list.
    """
    rng = np.random.default_rng(0)
    targets = rng.permutation(sample) + 1e-6 * rng.normal(size=sample.shape)
    orthogonal = normalise_rows(
        targets - sample * (targets * sample).sum(axis=1, keepdims=True)
    )
    neighbours = min_cosine * sample + np.sqrt(1 - min_cosine**2) * orthogonal
    offsets = sample - neighbours

    max_centroids = max(2, len(sample) // MIN_SAMPLE_PER_CENTROID)
    level_sizes = [lists]
    while level_sizes[-1] > max_centroids:
        level_sizes[-1:] = max_centroids, math.ceil(level_sizes[-1] / max_centroids)

    levels = []
    for num_centroids in level_sizes:
        centroids = _deduplicate_centroids(
            _kmeans(sample, num_centroids, rng), sample, 2 - 2 * min_cosine
        )
        neighbour_residuals = _residuals(neighbours, centroids)
        probe_residuals = neighbour_residuals + offsets
        min_residuals = _residuals(neighbours + offsets, centroids)
        margin = np.quantile(
            (probe_residuals**2 - min_residuals**2).sum(axis=1),
            recall ** (1 / len(level_sizes)),
            method="higher",
        )
        levels.append(Level(centroids, max(float(margin), 0) + 1e-9))
        sample = _residuals(sample, centroids)
        neighbours = neighbour_residuals

    pq_sample = sample[rng.permutation(len(sample))[: 256 * CODES]]
    return Quantiser(
        levels,
        np.stack(
            [_kmeans(subspace, CODES, rng) for subspace in _split_subspaces(pq_sample)]
        ),
    )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow, leaving zero rows unchanged."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _split_subspaces(residuals: np.ndarray) -> np.ndarray:
    """Split rows into zero-padded subvectors, with axes (subspace, row, component)."""
    padded = np.pad(residuals, [(0, 0), (0, -residuals.shape[1] % SUBSPACE_DIMENSIONS)])
    return np.ascontiguousarray(
        padded.reshape(len(padded), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)
    )


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_PASSES):
        labels = _nearest(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _deduplicate_centroids(
    centroids: np.ndarray, points: np.ndarray, sq_radius: float
) -> np.ndarray:
    """Drop redundant centroids within a cluster of near duplicates, as they would only add probes."""
    labels = _nearest(points, centroids)
    excess = ((points - centroids[labels]) ** 2).sum(axis=1) - sq_radius
    is_tight = np.bincount(labels, excess, len(centroids)) <= 0
    has_earlier_neighbour = np.tril(
        squared_distances(centroids, centroids) < sq_radius, -1
    ).any(axis=1)
    return centroids[~(is_tight & has_earlier_neighbour)]


def _residuals(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return points - centroids[_nearest(points, centroids)]


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )
