"""In-memory components of the vector index: balanced centroids and their nearest-neighbor search graph."""

import math

import numpy as np

_BRANCHING_FACTOR = 16
_MAX_IMBALANCE = 1.5
_KMEANS_STEPS = 12
_GRAPH_DEGREE = 24
_VALUES_PER_BATCH = 1 << 21


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise squared Euclidean distances."""
    dot_products = points @ others.T
    return np.maximum(
        (points**2).sum(axis=1)[:, None] - 2 * dot_products + (others**2).sum(axis=1), 0
    )


def fit_balanced_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit ``num_centroids`` centroids with similar cluster sizes using hierarchical balanced k-means.

    Each branch is capped in size and is allocated centroids in proportion to its point count.
    Centroids from the same branch are contiguous, so adjacent rows are close in vector space.
    """
    if num_centroids == 1:
        return points.mean(axis=0, keepdims=True)
    centers = points[
        np.linspace(0, len(points) - 1, min(num_centroids, _BRANCHING_FACTOR)).astype(
            int
        )
    ]
    quotas = np.full(
        len(centers), math.ceil(_MAX_IMBALANCE * len(points) / len(centers))
    )
    for _ in range(_KMEANS_STEPS):
        labels = _assign_with_quotas(squared_distances(points, centers), quotas)
        for label in np.unique(labels):
            centers[label] = points[labels == label].mean(axis=0)
    if num_centroids == len(centers):
        return centers
    centroid_counts = np.diff(
        np.append(0, np.cumsum(np.bincount(labels))) * num_centroids // len(points)
    )
    return np.concatenate(
        [
            fit_balanced_centroids(points[labels == label], k)
            for label, k in enumerate(centroid_counts)
            if k
        ]
    )


def _assign_with_quotas(distances: np.ndarray, quotas: np.ndarray) -> np.ndarray:
    """Assign each point to the nearest cluster with remaining capacity, prioritizing closer points."""
    labels = np.empty(len(distances), int)
    capacity = quotas.copy()
    unassigned = np.arange(len(distances))
    while len(unassigned):
        nearest = np.where(capacity > 0, distances[unassigned], np.inf).argmin(axis=1)
        order = np.lexsort((distances[unassigned, nearest], nearest))
        unassigned = unassigned[order]
        nearest = nearest[order]
        within_quota = (
            np.arange(len(nearest)) - np.searchsorted(nearest, nearest)
            < capacity[nearest]
        )
        labels[unassigned[within_quota]] = nearest[within_quota]
        capacity -= np.bincount(nearest[within_quota], minlength=len(capacity))
        unassigned = unassigned[~within_quota]
    return labels


def _expansion_batch_size(beam_width: int) -> int:
    return max(4, beam_width // 4)


class CentroidGraph:
    """A nearest-neighbor graph of centroids. Each also links to its successor so that all are reachable."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        num_centroids = len(centroids)
        # Center on the mean so that float32 is precise enough to distinguish centroids during search.
        self._origin = centroids.mean(axis=0)
        self._nodes = (centroids - self._origin).astype(np.float32)
        self._norms = (self._nodes**2).sum(axis=1)
        degree = min(_GRAPH_DEGREE, num_centroids)
        neighbors = [
            np.argpartition(squared_distances(batch, centroids), degree - 1)[
                :, :degree
            ].copy()
            for batch in np.array_split(
                centroids, math.ceil(num_centroids * num_centroids / _VALUES_PER_BATCH)
            )
        ]
        self._links = np.column_stack(
            [np.concatenate(neighbors), np.roll(np.arange(num_centroids), -1)]
        )
        self._entries = np.unique(
            np.linspace(0, num_centroids - 1, _BRANCHING_FACTOR).astype(int)
        )

    def search(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and distances of each point's approximate ``k`` nearest centroids via best-first search."""
        k, points = min(k, len(self.centroids)), points - self._origin
        values_per_point = max(
            len(self.centroids),
            self._links[: _expansion_batch_size(k)].size * points.shape[1] // 4,
        )
        batches = np.array_split(
            points,
            max(1, math.ceil(len(points) * values_per_point / _VALUES_PER_BATCH)),
        )
        ids, distances = map(
            np.concatenate,
            zip(*(self._walk(batch.astype(np.float32), k) for batch in batches)),
        )
        return ids, np.sqrt(np.maximum(distances + (points**2).sum(axis=1)[:, None], 0))

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding each point's nearest open centroids until none remain."""
        visited = np.zeros((len(points), len(self.centroids)), bool)
        beam = np.zeros((len(points), beam_width), int)
        distances = np.full((len(points), beam_width), np.inf)
        is_open = np.zeros(beam.shape, bool)
        active = np.arange(len(points))
        candidates = np.tile(self._entries, (len(points), 1))
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            rows = active[is_new.nonzero()[0]]
            centroids = candidates[is_new]
            visited[rows, centroids] = True
            new_distances = np.full(candidates.shape, np.inf)
            dot_products = np.einsum(
                "ij,ij->i",
                points.take(rows, axis=0),
                self._nodes.take(centroids, axis=0),
            )
            new_distances[is_new] = self._norms[centroids] - 2 * dot_products

            top_k = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )[:, :beam_width]
            for state, new_values in (
                (beam, candidates),
                (distances, new_distances),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), top_k, axis=1
                )
            active = active[is_open[active].any(axis=1)]
            to_expand = np.argsort(~is_open[active], axis=1, kind="stable")[
                :, : _expansion_batch_size(beam_width)
            ]
            is_open[active[:, None], to_expand] = False
            neighbors = self._links[beam[active[:, None], to_expand]]
            candidates = np.sort(
                neighbors.reshape(
                    len(active), to_expand.shape[1] * self._links.shape[1]
                )
            )
        return beam, distances
