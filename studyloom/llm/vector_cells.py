"""Partition vectors into cells by proximity, with a cell count that scales to any table size.

A cell is a sum of one centroid from each of a few small codebooks. Each codebook is fitted by
k-means on the residuals of the previous ones, so the cell count multiplies while the model and its
sample barely grow (Chen, Guan and Wang, "Approximate nearest neighbor search by residual vector
quantization", 2010). Finer cells separate more near neighbours, so the number of cells to probe
per vector is tuned on pairs whose similarity is exactly at the threshold.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_CENTROIDS = 256
_ROWS_PER_CENTROID = 32
_KMEANS_STEPS = 6
_N_TRIAL_PAIRS = 1000
_PROBE_GROWTH = 1.5
_VALUES_PER_BATCH = 1 << 19

# Maximum number of sample rows that `fit_cell_quantizer` needs.
SAMPLE_ROWS = _MAX_CENTROIDS * _ROWS_PER_CENTROID + _N_TRIAL_PAIRS


@dataclass(frozen=True)
class CellQuantizer:
    """Codebooks and the number of cells probed per vector. Without codebooks there is one cell."""

    codebooks: tuple[np.ndarray, ...] = ()
    n_probes: int = 1

    def visited(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the cells each unit vector probes, starting with its primary cell."""
        values_per_row = self.n_probes * max(_MAX_CENTROIDS, vectors.shape[1])
        batch_size = max(1, _VALUES_PER_BATCH // values_per_row)
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        return np.concatenate([self._beam_search(batch) for batch in batches])

    def meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of unit vectors, whether either probes the other's primary cell."""
        a, b = self.visited(left), self.visited(right)
        return ((a == b[:, :1]) | (b == a[:, :1])).any(axis=1)

    def _beam_search(self, vectors: np.ndarray) -> np.ndarray:
        rows = np.arange(len(vectors))[:, None]
        cells = np.zeros_like(rows, np.int64)
        residuals = vectors[:, None]
        for centroids in self.codebooks:
            distances = _squared_distances(
                residuals.reshape(-1, vectors.shape[1]), centroids
            )
            distances = distances.reshape(len(vectors), -1)
            beam_width = min(self.n_probes, distances.shape[1])
            best = np.argpartition(distances, beam_width - 1, axis=1)[:, :beam_width]
            best = best[rows, distances[rows, best].argsort(axis=1)]
            beam_index, centroid_index = np.divmod(best, len(centroids))
            cells = cells[rows, beam_index] * len(centroids) + centroid_index
            residuals = residuals[rows, beam_index] - centroids[centroid_index]
        return cells


def fit_cell_quantizer(
    sample: np.ndarray, n_cells: int, threshold: float, recall: float, min_probes: int
) -> CellQuantizer:
    """Fit a quantizer with about `n_cells` cells on a randomly ordered sample of unit vectors.

    The probe count grows from `min_probes` until the target `recall` is reached on trial pairs.
    The pairs have cosine similarity `threshold` and are generated from held-out rows.
    """
    holdout, residuals = np.split(sample, [min(_N_TRIAL_PAIRS, len(sample) // 2)])
    if not len(holdout):
        return CellQuantizer()
    n_levels = math.ceil(math.log2(n_cells) / math.log2(_MAX_CENTROIDS))
    codebooks = []
    for _ in range(n_levels):
        centroids = _kmeans(residuals, round(n_cells ** (1 / n_levels)))
        residuals = (
            residuals
            - centroids[_squared_distances(residuals, centroids).argmin(axis=1)]
        )
        codebooks.append(centroids)
    quantizer = CellQuantizer(tuple(codebooks), min_probes)
    neighbours = _rotate_to_cosine(holdout, threshold)
    while quantizer.meet(holdout, neighbours).mean() < min(recall, 1):
        quantizer = replace(
            quantizer, n_probes=math.ceil(_PROBE_GROWTH * quantizer.n_probes)
        )
    return quantizer


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.vecdot(centroids, centroids)
    distances += np.vecdot(points, points)[:, None]
    return distances


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit up to `n_centroids` centroids, seeded with the first points, dropping empty clusters."""
    centroids = points[:n_centroids]
    for _ in range(_KMEANS_STEPS):
        nearest = _squared_distances(points, centroids).argmin(axis=1)
        members = np.unique(nearest)[:, None] == nearest
        centroids = members @ points / members.sum(axis=1, keepdims=True)
    return centroids


def _rotate_to_cosine(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector towards another until its similarity to the original is `cosine`."""
    targets = np.roll(vectors, 1, axis=0)
    orthogonal = targets - vectors * np.vecdot(vectors, targets)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(max(0, 1 - cosine**2)) * orthogonal
