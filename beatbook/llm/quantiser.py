"""Inverted lists with product-quantised residuals, or IVF-PQ (Jégou, Douze and Schmid, TPAMI 2011)."""

import math
from typing import NamedTuple

import numpy as np

from beatbook.llm.arrays import fixed_size_slices

_SUBSPACE_DIM = 8
_CODEBOOK_SIZE = 256
_RESIDUALS_PER_CODE = 16
_KMEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 1024
_CALIBRATION_PAIRS = 4096
_HELD_OUT_FRACTION = 0.25
_MIN_HELD_OUT_VECTORS = 32


class Quantiser(NamedTuple):
    """An IVF-PQ quantiser: inverted list centroids, one codebook per subspace and a probe count."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, threshold: float, recall: float
    ) -> "Quantiser":
        """Fit a quantiser on a randomly ordered sample of unit vectors.

        The probe count is calibrated to reach ``recall`` for pairs exactly at ``threshold``.
        Centroids are closer to their training vectors than to unseen ones, so calibration uses
        held-out vectors. If there are too few of those, every list is probed.
        """
        width = math.ceil(sample.shape[1] / _SUBSPACE_DIM) * _SUBSPACE_DIM
        n_held_out = min(int(_HELD_OUT_FRACTION * len(sample)), _CALIBRATION_PAIRS)
        points, held_out = np.split(
            _pad_or_truncate(sample, width), [len(sample) - n_held_out]
        )
        # Near-duplicate initial centroids would split one cluster across many lists.
        initial_centres = points[: 2 * lists]
        is_duplicate = np.tril(
            initial_centres @ initial_centres.T >= threshold, -1
        ).any(axis=1)
        centres = _kmeans(points, initial_centres[~is_duplicate][:lists])
        codebook_sample = points[: _CODEBOOK_SIZE * _RESIDUALS_PER_CODE]
        residuals = _split_subspaces(
            codebook_sample - centres[_nearest(codebook_sample, centres)]
        )
        codebooks = np.stack(
            [
                _kmeans(subvectors, subvectors[:_CODEBOOK_SIZE])
                for subvectors in residuals
            ]
        )
        if n_held_out < _MIN_HELD_OUT_VECTORS:
            return cls(centres, codebooks, len(centres))
        return cls(
            centres,
            codebooks,
            _estimate_probe_count(held_out, centres, threshold, recall),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each unit vector's lists to probe (nearest first), codes and quantisation error."""
        points = _pad_or_truncate(vectors, self.centres.shape[1])
        probe_lists = np.argsort(
            _relative_squared_distances(points, self.centres), kind="stable"
        )[:, : self.probes]
        residuals = _split_subspaces(points - self.centres[probe_lists[:, 0]])
        codes = np.stack([_nearest(*pair) for pair in zip(residuals, self.codebooks)])
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            probe_lists,
            codes.T.astype(np.uint8),
            np.sqrt(np.square(errors).sum(axis=(0, 2))),
        )

    def centre_cosines(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Return the exact cosine similarity between each unit vector and its list's centroid."""
        common_dim = min(vectors.shape[1], self.centres.shape[1])
        centres = self.centres[lists].astype(np.float64)
        dot_products = (vectors[:, :common_dim] * centres[:, :common_dim]).sum(axis=1)
        return dot_products / np.maximum(
            np.linalg.norm(centres, axis=1), np.finfo(float).tiny
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's encoded vectors (rows) to exact queries (columns)."""
        residuals = (
            _pad_or_truncate(queries, self.centres.shape[1]) - self.centres[list_id]
        )
        squared_distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            distance_table = np.ascontiguousarray(
                _relative_squared_distances(subvectors, codebook).T
            )
            squared_distances += distance_table.take(subspace_codes, axis=0)
        return squared_distances


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate rows to ``width``. Neither increases the distance between two rows."""
    points = np.zeros((len(vectors), width), np.float32)
    points[:, : vectors.shape[1]] = vectors[:, :width]
    return points


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, _SUBSPACE_DIM).swapaxes(0, 1)
    )


def _relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to each centroid, minus the point's squared norm."""
    return points @ (-2 * centres.T) + np.square(centres).sum(axis=1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = (points[rows] for rows in fixed_size_slices(len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [
            _relative_squared_distances(batch, centres).argmin(axis=1)
            for batch in batches
        ]
    )


def _kmeans(points: np.ndarray, initial_centres: np.ndarray) -> np.ndarray:
    """Compute approximate centroids with a fixed number of k-means iterations.

    The search accounts for quantisation error, so better centroids would only make it faster.
    """
    centres = initial_centres.copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest(points, centres)
        sizes = np.bincount(assignments, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centres)) for coords in points.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _estimate_probe_count(
    points: np.ndarray, centres: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate how many lists must be probed to reach ``recall``.

    Sampled points are rotated to form pairs with cosine similarity ``threshold``. The estimate is
    the ``recall`` quantile of the rank of one point's list in the other's probe order.
    """
    rng = np.random.default_rng(0)
    originals, a, b = points[rng.integers(len(points), size=(3, _CALIBRATION_PAIRS))]
    directions = a - b + rng.normal(scale=1e-4, size=originals.shape)
    directions = l2_normalise(
        directions - originals * (directions * originals).sum(axis=1, keepdims=True)
    )
    rotated = threshold * originals + math.sqrt(1 - threshold**2) * directions

    def estimate_probes(queries: np.ndarray, neighbours: np.ndarray) -> float:
        centre_distances = _relative_squared_distances(queries, centres)
        target_distances = np.take_along_axis(
            centre_distances, _nearest(neighbours, centres)[:, None], axis=1
        )
        return np.quantile((centre_distances <= target_distances).sum(axis=1), recall)

    return math.ceil(
        max(estimate_probes(originals, rotated), estimate_probes(rotated, originals))
    )
