"""Zone maps for integer vectors: Hilbert ordering and centroid pruning by bounding box."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each grid cell's Hilbert index as a row of bytes that sorts in curve order.

    A cell is a row of coordinates below ``2 ** bits``, with at most 8 bits. This is the transform of
    Skilling, "Programming the Hilbert curve" (2004), vectorised over all cells.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Interleaving the coordinate bits now gives the Gray code of the Hilbert index.
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


def candidate_centroids(
    box_min: np.ndarray, box_max: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of the centroids that may be nearest to a point in a bounding box.

    The reference centroid has the smallest maximum distance to the box. A centroid is pruned if its
    minimum distance to the box exceeds that bound. It is also pruned if the reference is closer even
    at the corner most favourable to the centroid, and therefore throughout the box. Both tests are
    strict, so tied centroids remain candidates.
    """
    min_sq_dists = _squared_norms(centroids - centroids.clip(box_min, box_max))
    max_sq_dists = _squared_norms(np.maximum(centroids - box_min, box_max - centroids))
    reference = centroids[max_sq_dists.argmin()]
    candidates = np.flatnonzero(min_sq_dists <= max_sq_dists.min())
    corners = np.where(centroids[candidates] > reference, box_max, box_min)
    return candidates[
        _squared_norms(corners - centroids[candidates])
        <= _squared_norms(corners - reference)
    ]


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest candidate and exact squared distance. Ties go to the first candidate."""
    candidate_vectors = centroids[candidates]
    partial_dists = _squared_norms(candidate_vectors) - 2 * _dot_products(
        vectors, candidate_vectors
    )
    return candidates[partial_dists.argmin(axis=1)], partial_dists.min(
        axis=1
    ) + _squared_norms(vectors)


def _dot_products(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products. Doubles are much faster, and exact if no sum can exceed 2 ** 53."""
    if int(abs(vectors).max()) * int(abs(centroids).max()) * vectors.shape[1] <= 2**53:
        return (vectors.astype(float) @ centroids.astype(float).T).astype(np.int64)
    return vectors @ centroids.T


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
