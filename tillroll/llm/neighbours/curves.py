"""Compute Hilbert keys for projected vectors.

Points that are close on a Hilbert curve are close in space, but nearby points may fall on opposite
sides of a cell boundary. Using several curves, each with its own projection and shift, makes that
unlikely to happen on all of them (Liao, Lopez and Leutenegger, ICDE 2001).
"""

from dataclasses import dataclass

import numpy as np

_NUM_AXES = 15
_BITS_PER_AXIS = 4
_GRID_DEVIATIONS = 6


@dataclass(frozen=True)
class Curves:
    """Affine transforms from augmented vectors to grid coordinates, one per curve.

    Augmentation appends a component that gives every indexed vector the same norm, `radius`, and
    scales queries to that norm. This reduces maximum inner product search to nearest neighbour
    search.
    """

    radius: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_curves: int, seed: int
    ) -> "Curves":
        """Draw random orthogonal axes and fit a randomly shifted grid to the sample's spread."""
        rng = np.random.default_rng(seed)
        points = _augment_vectors(sample, np.zeros(len(sample), bool), radius)
        num_axes = min(_NUM_AXES, points.shape[1])
        directions = np.linalg.qr(
            rng.normal(size=(num_curves, points.shape[1], num_axes))
        ).Q
        projected = points @ directions
        std = np.maximum(projected.std(axis=1, keepdims=True), radius * 1e-9)
        centre = projected.mean(axis=1, keepdims=True)
        centre += rng.uniform(-0.5, 0.5, centre.shape) * std
        cells_per_unit = 2**_BITS_PER_AXIS / (_GRID_DEVIATIONS * std)
        return cls(
            radius,
            directions * cells_per_unit,
            2**_BITS_PER_AXIS / 2 - centre * cells_per_unit,
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert key on each curve, clipping coordinates to the grid."""
        coordinates = (
            _augment_vectors(vectors, is_query, self.radius) @ self.projections
            + self.shifts
        )
        cells = coordinates.clip(0, 2**_BITS_PER_AXIS - 1).astype(np.uint8)
        return hilbert_keys(cells, _BITS_PER_AXIS).T


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell, given coordinates along the last axis.

    Based on Skilling, "Programming the Hilbert curve" (2004): undo the reflections and swaps at
    each level, interleave the bits, and decode the result as a Gray code.
    """
    axes = np.moveaxis(cells, -1, 0).copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros(axes.shape[1:], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _augment_vectors(
    vectors: np.ndarray, is_query: np.ndarray, radius: float
) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    scale = np.where(is_query, radius / norms, 1)
    extra_component = np.where(
        is_query, 0, np.sqrt(np.maximum(radius**2 - norms**2, 0))
    )
    return np.column_stack([vectors * scale[:, None], extra_component])
