"""Sort keys for vectors, based on randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_AXES = 10
BITS_PER_AXIS = 6

_MAX_SHIFT = 0.25


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates in ``cells`` (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


@dataclass(frozen=True)
class HilbertCurves:
    """A set of orderings in which vectors with a large inner product tend to sort close together.

    Indexed vectors are augmented with one component so that they all have norm ``radius``; for
    queries that component is 0. This reduces maximum inner product search to nearest neighbor
    search (Bachrach et al., 2014). Each curve uses its own random projection and grid shift, so
    neighbors separated on one curve tend to be close on another (Liao, Lopez and Leutenegger,
    ICDE 2001).
    """

    radius: float
    axes: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @staticmethod
    def fit(
        sample: np.ndarray, radius: float, num_curves: int, seed: int
    ) -> HilbertCurves:
        """Generate ``num_curves`` random curves and scale their grids to the sample vectors."""
        rng = np.random.default_rng(seed)
        axes = rng.standard_normal(
            (num_curves, max(sample.shape[1] + 1, NUM_AXES), NUM_AXES)
        )
        axes = np.linalg.qr(axes).Q[:, : sample.shape[1] + 1]
        projected = _augment_vectors(sample, radius, False) @ axes
        shifts = rng.uniform(0, _MAX_SHIFT, (num_curves, NUM_AXES))
        return HilbertCurves(
            radius, axes, projected.mean(axis=1), projected.std(axis=1) + 1e-9, shifts
        )

    def keys(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        """Return the Hilbert keys as an array with one row per curve and one column per vector."""
        projected = _augment_vectors(vectors, self.radius, is_query) @ self.axes
        z_scores = (projected - self.centers[:, None]) / self.spreads[:, None]
        unit_coords = (0.5 + np.arctan(z_scores) / np.pi) * (
            1 - _MAX_SHIFT
        ) + self.shifts[:, None]
        cells = (np.nan_to_num(unit_coords) * 2**BITS_PER_AXIS).reshape(-1, NUM_AXES)
        return hilbert_index(cells, BITS_PER_AXIS).reshape(len(self.axes), -1)


def _augment_vectors(vectors: np.ndarray, radius: float, is_query: bool) -> np.ndarray:
    scaled = vectors / (
        np.linalg.norm(vectors, axis=1, keepdims=True) if is_query else radius
    )
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
