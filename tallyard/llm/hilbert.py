"""Shifted Hilbert curves over a low-dimensional projection of vectors (Liao, Lopez and Leutenegger, 2001)."""

import numpy as np

AXES = 12
KEY_BITS = 63
MAX_AXIS_BITS = 16
EXPLAINED_VARIANCE = 0.95

# Grid half-width and maximum shift per curve, both in standard deviations.
_REACH, _SHIFT = 4.0, 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell, given as a row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each bit with the previously decoded bit.
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


class HilbertCurves:
    """Sort orders that place a query near the vectors with which it has a large inner product.

    Vectors are augmented with one dimension so they all have the maximum norm, and queries are scaled to that norm.
    This reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014). Each curve uses its
    own random projection of the sample's principal subspace and its own grid shift.
    """

    def __init__(self, sample: np.ndarray, max_norm: float, count: int, seed: int):
        self._greatest_norm = max_norm
        points = self._on_sphere(sample, np.zeros(len(sample), bool))
        self._centre = points.mean(axis=0)
        _, singular_values, components = np.linalg.svd(
            points - self._centre, full_matrices=False
        )
        cum_variance = np.cumsum(singular_values**2)
        basis = components[
            : np.searchsorted(cum_variance, EXPLAINED_VARIANCE * cum_variance[-1]) + 1
        ].T

        num_axes = min(AXES, basis.shape[1])
        rng = np.random.default_rng(seed)
        self._bits = min(MAX_AXIS_BITS, KEY_BITS // num_axes)
        self._shifts = rng.uniform(-_SHIFT, _SHIFT, (count, num_axes))
        self._projections = []
        for _ in range(count):
            projection = (
                basis @ np.linalg.qr(rng.standard_normal((basis.shape[1], num_axes))).Q
            )
            self._projections.append(
                projection / max(((points - self._centre) @ projection).std(), 1e-9)
            )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve."""
        points = self._on_sphere(vectors, is_query) - self._centre
        side = 1 << self._bits
        scaled = (
            (points @ projection + shift) / _REACH
            for projection, shift in zip(self._projections, self._shifts)
        )
        return np.stack(
            [
                hilbert_keys(np.clip((x + 1) * side / 2, 0, side - 1), self._bits)
                for x in scaled
            ],
            axis=1,
        )

    def _on_sphere(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        radius = np.where(is_query, norms, np.maximum(norms, self._greatest_norm))
        return np.c_[vectors / radius[:, None], np.sqrt(1 - (norms / radius) ** 2)]
