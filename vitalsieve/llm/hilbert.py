"""Sort keys that order vectors along randomly projected and shifted Hilbert curves."""

import numpy as np

_BITS_PER_AXIS = 12


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index, as bytes, of each row of grid coordinates below ``2**bits``.

    The bytes sort in curve order. This is a vectorised version of the transform in J. Skilling,
    "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.astype(np.int32)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - is_set))
            axes[0] ^= swap_mask | (low_mask * is_set)
            axis ^= swap_mask

    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros_like(axes[0])
    for bit in range(1, bits):
        flip_mask ^= ((axes[-1] >> bit) & 1) * ((1 << bit) - 1)
    bit_planes = [
        ((axes ^ flip_mask) >> bit & 1).astype(np.uint8)
        for bit in range(bits - 1, -1, -1)
    ]
    return np.packbits(np.concatenate(bit_planes).T, axis=1)


class ShiftedCurves:
    """Hilbert curve orderings that place a query near its maximum inner product neighbours.

    Each curve uses its own random projection onto ``num_axes`` directions and its own random shift,
    so neighbours separated by a cell boundary on one curve stay together on another.
    """

    def __init__(
        self, dimension: int, max_norm: float, curves: int, num_axes: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        num_axes = min(num_axes, dimension + 1)
        self._longest = max_norm
        self._bases = np.linalg.qr(
            rng.standard_normal((curves, dimension + 1, num_axes))
        ).Q
        self._shifts = rng.random((curves, num_axes))

    def keys(self, vectors: np.ndarray, are_queries: bool) -> list[list[bytes]]:
        """Return the sort key of each vector on each curve."""
        points = self._on_sphere(vectors, are_queries) * np.sqrt(vectors.shape[1] + 1)
        keys = []
        for basis, shift in zip(self._bases, self._shifts):
            # Coordinates have roughly unit variance, so this maps them near-uniformly onto (0, 1).
            uniform_coords = (1 + np.tanh(0.85 * points @ basis)) / 2
            keys.append(
                hilbert_keys(
                    (uniform_coords + shift) / 2 * (2**_BITS_PER_AXIS - 1),
                    _BITS_PER_AXIS,
                )
            )
        return [[key.tobytes() for key in row] for row in zip(*keys)]

    def _on_sphere(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Map vectors onto the unit sphere using one extra dimension, which is zero for queries.

        This reduces maximum inner product search to nearest neighbour search.
        """
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = np.maximum(
            norms if are_queries else self._longest, np.finfo(float).tiny
        )
        return np.hstack(
            [vectors / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))]
        )
