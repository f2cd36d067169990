"""Cross-polytope LSH for unit vectors (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is randomly rotated and hashed to the nearest signed coordinate axis. A rotation is three
rounds of random sign flips and a fast Hadamard transform, which costs ``d log d``, not ``d * d``.
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3

# Lower dimensions have too few sign-flip combinations, so shorter vectors are zero-padded.
_MIN_WIDTH = 64

_NUMBERS_AT_A_TIME = 2**17


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH with ``tables`` tables, each keyed by ``hashes`` axes, probed ``probes`` times.

    In ``d`` dimensions a table has ``(2 * d) ** hashes`` buckets. Each additional hash supports
    ``2 * d`` times as many vectors, and needs about twice as many tables for the same recall.
    """

    tables: int = 16
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes indexed by vector, table and probe.

        The first probe is the vector's home bucket. The others are the buckets most likely to
        contain its near neighbours.
        """
        num_vectors, dim = vectors.shape
        width = max(_MIN_WIDTH, 1 << (dim - 1).bit_length())
        columns = np.zeros((width, 1, num_vectors), np.float32)
        columns[:dim, 0] = vectors.T
        shape = (_ROTATION_ROUNDS, width, self.tables * self.hashes, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        chunk_size = max(1, _NUMBERS_AT_A_TIME // signs[0].size)
        chunks = (
            columns[..., start : start + chunk_size]
            for start in range(0, num_vectors, chunk_size)
        )
        return np.concatenate(
            [self._probes(_apply_rotation(chunk, signs)) for chunk in chunks]
        )

    def _probes(self, rotated: np.ndarray) -> np.ndarray:
        """Select the lowest-cost combinations of axes by beam search, adding one hash at a time.

        An axis's cost is the squared gap between its absolute coordinate and the largest one.
        """
        width = len(rotated)
        rotated = np.ascontiguousarray(rotated.T).reshape(-1, self.hashes, width)
        magnitudes = np.abs(rotated)
        axes = np.empty((*magnitudes.shape[:2], min(self.probes, width)), np.intp)
        for rank in range(axes.shape[2]):
            axes[..., rank] = magnitudes.argmax(axis=2)
            np.put_along_axis(magnitudes, axes[..., rank, None], -1, axis=2)
        top_coords = np.take_along_axis(rotated, axes, axis=2)
        vertices = 2 * axes + (top_coords < 0)
        axis_costs = (np.abs(top_coords[..., :1]) - np.abs(top_coords)) ** 2

        num_rows = len(rotated)
        codes, costs = np.zeros((num_rows, 1), np.int64), np.zeros(
            (num_rows, 1), np.float32
        )
        for hash_idx in range(self.hashes):
            codes = (
                codes[..., None] * (2 * width) + vertices[:, None, hash_idx]
            ).reshape(num_rows, -1)
            costs = (costs[..., None] + axis_costs[:, None, hash_idx]).reshape(
                num_rows, -1
            )
            best_idx = np.argsort(costs, kind="stable")[:, : self.probes]
            codes, costs = (
                np.take_along_axis(values, best_idx, axis=1)
                for values in (codes, costs)
            )
        return codes.reshape(-1, self.tables, codes.shape[1])


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Hadamard transform along axis 0, whose length must be a power of two."""
    half = len(values) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty_like(values)
        np.add(values[::2], values[1::2], out=transformed[:half])
        np.subtract(values[::2], values[1::2], out=transformed[half:])
        values = transformed
    return values


def _apply_rotation(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for sign_flips in signs:
        columns = hadamard_transform(columns * sign_flips)
    return columns
