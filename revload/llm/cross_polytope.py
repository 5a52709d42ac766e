"""Cross-polytope locality-sensitive hashing with multiprobe.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (NIPS 2015). Three random sign
flips, each followed by a fast Hadamard transform, approximate a random rotation. A unit vector
then hashes to the nearest signed axis.
"""

import numpy as np

from revload.llm.arrays import mix64

_SIGN_FLIP_ROUNDS = 3


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    n_vectors, dim = vectors.shape
    columns = vectors.T
    for level in range(dim.bit_length() - 1):
        pairs = columns.reshape(dim >> level + 1, 2, n_vectors << level)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return columns.reshape(dim, n_vectors).T / np.sqrt(dim)


class CrossPolytopeTables:
    """LSH tables of at least ``2**bits`` buckets, keyed on a vector's direction from ``centre``.

    Each table concatenates as many full cross-polytope hashes as fit (at least one), plus a
    lower-dimensional one for any remaining bits. Bucket IDs are unique across all tables.
    """

    def __init__(self, centre: np.ndarray, tables: int, bits: int, seed: int = 0):
        self._centre = centre
        self._width = 1 << (len(centre) - 1).bit_length()
        full_bits = self._width.bit_length()
        n_full, remaining_bits = divmod(max(bits, full_bits), full_bits)
        self._axes = [self._width] * n_full + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        shape = (tables, len(self._axes), _SIGN_FLIP_ROUNDS, self._width)
        random_bits = mix64(
            mix64(np.array([seed])) + np.arange(np.prod(shape), dtype=np.uint64)
        )
        self._signs = np.where(random_bits & 1, 1.0, -1.0).reshape(shape)
        self.tables = tables
        self.buckets_per_table = 1 << max(bits, full_bits)

    def probe(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Rank the ``n_probes`` buckets most likely to hold neighbours, per vector and table.

        The vector's own bucket comes first. An axis costs the squared gap between the projections
        onto it and onto the nearest axis. A bucket's cost is the sum over its polytopes.
        """
        unit_vectors = np.zeros((len(vectors), self._width))
        unit_vectors[:, : vectors.shape[1]] = vectors - self._centre[: vectors.shape[1]]
        norms = np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        unit_vectors /= np.where(norms > 0, norms, 1)
        return np.stack(
            [self._probe_table(unit_vectors, i, n_probes) for i in range(self.tables)],
            axis=1,
        )

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        buckets = np.full((len(unit_vectors), 1), table)
        costs = np.zeros((len(unit_vectors), 1))
        for n_axes, sign_flips in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in sign_flips:
                rotated = hadamard(rotated * signs)
            projections = np.hstack([rotated[:, :n_axes], -rotated[:, :n_axes]])
            vertex_costs = (projections.max(axis=1, keepdims=True) - projections) ** 2
            vertices, vertex_costs = _select_lowest_costs(vertex_costs, n_probes)
            totals = costs[:, :, None] + vertex_costs[:, None, :]
            best_idx, costs = _select_lowest_costs(
                totals.reshape(len(unit_vectors), -1), n_probes
            )
            bucket_idx, vertex_idx = np.divmod(best_idx, vertices.shape[1])
            buckets = np.take_along_axis(buckets, bucket_idx, 1) * 2 * n_axes
            buckets += np.take_along_axis(vertices, vertex_idx, 1)
        return buckets


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if k == 1:
        indices = costs.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(costs, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(costs, indices, 1)
