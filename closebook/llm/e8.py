"""Locality-sensitive hashing (LSH) on the E8 lattice (Jegou et al., 2008)."""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from closebook.llm.texts import splitmix64_mix


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantize each 8-dimensional row to its nearest E8 point (Conway and Sloane, 1982).

    E8 consists of the integer points with an even coordinate sum, plus those points shifted by 0.5.
    """
    integer_points = _nearest_even_sum_points(points)
    half_integer_points = _nearest_even_sum_points(points - 0.5) + 0.5
    is_integer_closer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer_points, half_integer_points)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_idx = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.where(
        points[odd_rows, max_error_idx] >= rounded[odd_rows, max_error_idx], 1, -1
    )
    return rounded


def root_vectors() -> np.ndarray:
    """Return the 240 E8 root vectors: the offsets from a lattice point to its nearest neighbors."""
    basis = np.eye(8)
    signs = list(product((1, -1), repeat=2))
    integer_roots = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in signs
    ]
    half_integer_roots = [
        root for root in product((0.5, -0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH that randomly projects unit vectors onto ``blocks`` E8 lattices per table.

    Each vector hashes to its own cell and the ``probes`` nearest adjacent cells. Projections are
    scaled so that two vectors at the threshold differ by about ``jitter`` in each coordinate.
    Larger datasets need more blocks to limit random collisions, and correspondingly more tables.
    """

    tables: int = 14
    blocks: int = 3
    probes: int = 7
    jitter: float = 0.16
    seed: int = 0

    def keys(self, unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return one row of ``tables * (1 + probes)`` hash keys per vector."""
        num_vectors, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        roots = root_vectors()
        projection = rng.standard_normal((self.tables, dimensions, 8 * self.blocks))
        if dimensions >= 8 * self.blocks:
            projection = np.linalg.qr(projection).Q * np.sqrt(dimensions)
        projection *= self.jitter / np.sqrt(max(2 - 2 * min_cosine, 1e-12))
        # Keys are linear in the doubled coordinates, so each root vector adds a constant offset.
        coefficients = rng.integers(-(2**63), 2**63, (self.tables, self.blocks, 8))

        keys = np.zeros((num_vectors, self.tables, 1 + self.probes), np.int64)
        for table in range(self.tables):
            points = (unit_vectors @ projection[table]).reshape(-1, 8)
            cells = nearest_lattice_points(points)
            base_keys = (2 * cells).astype(np.int64).reshape(
                num_vectors, -1
            ) @ coefficients[table].ravel() + table
            probe_scores = ((points - cells) @ roots.T).reshape(num_vectors, -1)
            probe_idx = np.argpartition(-probe_scores, self.probes, axis=1)[
                :, : self.probes
            ]
            key_offsets = (coefficients[table] @ (2 * roots).astype(np.int64).T).ravel()
            keys[:, table, 1:] = key_offsets[probe_idx]
            keys[:, table] += base_keys[:, None]
        return (
            splitmix64_mix(keys.reshape(num_vectors, -1).view(np.uint64)).view(np.int64)
            + dimensions
        )
