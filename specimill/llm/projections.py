"""Euclidean p-stable LSH for unit vectors (Datar, Immorlica, Indyk and Mirrokni, 2004).

Vectors are projected onto a Gaussian direction, randomly shifted and assigned to fixed-width bins,
so the collision probability of two vectors depends only on their distance. A table's bucket key
combines the bins of several projections, and enough tables are used to reach the requested recall.
"""

import math
from dataclasses import dataclass, field

import numpy as np

# Bin width as a multiple of the maximum link distance. This best separates near and far pairs.
_WIDTH_IN_RADII = 4
_MIN_PROJECTIONS = 4

# Vectors and directions are scaled by these factors and rounded to integers. Dot products are then
# exact in any summation order, so bucket assignment is deterministic across tasks and machines.
VECTOR_SCALE = 1 << 20
_DIRECTION_SCALE = 1 << 10


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to an L2 norm of ``VECTOR_SCALE`` and round to integers."""
    return np.rint(vectors * (VECTOR_SCALE / l2_norms(vectors))[:, None])


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _collision_probability(width: float, cosine: float) -> float:
    """Return the probability that unit vectors with this cosine collide in one projection."""
    ratio = width / _cosine_to_euclidean(cosine)
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


@dataclass(frozen=True)
class HashTables:
    """``tables`` LSH functions of ``projections`` bins each, for vectors of any dimension."""

    tables: int
    projections: int
    width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        bucket_size: int,
        seed: int = 0,
    ) -> "HashTables":
        """Size the tables so a pair at ``min_cosine`` collides with probability >= ``recall``.

        Closer pairs are more likely to collide. Of ``n_vectors`` unrelated vectors, at most about
        ``bucket_size`` share a vector's bucket, so larger inputs get finer buckets and more tables.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
        width = _WIDTH_IN_RADII * _cosine_to_euclidean(min_cosine)
        required_projections = math.log(
            bucket_size / max(n_vectors, 1), _collision_probability(width, 0)
        )
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        collision_prob = _collision_probability(width, min_cosine) ** projections
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            projections,
            width,
            seed,
        )

    def buckets(self, quantized: np.ndarray, tables: range) -> np.ndarray:
        """Hash the output of ``quantize_vectors`` to 64-bit bucket keys, one row per table."""
        hash_params = self._functions(quantized.shape[1])
        directions, shifts, coefficients = (
            param[tables.start : tables.stop] for param in hash_params
        )
        projected = directions.reshape(-1, quantized.shape[1]) @ quantized.T
        projected = projected.reshape(len(tables), self.projections, len(quantized))
        bins = np.floor(
            projected / (self.width * VECTOR_SCALE * _DIRECTION_SCALE) + shifts
        )
        return (bins.astype(np.int64) * coefficients[:, 1:]).sum(axis=1) + coefficients[
            :, 0
        ]

    def _functions(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each table's directions, shifts and hash coefficients, cached by dimension."""
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            directions = rng.standard_normal((self.tables, self.projections, dimension))
            self._drawn[dimension] = (
                np.rint(directions * _DIRECTION_SCALE),
                rng.random((self.tables, self.projections, 1)),
                rng.integers(1 << 63, size=(self.tables, self.projections + 1, 1)),
            )
        return self._drawn[dimension]
