"""Binary quantization of unit vectors, giving unbiased inner product estimates with known error bounds.

Each vector is randomly rotated and encoded as the signs of its components. Its correction factor is the inner product
of the vector with its own code. Another vector's inner product with the code, divided by that factor, is an unbiased
estimate of the inner product of the two vectors (Gao and Long, "RaBitQ", 2024).
"""

import math

import numpy as np


class BinaryQuantizer:
    """Quantizes fixed-width vectors. The rotation depends only on width and seed, so it need not be broadcast."""

    def __init__(self, width: int, seed: int):
        self.n_bits = 64 * math.ceil(width / 64)
        q, r = np.linalg.qr(
            np.random.default_rng([seed, width]).standard_normal((self.n_bits, width))
        )
        self._rotation = (q * np.sign(np.diag(r))).T

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed codes (one row of bytes per vector) and their correction factors."""
        rotated = unit_vectors @ self._rotation
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.n_bits)

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._rotation).astype(np.float32)

    def estimators(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return a matrix with one column per code. Multiplying a rotated vector by it estimates the inner products."""
        signs = np.unpackbits(codes, axis=1).T * 2.0 - 1
        return (signs / (factors * math.sqrt(self.n_bits))).astype(np.float32)

    def lowest_estimate(
        self, factors: np.ndarray, min_cosine: float, risk: float
    ) -> np.ndarray:
        """Return a lower confidence bound on the estimate for vectors with similarity of at least ``min_cosine``.

        The estimate falls below the bound with probability at most ``risk``. Its error comes from the inner product of
        the code and the query vector in the subspace orthogonal to the encoded vector. Under the random rotation, this
        is one component of a random unit vector, which has sub-Gaussian tails, scaled by their norms in that subspace.
        """
        component_bound = min(
            1.0, math.sqrt(2 * math.log(1 / risk) / (self.n_bits - 1))
        )
        error_scale = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        rounding_error = self.n_bits * np.finfo(np.float32).eps
        return (
            min_cosine
            - math.sqrt(1 - min_cosine**2) * error_scale * component_bound
            - rounding_error
        )
