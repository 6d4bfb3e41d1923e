"""Binary vector quantization with unbiased cosine similarity estimates, based on Gao and Long, "RaBitQ" (2024).

Each unit vector is randomly rotated and quantized to its sign bits. The cosine similarity between the vector and its
code is stored as a correction factor. Dividing the similarity between the code and another vector by that factor
gives an unbiased estimate of the true similarity, with a known error distribution.
"""

import math
from functools import lru_cache

import numpy as np


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_and_rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """L2-normalize non-zero vectors and apply a uniformly random rotation determined by ``seed``."""
    vectors = rescale_vectors(vectors)
    return (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ _random_rotation_matrix(vectors.shape[1], seed)
    )


@lru_cache(maxsize=2)
def _random_rotation_matrix(dimension: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimension, dimension))
    )
    return q * np.sign(np.diag(r))


def encode(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize rotated unit vectors, returning their packed sign bits and correction factors."""
    return np.packbits(unit_vectors > 0, axis=1), np.abs(unit_vectors).sum(
        axis=1
    ) / math.sqrt(unit_vectors.shape[1])


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
) -> np.ndarray:
    """Estimate the cosine similarity between each quantized vector (rows) and each rotated unit vector (columns)."""
    dimension = unit_vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension) * 2.0 - 1
    return (signs / (factors[:, None] * math.sqrt(dimension))).astype(
        np.float32
    ) @ unit_vectors.T.astype(np.float32)


def compute_error_bounds(
    factors: np.ndarray, dimension: int, min_cosine: float, miss_chance: float
) -> np.ndarray:
    """Bound the underestimation of similarities >= ``min_cosine``, with failure probability at most ``miss_chance``.

    The error is the product of the two sines and one coordinate of a random unit vector, divided by the correction factor.
    """
    coordinate_bound = min(
        1.0, math.sqrt(-2 * math.log(miss_chance) / max(dimension - 1, 1))
    )
    rounding_error = 4 * dimension * np.finfo(np.float32).eps
    return (
        np.sqrt(np.maximum(1 - factors**2, 0) * (1 - min_cosine**2)) * coordinate_bound
        + rounding_error
    ) / factors
