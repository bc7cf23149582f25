"""One-bit quantization of randomly rotated vectors, with an unbiased cosine similarity estimator.

A unit vector is encoded as the sign bits of its rotated residual from the data centroid. Two
correction factors are stored with each code: the residual's norm and its cosine similarity to the
code. Dividing by that cosine makes the code's inner product with any other vector an unbiased
estimate of the true inner product, and the same factors bound the error (Gao and Long, "RaBitQ:
quantizing high-dimensional vectors with a theoretical error bound for approximate nearest neighbor
search", 2024).
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_PASSES = 3


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in float64, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Apply a matrix-free random rotation using repeated sign flips and Hartley transforms."""
    n_dimensions = vectors.shape[1]
    for signs in np.random.default_rng(seed).choice(
        [-1.0, 1.0], (_ROTATION_PASSES, n_dimensions)
    ):
        spectrum = np.fft.fft(vectors * signs, norm="ortho")
        vectors = spectrum.real - spectrum.imag
    return vectors


@dataclass(frozen=True)
class QuantizedVectors:
    """Packed sign bits and the two correction factors for a batch of vectors."""

    bits: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer defined by a centroid and a rotation seed."""

    centre: np.ndarray
    seed: int = 0

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the rotated residuals of unit vectors from the centroid."""
        return rotate(vectors - self.centre, self.seed)

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize unit vectors, given one per row."""
        residuals = self.offsets(vectors)
        norms = np.linalg.norm(residuals, axis=1)
        projections = np.abs(residuals).sum(axis=1) / np.sqrt(residuals.shape[1])
        alignment = np.divide(
            projections, norms, out=np.ones_like(norms), where=norms > 0
        )
        return QuantizedVectors(
            np.packbits(residuals > 0, axis=1), norms, np.minimum(alignment, 1)
        )


def estimate_cosines(
    codes: QuantizedVectors, residuals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return cosine estimates and standard error bounds per code (row) and vector (column)."""
    n_dimensions = residuals.shape[1]
    norms = np.linalg.norm(residuals, axis=1)
    signs = np.unpackbits(codes.bits, axis=1, count=n_dimensions) * 2.0 - 1
    scale = codes.radius / (codes.alignment * np.sqrt(n_dimensions))
    estimates = (signs * scale[:, None]) @ residuals.T
    estimates += (1 - codes.radius[:, None] ** 2) / 2
    estimates += (1 - norms**2) / 2
    error_factor = (
        np.sqrt((1 - codes.alignment**2) / max(1, n_dimensions - 1)) / codes.alignment
    )
    return estimates, np.outer(codes.radius * error_factor, norms)
