"""Binary quantization of unit vectors, giving unbiased inner product estimates with error bounds.

A code holds the sign bits of the randomly rotated vector. It is stored with a correction factor, the inner product of
the vector with its own code (Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error
bound", 2024). The sign bits are also random-hyperplane hashes, so subsets of them serve as locality-sensitive hashing
(LSH) bands that bucket similar vectors together.
"""

import math

import numpy as np

from millrace.llm.texts import mix64

MIN_BITS = 256
MAX_BAND_BITS = 40
MAX_BANDS = 1024


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64. Scaling by a power of two first avoids overflow and underflow when squaring."""
    vectors = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class BinaryEncoder:
    """Quantizer for fixed-dimension vectors. The seed determines the rotation, so each task can build its own copy."""

    def __init__(self, dimension: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bits = max(MIN_BITS, 64 * math.ceil(dimension / 64))
        q, r = np.linalg.qr(rng.normal(size=(self.bits, dimension)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._band_places = rng.random((MAX_BANDS, self.bits)).argsort(axis=1)[
            :, :MAX_BAND_BITS
        ]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a bit-packed code and a correction factor for each unit vector."""
        rotated = unit_vectors @ self._rotation
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each encoded vector with each unit vector in ``queries``."""
        corrected = (2.0 * np.unpackbits(codes, axis=1) - 1) / (
            math.sqrt(self.bits) * factors[:, None]
        )
        return (
            corrected.astype(np.float32)
            @ (queries @ self._rotation).astype(np.float32).T
        )

    def deviations(self, factors: np.ndarray, cosine: float) -> np.ndarray:
        """Return the standard deviation of each code's estimates when the true inner product is ``cosine``."""
        return np.sqrt(
            np.maximum(factors**-2 - 1, 0) * (1 - cosine**2) / (self.bits - 1)
        )

    def band_keys(self, codes: np.ndarray, band_bits: int, n_bands: int) -> np.ndarray:
        """Compute an LSH bucket key for each code and band by hashing the band's bits."""
        bits = np.unpackbits(codes, axis=1)
        keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(codes), 1))
        for bit_indices in self._band_places[:n_bands, :band_bits].T:
            keys = keys << np.uint64(1) | bits[:, bit_indices]
        return mix64(keys).view(np.int64)

    def bands_needed(
        self, band_bits: int, cosine: float, miss_rate: float
    ) -> int | None:
        """Return the minimum band count that meets ``miss_rate`` at ``cosine``, or None if it exceeds `MAX_BANDS`."""
        hamming_pmf = np.ones(1)
        flip_prob = math.acos(cosine) / math.pi
        for _ in range(self.bits):
            hamming_pmf = np.convolve(hamming_pmf, [1 - flip_prob, flip_prob])
        match_counts = [
            math.comb(self.bits - distance, band_bits)
            for distance in range(self.bits + 1)
        ]
        band_miss_probs = np.array(
            [1 - count / match_counts[0] for count in match_counts]
        )
        feasible = np.flatnonzero(
            band_miss_probs ** np.arange(1, MAX_BANDS + 1)[:, None] @ hamming_pmf
            <= miss_rate
        )
        return int(feasible[0]) + 1 if len(feasible) else None
