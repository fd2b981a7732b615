"""Binary vector quantization with error bounds (RaBitQ; Gao and Long, 2024).

Each vector is centred, normalized and randomly rotated, and the resulting sign bits form its code. Two correction
factors are stored with it: the *radius* (distance from the centre) and the *alignment* (cosine similarity between the
vector and its code). Together they give an unbiased estimate of any inner product, with error inversely proportional
to the square root of the number of bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from storecast.llm.ragged import as_lists, as_structs

CODE_FIELDS = "code array<long>, radius double, alignment double"


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer defined by a centre and a rotation matrix of shape (n_dimensions, n_bits)."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def random(cls, centre: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        """Create a quantizer with a random rotation. Vectors shorter than the code are implicitly zero-padded."""
        n_bits = -(-max(min_bits, len(centre)) // 64) * 64
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        )
        return cls(centre, (q * np.sign(np.diag(r))).T.astype(np.float32))

    def rotate(self, vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred, normalized and rotated vectors, along with their radii."""
        centred = vectors.flatten().to_numpy().reshape(len(vectors), -1) - self.centre
        radii = np.linalg.norm(centred, axis=1)
        return (centred / np.where(radii > 0, radii, 1)[:, None]).astype(
            np.float32
        ) @ self.rotation, radii

    def encode(self, vectors: pa.ListArray) -> pa.StructArray:
        """Return each vector's bit-packed code, radius and alignment."""
        directions, radii = self.rotate(vectors)
        packed = np.packbits(directions > 0, axis=1).view(np.int64)
        alignments = np.abs(directions).sum(axis=1, dtype=float) / np.sqrt(
            directions.shape[1]
        )
        return as_structs(
            code=as_lists(packed.ravel(), np.full(len(packed), packed.shape[1])),
            radius=radii,
            alignment=np.where(radii > 0, np.minimum(alignments, 1), 1),
        )


class CodeBlock:
    """A batch of codes, unpacked for comparison against many queries in a single matrix multiplication."""

    def __init__(
        self,
        codes: pa.ListArray,
        radii: np.ndarray,
        alignments: np.ndarray,
        z_score: float,
    ) -> None:
        """``z_score`` sets the error margin, in standard deviations of the estimate."""
        bits = np.unpackbits(codes.flatten().to_numpy().view(np.uint8))
        self._signs = bits.reshape(len(codes), -1).astype(np.float32)
        self._signs *= 2
        self._signs -= 1
        n_bits = self._signs.shape[1]
        self._squares = radii**2
        self._scales = 2 * radii / (alignments * np.sqrt(n_bits))
        self._errors = (
            2
            * radii
            * z_score
            * np.sqrt((1 - alignments**2) / (n_bits - 1))
            / alignments
        )

    def bounds(
        self, directions: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distances, with one row per rotated query."""
        radii = radii[:, None]
        estimates = (
            radii * (radii - (directions @ self._signs.T) * self._scales)
            + self._squares
        )
        errors = radii * self._errors
        return estimates - errors, estimates + errors
