"""Word shingling and circulant MinHash signatures.

Classic MinHash needs one permutation per signature value. C-MinHash uses only two: an initial
permutation of the shingles, and a second that is circularly shifted by one position per signature
value. All hash values for a shingle are then one contiguous slice of the second permutation. See
Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quaymark.llm.columns import null_to_empty

UNIVERSE_SIZE = 2**21
SHINGLE_BATCH_SIZE = 1_024
SKETCH_SCHEMA = "struct<size: bigint, digest: binary, buckets: array<bigint>>"


def shingle_hashes(data: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than `width` words
    produces a single shingle, and text with no words produces none.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join, zip(*[words[start:] for start in range(min(width, len(words)))])
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64).view(
        np.int64
    )
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of length `bands * rows` over `width`-word shingles."""

    width: int
    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, width: int, false_negative_rate: float
    ) -> CirculantMinHash:
        """Choose LSH banding that meets `false_negative_rate` for pairs exactly at `threshold`.

        Uses the most rows per band, from 1 to 16, that keep a band's match probability at least 1/3.
        """
        rows = max(
            [1, *[length for length in range(1, 17) if threshold**length >= 1 / 3]]
        )
        band_miss_prob = max(1 - threshold**rows, false_negative_rate)
        return cls(
            width, math.ceil(math.log(false_negative_rate, band_miss_prob)), rows
        )

    def __reduce__(self) -> tuple:
        """Pickle without the cached permutations; tasks regenerate them from the seed."""
        return type(self), astuple(self)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum permuted value over all shingles for each circular shift."""
        initial_perm, shifted_perms = self._permutations
        indices = initial_perm[shingles % UNIVERSE_SIZE]
        minima = np.full(self.bands * self.rows, UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), SHINGLE_BATCH_SIZE):
            minima = np.minimum(
                minima,
                shifted_perms[indices[start : start + SHINGLE_BATCH_SIZE]].min(axis=0),
            )
        return minima

    def sketch(self, text: str | Column) -> Column:
        """Return a struct of the shingle set's `size`, 128-bit `digest` and per-band `buckets`."""

        def compute_sketch(data: bytes) -> tuple[int, bytes, np.ndarray]:
            shingles = shingle_hashes(data, self.width)
            bands = (
                self.signature(shingles).reshape(self.bands, -1)
                if len(shingles)
                else []
            )
            buckets = [
                xxhash.xxh3_64_intdigest(band, index)
                for index, band in enumerate(bands)
            ]
            digest = xxhash.xxh3_128_digest(shingles)
            return len(shingles), digest, np.array(buckets, np.uint64).view(np.int64)

        @arrow_udf(SKETCH_SCHEMA)
        def sketch_udf(texts: pa.Array) -> pa.Array:
            fields = {
                "size": pa.int64(),
                "digest": pa.binary(),
                "buckets": pa.list_(pa.int64()),
            }
            return pa.array(
                [compute_sketch(data.as_py()) for data in texts], pa.struct(fields)
            )

        return sketch_udf(null_to_empty(text).cast("binary"))

    def shingles(self, text: str | Column) -> Column:
        """Return an array column of all distinct shingle hashes in the text."""

        @arrow_udf("array<bigint>")
        def shingles_udf(texts: pa.Array) -> pa.Array:
            hashes = [shingle_hashes(data.as_py(), self.width) for data in texts]
            return pa.array(hashes, pa.list_(pa.int64()))

        return shingles_udf(null_to_empty(text).cast("binary"))

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and a view whose row i holds index i's value for every shift."""
        rng = np.random.default_rng(self.seed)
        initial, circulant = (
            rng.permutation(UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        n_shifts = self.bands * self.rows
        return initial, sliding_window_view(
            np.concatenate([circulant, circulant[: n_shifts - 1]]), n_shifts
        )
