"""Binary quantization of vectors and Hamming radius search over the resulting codes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

# With fewer codes, most probes of 16-bit substrings hit empty buckets, so 8 bits are faster.
MIN_CODES_FOR_16_BITS = 2**13
# Above this many probes per code, a search step is cheaper in the single-byte tables.
MAX_PROBES_PER_CODE = 0.1
ROTATION_ITERATIONS = 30
TRIAL_QUERIES, TRIAL_NEIGHBOURS = 256, 10


@dataclass(frozen=True)
class BinaryQuantizer:
    """Rotates vectors and packs their sign bits into 64-bit words.

    Indexed vectors are first scaled by `max_norm` and lifted onto the unit sphere with an extra
    component, which is 0 in queries. A larger inner product then always means a smaller angle.

    With random projections, the Hamming distance at a given angle would be binomial. Learned
    projections are not independent, so `bias` and `spread` correct its mean and standard deviation.
    Both are measured in binomial standard deviations.
    """

    rotation: np.ndarray
    max_norm: float
    bias: float = 0.0
    spread: float = 1.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, bits: int, seed: int = 0
    ) -> BinaryQuantizer:
        """Fit by iterative quantization, alternately taking signs and solving for the rotation."""
        if bits < 64 or bits % 64:
            raise ValueError("bits must be a multiple of 64")
        points = _lift_to_unit_sphere(sample / max_norm)
        random_matrix = np.random.default_rng(seed).standard_normal(
            (points.shape[1], bits)
        )
        rotation = _nearest_rotation(random_matrix)
        for _ in range(ROTATION_ITERATIONS):
            # The previous rotation determines the directions in which the sample has no variance.
            rotation = _nearest_rotation(
                points.T @ np.sign(points @ rotation) + rotation
            )
        quantizer = cls(rotation, max_norm)
        return quantizer._calibrated(sample) if len(sample) else quantizer

    @property
    def words(self) -> int:
        return self.rotation.shape[1] // 64

    def encode_rows(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(
            _lift_to_unit_sphere(vectors / self.max_norm) @ self.rotation
        )

    def encode_query(self, query: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(query @ self.rotation[:-1])

    def radius(self, query: np.ndarray, score: float, margin: float) -> float:
        """Return the expected Hamming distance for `score`, plus `margin` standard deviations."""
        mean, std = self._binomial(query, score)
        return mean + (self.bias + margin * self.spread) * std

    def _binomial(self, query: np.ndarray, score: float) -> tuple[float, float]:
        cosine = score / (np.linalg.norm(query) * self.max_norm)
        flip_prob = math.acos(np.clip(cosine, -1, 1)) / math.pi
        bits = self.rotation.shape[1]
        return bits * flip_prob, math.sqrt(bits * flip_prob * (1 - flip_prob))

    def _calibrated(self, sample: np.ndarray) -> BinaryQuantizer:
        """Fit `bias` and `spread` to the sample's exact neighbours, never shrinking the radius."""
        codes, errors = self.encode_rows(sample), []
        for query in sample[:: math.ceil(len(sample) / TRIAL_QUERIES)]:
            scores = sample @ query
            code = self.encode_query(query)
            for row in np.argsort(-scores)[:TRIAL_NEIGHBOURS]:
                mean, std = self._binomial(query, scores[row])
                distance = np.bitwise_count(codes[row] ^ code).sum()
                errors.append((distance - mean) / max(std, 1))
        return replace(
            self, bias=max(np.mean(errors), 0.0), spread=max(np.std(errors), 1.0)
        )


class MultiIndexHashTables:
    """One hash table per code substring, mapping each substring value to the matching rows.

    If two codes of m substrings differ in at most m * f + t bits, one of the first t + 1 substrings
    differs in at most f, or another in fewer. Growing the radius by one therefore takes one more
    bit flip in one table. See Norouzi et al., "Fast Search in Hamming Space with Multi-Index
    Hashing" (2012).

    Long substrings are the most selective, but the probe count grows quickly with the radius and
    each probe returns few rows. Large-radius searches therefore fall back to single-byte tables.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._bits = 16 if len(codes) >= MIN_CODES_FOR_16_BITS else 8
        self._tables = codes.shape[1] * 64 // self._bits
        keys = self._keys(codes).ravel()
        self._rows = np.argsort(keys, kind="stable") // self._tables
        self._counts = np.bincount(keys, minlength=self._tables << self._bits)
        self._ends = self._counts.cumsum()
        self._is_used = self._counts > 0
        popcounts = np.bitwise_count(np.arange(2**self._bits))
        self._masks = [
            np.flatnonzero(popcounts == flips) for flips in range(self._bits + 1)
        ]

    def widening_search(
        self, code: np.ndarray, get_max_radius: Callable[[], float] = lambda: math.inf
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (radius, rows, distances) at increasing radii, with all rows newly in range.

        `get_max_radius` is called before each step, so the bound may shrink during the search.
        """
        n_codes = len(self._codes)
        keys = self._keys(code)
        byte_radius = -1
        seen = np.zeros(n_codes, bool)
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0, np.int32)
        for flips, masks in enumerate(self._masks):
            min_radius = self._tables * flips
            max_radius = get_max_radius()
            if not min_radius <= max_radius:
                return
            radius = math.floor(min(min_radius + self._tables - 1, max_radius))

            previously_seen = seen.copy()
            if 2 * np.count_nonzero(seen) > n_codes:
                # Scan all remaining rows, since further probes would mostly return duplicates.
                seen[:] = True
            elif self._tables * len(masks) <= MAX_PROBES_PER_CODE * n_codes:
                seen[
                    self._postings(
                        (keys[: radius - min_radius + 1, None] ^ masks).ravel()
                    )
                ] = True
            else:
                seen[
                    self._byte_tables.postings(code, range(byte_radius + 1, radius + 1))
                ] = True
                byte_radius = radius
            new_rows = np.flatnonzero(seen != previously_seen)
            new_distances = _hamming_distances(self._codes.take(new_rows, axis=0), code)
            within_limit = np.flatnonzero(new_distances <= max_radius)
            candidates = np.append(candidates, new_rows[within_limit])
            distances = np.append(distances, new_distances[within_limit])

            in_range = np.flatnonzero((min_radius <= distances) & (distances <= radius))
            yield radius, candidates[in_range], distances[in_range]

    @cached_property
    def _byte_tables(self) -> _ByteTables:
        return _ByteTables(self._codes)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        return codes.view(f"uint{self._bits}") + (np.arange(self._tables) << self._bits)

    def _postings(self, keys: np.ndarray) -> np.ndarray:
        keys = keys[self._is_used[keys]]
        counts = self._counts[keys]
        offsets = np.repeat(self._ends[keys] - counts.cumsum(), counts)
        return self._rows[offsets + np.arange(len(offsets))]


class _ByteTables:
    """Hash tables of 8-bit substrings, whose buckets are few and large enough to fetch in full."""

    def __init__(self, codes: np.ndarray) -> None:
        self._masks = [
            [m for m in range(256) if m.bit_count() == flips] for flips in range(9)
        ]
        self._buckets = []
        for values in codes.view(np.uint8).T:
            rows = np.argsort(values, kind="stable").astype(
                np.min_scalar_type(len(codes))
            )
            self._buckets.append(
                np.split(rows, np.bincount(values, minlength=256).cumsum()[:-1])
            )

    def postings(self, code: np.ndarray, radii: range) -> np.ndarray:
        """Return the row indices in the buckets first probed at `radii`, including duplicates."""
        values, buckets = code.view(np.uint8).tolist(), []
        for radius in radii:
            flips, table = divmod(radius, len(values))
            buckets += [
                self._buckets[table][values[table] ^ mask]
                for mask in self._masks[flips]
            ]
        return np.concatenate(buckets).astype(np.intp)


def _hamming_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    per_word = (
        np.bitwise_count(words ^ word)
        for words, word in zip(codes.T, code, strict=True)
    )
    return sum(per_word, np.int16(0))


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    extra_component = np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))
    return np.column_stack([vectors, extra_component])


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _pack_sign_bits(rotated: np.ndarray) -> np.ndarray:
    return np.packbits(rotated > 0, axis=-1).view(np.uint64)
