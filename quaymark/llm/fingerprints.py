"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

Plain MinHash treats a text as a set of k-mers, so it misses repetition and reordering. Here each
k-mer is tagged with its occurrence number, and each coordinate hashes several minimal k-mers in
text order. See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

Each coordinate's permutation is a rotation of one hash ring. The minimal k-mers under a rotation
are those that follow its anchor on the ring, so all coordinates share a single sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from quaymark.llm.columns import indices_where, let, null_to_empty

# Matches a word, or one character of a script written without spaces (Thai, Lao and CJK).
WORD_PATTERN = r"[^\s\u0e00-\u0eff\u2e80-\u9fff]+|\S"
CHARACTER_PATTERN = r"(?s)."

# Each k-mer is packed into one long for fast sorting: the hash in the high 32 bits and the
# one-based position in the low 32 bits.
POSITION_MASK = 2**32 - 1
HASH_MASK = ~POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `coordinates` hashes, each over `tuple_size` k-mers.

    A k-mer is `k` consecutive matches of the `unit` regex.
    """

    k: int = 2
    tuple_size: int = 2
    coordinates: int = 64
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.coordinates) < 1:
            raise ValueError("k, tuple_size and coordinates must be at least 1")

    def signature(self, text: str | Column) -> Column:
        """Compute the signature of a full text of any length, as an array of int.

        The result does not depend on any other row or column, so equal texts have equal signatures.
        A text with fewer than `k` tokens is treated as one k-mer. Null, empty and blank texts have
        the same signature. K-mers with equal hashes are ordered by position.
        """
        tokens = regexp_extract_all(null_to_empty(text), lit(self.unit), 0)

        def compute_signature(kmers: Column) -> Column:
            ring = sort_array(let(sort_array(kmers), _hash_by_occurrence))
            return let(ring, lambda ring: self._tuple_hashes(kmers, ring))

        return let(let(tokens, self._kmers), compute_signature)

    def _kmers(self, tokens: Column) -> Column:
        def build_kmer(start: Column) -> Column:
            kmer_tokens = [get(tokens, start + offset) for offset in range(self.k)]
            return _pack_kmer(xxhash64(*kmer_tokens), start + 1)

        last_start = greatest(size(tokens) - self.k, lit(0))
        return transform(sequence(lit(0), last_start), build_kmer)

    def _tuple_hashes(self, kmers: Column, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_kmers = [
                ring[(start + offset) % size(ring)] for offset in range(self.tuple_size)
            ]
            positions = sort_array(array(*map(_unpack_position, min_kmers)))
            return F.hash(
                transform(
                    positions, lambda pos: _unpack_hash(kmers[pos.cast("int") - 1])
                )
            )

        return transform(self._anchor_indices(ring), hash_tuple)

    def _anchor_indices(self, ring: Column) -> Column:
        """Find each anchor's insertion index in the ring. Position 0 marks anchors in the merge."""
        step = 2**32 // self.coordinates
        anchors = sequence(lit(0).cast("bigint"), lit(self.coordinates - 1))
        anchors = transform(anchors, lambda i: shiftleft(i * step - 2**31, 32))
        merged = sort_array(concat(ring, anchors))
        indices = let(
            merged,
            lambda arr: indices_where(arr, lambda i: _unpack_position(arr[i]) == 0),
        )
        return transform(indices, lambda index, anchors_before: index - anchors_before)


def signature_similarity(signature: str | Column, other: str | Column) -> Column:
    """Return the fraction of matching coordinates in two signatures, or null if either is null."""
    matches = zip_with(signature, other, lambda left, right: left == right)
    return array_size(F.filter(matches, lambda is_match: is_match)) / array_size(
        signature
    )


def signature_to_hex(signature: str | Column) -> Column:
    """Encode a signature as a hex string with eight digits per coordinate."""
    digits = transform(
        signature, lambda value: lpad(F.hex(_unpack_position(value)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _hash_by_occurrence(kmers: Column) -> Column:
    """Rehash sorted k-mers with their occurrence number (index within a run of equal hashes)."""

    def is_run_start(index: Column) -> Column:
        return (index == 0) | (
            _unpack_hash(kmers[index].bitwiseXOR(kmers[index - 1])) != 0
        )

    def rehash(index: Column, occurrence: Column) -> Column:
        return _pack_kmer(
            xxhash64(_unpack_hash(kmers[index]), occurrence),
            _unpack_position(kmers[index]),
        )

    def rehash_runs(starts: Column) -> Column:
        def rehash_run(start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(kmers))
            return transform(sequence(start, end - 1), rehash)

        return flatten(transform(starts, rehash_run))

    return let(indices_where(kmers, is_run_start), rehash_runs)


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    return _unpack_hash(hash_value).bitwiseOR(position)


def _unpack_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(HASH_MASK)


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(POSITION_MASK)
