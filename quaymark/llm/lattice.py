"""Chunked Viterbi search over a lattice of subword pieces, using the max-plus semiring.

The state at a chunk boundary is the piece that covers the preceding character. A chunk's transfer
matrix holds the best score from each entry state to each exit state. Max-plus matrix products are
associative, so chunks are scored independently and combined with a tree reduction.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quaymark.llm.pieces import Vocabulary

Span = tuple[int, int]


class Chunk(NamedTuple):
    """Normalised text from `start` to `end`, with one maximum piece length of context each side."""

    text: str
    start: int
    end: int


def split_into_chunks(
    vocabulary: Vocabulary, text: str, chunk_chars: int
) -> list[Chunk]:
    """Split normalised text into fixed-size chunks, regardless of piece boundaries."""
    overlap = vocabulary.longest_piece
    chunks = []
    for start, end in pairwise([*range(0, len(text), chunk_chars), len(text)]):
        offset = max(start - overlap, 0)
        chunks.append(Chunk(text[offset : end + overlap], start - offset, end - offset))
    return chunks or [Chunk("", 0, 0)]


def transfer_matrix(vocabulary: Vocabulary, chunk: Chunk) -> np.ndarray:
    """Compute a chunk's transfer matrix, up to a constant that does not affect the best path.

    A position that no piece spans is a forced split that every path passes through. The lattice
    between the first and last forced splits adds the same score to all entries, so it is skipped.
    """
    text, start, end = chunk

    def is_forced_split(position: int) -> bool:
        return all(
            stop == position for _, stop in _boundary_states(vocabulary, text, position)
        )

    entries = _boundary_states(vocabulary, text, start)
    exits = _boundary_states(vocabulary, text, end)
    first = next(filter(is_forced_split, range(start, end)), None)
    if first is None:
        return _viterbi_scores(vocabulary, text, entries, exits, range(start, end))
    last = next(filter(is_forced_split, reversed(range(start, end))))
    head_exits = _boundary_states(vocabulary, text, first)
    head = _viterbi_scores(vocabulary, text, entries, head_exits, range(start, first))
    tail = _viterbi_scores(vocabulary, text, [(last, last)], exits, range(last, end))
    return head.max(axis=1, keepdims=True) + tail


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent text spans with a max-plus product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each chunk boundary, including both ends of the text.

    The bottom-up pass multiplies adjacent matrices pairwise. The top-down pass uses each product's
    known entry and exit states to find the best state between its two factors.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, level[i : i + 2]) for i in range(0, len(level), 2)]
        )
    states = [0, int(levels.pop()[0].argmax())]
    for factors in reversed(levels):
        refined_states = []
        for i, (entry_state, exit_state) in enumerate(pairwise(states)):
            refined_states.append(entry_state)
            if 2 * i + 1 < len(factors):
                left, right = factors[2 * i : 2 * i + 2]
                refined_states.append(
                    int((left[entry_state] + right[:, exit_state]).argmax())
                )
        states = [*refined_states, states[-1]]
    return states


def backtrace(
    vocabulary: Vocabulary, chunks: Sequence[Chunk], states: Iterable[Sequence[int]]
) -> pa.ListArray:
    """Return the IDs of the pieces that start in each chunk, given its entry and exit states."""

    def slice_chunk(chunk: Chunk, entry_state: int, exit_state: int) -> str:
        _, start = _boundary_states(vocabulary, chunk.text, chunk.start)[entry_state]
        _, end = _boundary_states(vocabulary, chunk.text, chunk.end)[exit_state]
        return chunk.text[start:end]

    chunk_states = zip(chunks, states, strict=True)
    return vocabulary.encode(
        [slice_chunk(chunk, *pair) for chunk, pair in chunk_states]
    )


def _boundary_states(vocabulary: Vocabulary, text: str, boundary: int) -> list[Span]:
    """Return the spans of the pieces that can cover the character before `boundary`.

    At the start of the text, returns a single empty span.
    """
    max_piece_len = vocabulary.longest_piece
    return [
        (start, end)
        for start in range(max(boundary - max_piece_len, 0), boundary)
        for end in range(boundary, min(start + max_piece_len, len(text)) + 1)
        if vocabulary.is_piece(text[start:end])
    ] or [(boundary, boundary)]


def _viterbi_scores(
    vocabulary: Vocabulary,
    text: str,
    entries: list[Span],
    exits: list[Span],
    starts: range,
) -> np.ndarray:
    """Run the Viterbi forward pass over pieces starting in `starts`, for all entries at once."""
    scores_by_end: dict[int, dict[str, np.ndarray]] = defaultdict(dict)
    identity = np.where(np.eye(len(entries)), 0.0, -np.inf)
    for (start, end), scores in zip(entries, identity, strict=True):
        scores_by_end[end][text[start:end]] = scores

    for start in starts:
        predecessors = scores_by_end.pop(start, {})
        for end in range(
            start + 1, min(start + vocabulary.longest_piece, len(text)) + 1
        ):
            if not vocabulary.is_piece(piece := text[start:end]):
                continue
            candidates = [
                scores + step_score
                for prev_piece, scores in predecessors.items()
                if (step_score := vocabulary.step_score(prev_piece, piece)) > -np.inf
            ]
            if candidates:
                scores_by_end[end][piece] = reduce(np.maximum, candidates)

    unreachable = np.full(len(entries), -np.inf)
    exit_scores = [
        scores_by_end[end].get(text[start:end], unreachable) for start, end in exits
    ]
    return np.column_stack(exit_scores)
