"""A SentencePiece vocabulary, as tasks use it on spans of text."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"
SPACE_SYMBOL = "\u2581"
UNKNOWN_PENALTY = 10.0
WORD_CACHE_SIZE = 2**19
MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class Vocabulary:
    """A serialised unigram or BPE model. Its tables are built where they are first needed."""

    model: bytes

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Read a model file, by default DEFAULT_MODEL_NAME in the folder that TOKENIZER_DIR names.

        It needs byte fallback, and no piece may be user-defined or unused.
        """
        model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
        ).read_bytes()
        parsed = model_format.ModelProto.FromString(model)
        if not parsed.trainer_spec.byte_fallback:
            raise ValueError("the model needs byte fallback")
        for entry in parsed.pieces:
            if entry.type in (entry.USER_DEFINED, entry.UNUSED):
                raise ValueError(f"the piece {entry.piece!r} is not supported")
        return cls(model)

    def __reduce__(self) -> tuple:
        return type(self), (self.model,)

    def normalize(self, text: str) -> str:
        """The text as the model segments it, with its own mark for spaces."""
        return self._normalizer.normalize(text)

    def encode(self, spans: Sequence[str]) -> pa.ListArray:
        """The ids of normalised spans, each of which begins and ends between two pieces.

        The spans fall into words wherever no piece could bridge two characters. Each distinct word
        is segmented once, and its ids are copied to all of its places.
        """
        texts = pa.array(spans, pa.large_string())
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int64, len(texts) + 1)
        chars = np.frombuffer(data, np.uint8, starts[-1])
        is_cut = np.ones(starts[-1] + 1, bool)
        is_cut[1:-1] = self._is_cut[chars[:-1], chars[1:]]
        is_cut[starts] = True
        cuts = np.flatnonzero(is_cut)

        words = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), data
        )
        words = words.dictionary_encode()
        packed = pa.array(
            self._ids.of_all(words.dictionary.to_pylist()), pa.large_binary()
        )
        _, offsets, data = packed.take(words.indices).buffers()
        id_starts = np.frombuffer(offsets, np.int64)[np.searchsorted(cuts, starts)] // 4
        return pa.ListArray.from_arrays(id_starts, np.frombuffer(data, np.int32))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. Unknown ids and bytes that form no character are marked."""
        is_known = (ids >= 0) & (ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(is_known, ids, self._parsed.trainer_spec.unk_id)
        )
        text = surfaces.buffers()[2].to_pybytes().decode(errors="replace")
        return (
            text.removeprefix(" ")
            if self._parsed.normalizer_spec.add_dummy_prefix
            else text
        )

    def is_piece(self, span: str) -> bool:
        """Whether a path may take the span in one step; any character may, if need be as bytes."""
        return len(span) == 1 or span in self._pieces

    def step_score(self, previous: str, piece: str) -> float:
        """What a path gains by taking `piece` after `previous`, which is empty at its start.

        A unigram model gives the piece's log probability. Under BPE, a sequence of pieces is the
        text's encoding exactly if each neighbouring pair is its own encoding. Such steps score 0
        and all others minus infinity, so the best path is the one that merging would reach.
        """
        if self._is_unigram:
            return (
                self._pieces[piece][1] if piece in self._pieces else self._unknown_score
            )
        apart = self._own_ids(previous) + self._own_ids(piece)
        return 0.0 if self._ids[previous + piece] == apart else -np.inf

    @cached_property
    def longest_piece(self) -> int:
        return max(map(len, self._pieces))

    def _own_ids(self, piece: str) -> bytes:
        return self._pieces[piece][0] if piece in self._pieces else self._ids[piece]

    @cached_property
    def _parsed(self):
        return model_format.ModelProto.FromString(self.model)

    @cached_property
    def _is_unigram(self) -> bool:
        return self._parsed.trainer_spec.model_type == model_format.TrainerSpec.UNIGRAM

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _ids(self) -> _WordIdCache:
        verbatim = model_format.ModelProto.FromString(self.model)
        verbatim.normalizer_spec.precompiled_charsmap = b""
        verbatim.normalizer_spec.add_dummy_prefix = False
        verbatim.normalizer_spec.remove_extra_whitespaces = False
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=verbatim.SerializeToString()
        )
        return _WordIdCache(processor)

    @cached_property
    def _pieces(self) -> dict[str, tuple[bytes, float]]:
        """The packed id and the score of each ordinary piece."""
        return {
            entry.piece: (np.int32(number).tobytes(), entry.score)
            for number, entry in enumerate(self._parsed.pieces)
            if entry.type == entry.NORMAL
        }

    @cached_property
    def _is_cut(self) -> np.ndarray:
        """For two neighbouring bytes: whether they begin a new character that no piece joins on."""
        is_cut = np.ones((256, 256), bool)
        is_cut[:, 0x80:0xC0] = False
        pieces = np.frombuffer(b"\xff".join(map(str.encode, self._pieces)), np.uint8)
        is_cut[pieces[:-1], pieces[1:]] = False
        return is_cut

    @cached_property
    def _unknown_score(self) -> float:
        return min(score for _, score in self._pieces.values()) - UNKNOWN_PENALTY

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The bytes that each id stands for."""

        def surface(entry) -> bytes:
            if entry.type == entry.BYTE:
                return bytes([int(entry.piece.strip("<>"), 16)])
            if entry.type == entry.UNKNOWN:
                return self._parsed.trainer_spec.unk_surface.encode()
            return (
                b""
                if entry.type == entry.CONTROL
                else entry.piece.replace(SPACE_SYMBOL, " ").encode()
            )

        return pa.array(map(surface, self._parsed.pieces), pa.large_binary())


class _WordIdCache(dict):
    """The packed ids of words, of which a bounded number of short ones are remembered."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        self._processor = processor

    def __missing__(self, word: str) -> bytes:
        return self.of_all([word])[0]

    def of_all(self, words: list[str]) -> list[bytes]:
        found = list(map(self.get, words))
        new = [index for index, ids in enumerate(found) if ids is None]
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        encoded = self._processor.encode([words[index] for index in new], num_threads=1)
        for index, ids in zip(new, encoded, strict=True):
            found[index] = array("i", ids).tobytes()
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self[words[index]] = found[index]
        return found
