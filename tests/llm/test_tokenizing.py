from functools import cache, reduce
from itertools import pairwise, product

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from quaymark.llm import jobs, lattice
from quaymark.llm.pieces import Vocabulary
from quaymark.llm.tokenizing import decode, encode_documents
from tests.llm.support import make_documents, random_prose, with_clashing_columns
from tests.support import as_multiset, frame, sample_data_dir

TEXT_FRAGMENTS = [
    "a",
    "aaaa",
    " ",
    "     ",
    "the",
    "tion",
    "inter",
    "=",
    "====",
    "\n",
    "é",
    "漢",
    "🎬",
    "7",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@cache
def bpe():
    return Vocabulary.load()


@cache
def unigram():
    """Build a unigram vocabulary from the BPE pieces, with synthetic scores."""
    model = model_format.ModelProto.FromString(bpe().model)
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id * 7919 % 1024 / 128
    return Vocabulary(model.SerializeToString())


@cache
def library(vocabulary):
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)


def tokenize_in_chunks(vocabulary, text, chunk_chars):
    chunks = lattice.split_into_chunks(
        vocabulary, vocabulary.normalize(text), chunk_chars
    )
    states = lattice.find_best_states(
        [lattice.transfer_matrix(vocabulary, chunk) for chunk in chunks]
    )
    return lattice.backtrace(vocabulary, chunks, pairwise(states)).flatten().to_pylist()


@settings(deadline=None, max_examples=150)
@given(TEXTS, st.integers(1, 40))
def test_chunked_bpe_matches_sentencepiece(text, chunk_chars):
    assert tokenize_in_chunks(bpe(), text, chunk_chars) == library(bpe()).encode(text)


@settings(deadline=None, max_examples=100)
@given(TEXTS, st.integers(1, 40))
def test_chunked_unigram_finds_most_likely_path(text, chunk_chars):
    reference = library(unigram())
    ids = tokenize_in_chunks(unigram(), text, chunk_chars)
    assert reference.decode(ids) == text
    assert sum(map(reference.get_score, ids)) == sum(
        map(reference.get_score, reference.encode(text))
    )


@pytest.mark.parametrize("length", range(1, 7))
def test_best_states_match_brute_force_score(length):
    rng = np.random.default_rng(length)
    shapes = list(pairwise([1, *rng.integers(1, 4, length)]))
    matrices = [rng.integers(0, 9, shape).astype(float) for shape in shapes]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, pairwise(states), strict=True)
        )

    best_score = max(
        map(score_path, product([0], *[range(width) for _, width in shapes]))
    )
    assert (
        score_path(lattice.find_best_states(matrices))
        == best_score
        == reduce(lattice.max_plus, matrices).max()
    )


@pytest.mark.parametrize("chunk_chars", [50, 32_768])
def test_encode_decode_round_trips_every_row(spark, chunk_chars):
    texts = [
        None,
        "",
        " ",
        "<s> \x00\t🎬",
        "a" * 700,
        " " * 130 + "x",
        random_prose(0, 20_000),
    ]
    rows = [
        *enumerate(texts),
        (6, texts[6]),
        (6, random_prose(1, 99)),
        (None, random_prose(2, 99)),
    ]
    documents = with_clashing_columns(frame(spark, "doc_id bigint, text string", rows))
    encoded_df = encode_documents(documents, bpe(), chunk_chars=chunk_chars)

    assert encoded_df.columns == [*documents.drop("text").columns, "token_ids"]
    actual = encoded_df.select(
        "doc_id", "token_ids", decode("token_ids", bpe()), "chunk"
    ).collect()
    assert as_multiset(
        (doc_id, tuple(ids), *rest) for doc_id, ids, *rest in actual
    ) == as_multiset(
        (doc_id, tuple(library(bpe()).encode(text or "")), text or "", "extra chunk")
        for doc_id, text in rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    df = frame(
        spark, "ids array<int>", [None, [], [1, 2], [28708, None, -1, 10**6], [258]]
    )
    texts = [row[0] for row in df.select(decode("ids", bpe())).collect()]
    assert texts == ["", "", "", "a" + " \u2047 " * 3, "\ufffd"]


def test_empty_input_returns_no_token_ids(spark):
    assert encode_documents(make_documents(spark, []), bpe()).collect() == []


def test_sample_corpus_round_trips(spark):
    assert as_multiset(
        jobs.check_token_round_trips(spark, sample_data_dir("sf0.01")).select(
            "round_trip"
        )
    ) == {True: 1000}


def test_rejects_model_without_byte_fallback(tmp_path):
    model = model_format.ModelProto.FromString(bpe().model)
    model.trainer_spec.byte_fallback = False
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary.load(tmp_path / "lossy.model")
