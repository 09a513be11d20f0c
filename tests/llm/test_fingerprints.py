import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from quaymark.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
)
from tests.llm.support import (
    make_documents,
    random_prose,
    evaluate_on_texts,
    with_clashing_columns,
)
from tests.support import frame, get_physical_plan

SPARK_SEED, HIGH_BITS = 42, 2**64 - 2**32


def spark_hash(*parts):
    digest = SPARK_SEED
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest & HIGH_BITS


def reference_order_minhash(text, hasher):
    """Compute Order MinHash as published, sorting all k-mer occurrences for each permutation."""
    words = text.encode().split()
    kmer_counts = Counter()
    occurrences = []
    for position in range(max(len(words) - hasher.k, 0) + 1):
        kmer = spark_hash(*words[position : position + hasher.k])
        rank = (
            spark_hash(struct.pack("<Q", kmer), struct.pack("<i", kmer_counts[kmer]))
            >> 32
        )
        occurrences.append((rank, position, kmer))
        kmer_counts[kmer] += 1
    signature = []
    for offset in range(2**31, 2**31 + 2**32, 2**32 // hasher.coordinates):
        ranked = (
            sorted(occurrences, key=lambda entry: (entry[0] - offset) % 2**32)
            * hasher.tuple_size
        )
        min_kmers = sorted(entry[1:] for entry in ranked[: hasher.tuple_size])
        signature.append([kmer for _, kmer in min_kmers])
    return signature


def similarity_scores(spark, hasher, pairs):
    pairs_df = frame(spark, "one string, other string", pairs)
    scores_df = pairs_df.select(
        signature_similarity(hasher.signature("one"), hasher.signature("other"))
    )
    assert "Python" not in get_physical_plan(scores_df)
    return [score for (score,) in scores_df.collect()]


@pytest.mark.parametrize("hasher", [OrderMinHash(), OrderMinHash(1, 3, 16)])
def test_similarity_matches_brute_force(spark, hasher):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=length)) for length in range(60)]
    pairs = [
        (text, text[: len(text) // 2] + " d" + text[len(text) // 2 :]) for text in texts
    ]
    pairs += zip(texts, reversed(texts), strict=True)
    expected = [
        sum(
            a == b
            for a, b in zip(
                *[reference_order_minhash(text, hasher) for text in pair], strict=True
            )
        )
        for pair in pairs
    ]
    assert [
        score * hasher.coordinates for score in similarity_scores(spark, hasher, pairs)
    ] == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = random_prose(0, 2000).split()
    text = " ".join(words)
    edited_texts = [
        " ".join(w for n, w in enumerate(words) if n % interval)
        for interval in (100, 10, 3)
    ]
    candidates = [
        text,
        *edited_texts,
        random_prose(1, 2000),
        " ".join(words[1000:] + words[:1000]),
        f"{text} {text}",
    ]
    scores = similarity_scores(
        spark,
        OrderMinHash(coordinates=256),
        [(text, candidate) for candidate in candidates],
    )
    identical, light_edit, medium_edit, heavy_edit, unrelated, swapped, doubled = scores
    assert 1 == identical > light_edit > medium_edit > heavy_edit > unrelated
    assert 0.35 < swapped < 0.65 and doubled < 0.4


def test_supports_character_tokens_and_unspaced_scripts(spark):
    ideographs = "".join(map(chr, range(0x4E00, 0x4F00)))
    assert (
        similarity_scores(spark, OrderMinHash(), [(ideographs, ideographs[9:])])[0]
        > 0.7
    )
    letters = random_prose(0, 100).replace(" ", "")
    assert (
        similarity_scores(
            spark, OrderMinHash(5, unit=CHARACTER_PATTERN), [(letters, letters[9:])]
        )[0]
        > 0.7
    )


def test_edge_case_texts_have_valid_fingerprints(spark):
    long_text = random_prose(0, 100_000)
    suffix = random_prose(1, 50_000)
    texts = [
        None,
        "",
        " \n",
        "word",
        "word",
        "other",
        "a " * 100_000,
        long_text,
        long_text + suffix,
    ]
    fingerprints = evaluate_on_texts(
        spark, texts, signature_to_hex(OrderMinHash().signature("text"))
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[3] == fingerprints[4]
    )
    assert len(set(fingerprints)) == 6 and set(map(len, fingerprints)) == {64 * 8}


def test_empty_tables_and_null_signatures(spark):
    signature = OrderMinHash().signature("text")
    assert (
        with_clashing_columns(make_documents(spark, [])).select(signature).collect()
        == []
    )
    assert evaluate_on_texts(
        spark, ["a"], signature_similarity(signature, lit(None).cast("array<int>"))
    ) == [None]
