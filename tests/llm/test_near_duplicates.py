import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quaymark.llm import frames, jobs
from quaymark.llm.minhash import UNIVERSE_SIZE, CirculantMinHash, shingle_hashes
from quaymark.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from quaymark.llm.set_links import PrefixIndex
from quaymark.rental.project import load_equivalent_sql
from tests.llm.support import make_documents, random_prose, with_clashing_columns
from tests.support import assert_matches_sql, as_multiset, frame, sample_data_dir

SHINGLE_SET_SCHEMA = "node bigint, size bigint, shingles array<bigint>"


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted = rng.randint(0, 1)
        n_inserted = rng.randint(0, 1)
        words[position : position + n_deleted] = rng.choices(
            ["x", "y", f"z{seed}"], k=n_inserted
        )
    return " ".join(words)


def brute_force_clusters(texts, threshold):
    def get_shingles(text):
        words = text.split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingle_sets, component_ids = list(map(get_shingles, texts)), list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if len(shingle_sets[i] & shingle_sets[j]) >= threshold * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(component_ids)
    ]


def test_sample_corpus_groups_match_equivalent_sql(spark):
    job = jobs.near_duplicate_groups
    data_dir = sample_data_dir("sf0.01")
    assert_matches_sql(job(spark, data_dir), load_equivalent_sql(job), data_dir)


def test_large_clusters_transitive_chains_and_shared_passages_match_brute_force(
    spark, as_if_large
):
    original = random_prose(0, 150)
    passage = random_prose(1, 80)
    texts = [apply_random_edits(original, 1 + seed % 6, seed) for seed in range(150)]
    texts += [f"{passage} {random_prose(seed, seed % 25)}" for seed in range(2, 80)]
    texts += [numbered_words(start, start + 100) for start in range(0, 150, 6)]
    random.Random(0).shuffle(texts)
    groups_df = group_near_duplicates(make_documents(spark, texts), 0.85)
    assert as_multiset(groups_df) == as_multiset(
        brute_force_clusters(texts, Fraction(85, 100))
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_prose(0, 100_000)
    cases = [
        (1, numbered_words(0, 24), 20, 1),
        (2, numbered_words(0, 20), 16, 1),
        (3, numbered_words(100, 124), 20, 3),
        (4, numbered_words(100, 119), 15, 4),
        (5, None, 0, 5),
        (6, " \t\n", 0, 6),
        (7, "Two  WORDS", 1, 7),
        (8, "two\x0bwords", 1, 7),
        (8, "two\x0bwords", 1, 7),
        (9, "two\u00a0words", 1, 9),
        (10, "É", 1, 10),
        (11, "é", 1, 11),
        (None, "two words", 1, None),
        (-12, long_text, 99_996, -12),
        (13, long_text + " more", 99_997, -12),
    ]
    documents_df = frame(
        spark, "doc_id bigint, text string", [case[:2] for case in cases]
    )
    assert as_multiset(
        group_near_duplicates(with_clashing_columns(documents_df), 0.8)
    ) == as_multiset(
        (doc_id, n_shingles, root, doc_id == root)
        for doc_id, _, n_shingles, root in cases
    )


@pytest.mark.parametrize("broadcast_keys", [frames.MAX_BROADCAST_KEYS, 0])
def test_deduplication_keeps_one_unchanged_document_per_group(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    text = random_prose(0, 200)
    rows = [
        (3, text),
        (1, text + " end"),
        (2, text),
        (4, None),
        (5, None),
        (None, text),
    ]
    documents_df = with_clashing_columns(
        frame(spark, "doc_id bigint, text string", rows)
    )
    expected_df = documents_df.where("doc_id IS NULL OR doc_id NOT IN (2, 3)")
    duplicated_df = documents_df.union(documents_df.where("doc_id < 3"))
    assert as_multiset(drop_near_duplicates(duplicated_df)) == as_multiset(expected_df)


def test_empty_input_returns_no_documents(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_near_duplicate_cluster_generates_few_candidate_pairs_per_node(spark):
    def make_near_duplicate(node):
        n_unique = node % 15
        return (
            node,
            100,
            [*range(n_unique, 100), *range(1000 * node, 1000 * node + n_unique)],
        )

    index = PrefixIndex.of(
        frame(spark, SHINGLE_SET_SCHEMA, map(make_near_duplicate, range(1, 600))),
        Fraction(85, 100),
    )
    assert index.hub_pairs().distinct().count() < 4 * 600
    component_rows = [(node, 1) for node in range(2, 600) if node % 15 <= 8]
    assert (
        index.pairs_across(
            frame(spark, "node bigint, root bigint", component_rows)
        ).count()
        == 0
    )


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(width=1, bands=100, rows=10)
    initial_perm, shifted_perms = minhash._permutations
    base_perm = shifted_perms[:, 0]
    assert (np.sort(initial_perm) == np.sort(base_perm)).all() and len(
        set(base_perm.tolist())
    ) == UNIVERSE_SIZE

    left_hashes, right_hashes = (
        shingle_hashes(numbered_words(*bounds).encode(), 1)
        for bounds in [(0, 3000), (1000, 4000)]
    )
    signature = minhash.signature(left_hashes)
    for shift in (0, 1, 999):
        assert (
            signature[shift]
            == np.roll(base_perm, -shift)[
                initial_perm[left_hashes % UNIVERSE_SIZE]
            ].min()
        )
    assert np.mean(signature == minhash.signature(right_hashes)) == pytest.approx(
        0.5, abs=0.05
    )


@pytest.mark.parametrize("threshold", [0.2, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_false_negative_bound(threshold):
    minhash = CirculantMinHash.for_threshold(threshold, 5, 1e-6)
    assert (1 - threshold**minhash.rows) ** minhash.bands <= 1e-6
