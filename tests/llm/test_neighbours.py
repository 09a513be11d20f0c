import math

import numpy as np
import pytest

from quaymark.llm import jobs, neighbours
from quaymark.llm.hamming import (
    MIN_CODES_FOR_16_BITS,
    BinaryQuantizer,
    MultiIndexHashTables,
)
from quaymark.llm.neighbours import VectorIndex
from tests.llm.support import with_clashing_columns
from tests.support import as_multiset, frame, sample_data_dir

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results_df, vectors, k):
    """Return the mean recall@k, asserting that every score equals the inner product."""
    neighbours_by_query = {}
    for query_id, rank, vec_id, score in sorted(results_df.collect()):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-9)
        neighbours_by_query.setdefault(query_id, []).append(vec_id)
        assert rank == len(neighbours_by_query[query_id])
    recalls = []
    for query_id, neighbour_ids in neighbours_by_query.items():
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-vectors @ vectors[query_id])
            if vec_id != query_id
        ]
        assert len(neighbour_ids) == k
        recalls.append(len(set(neighbour_ids) & set(exact_ranking[:k])) / k)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark):
    data_dir = sample_data_dir("sf0.1")
    rows = jobs.read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert recall(jobs.find_nearest_embeddings(spark, data_dir), vectors, 20) >= 0.95


@pytest.mark.parametrize("dimension", [3, 200])
def test_recall_across_shards_with_clusters_and_unequal_norms(spark, dimension):
    rng = np.random.default_rng(0)
    centroids = rng.normal(1, 1, (8, dimension))[rng.integers(8, size=1500)]
    scaled = (centroids + rng.normal(0, 0.7, centroids.shape)) * rng.lognormal(
        0, 0.5, (1500, 1)
    )
    vectors = scaled.astype(np.float32).astype(float)
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, max_training_rows=300)
    results_df = index.search(
        vectors_df.where("vec_id % 50 = 0"), queries_per_block=16, rows_per_shard=600
    )
    assert index.size == 1500
    assert recall(results_df, vectors, 10) >= 0.95


def test_later_shards_prune_candidates_below_current_top_k(spark, monkeypatch):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(4000, 16))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    candidate_counts = []
    original_ranked = neighbours._ranked

    def ranked_spy(candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_ranked(candidates_df, k)

    monkeypatch.setattr(neighbours, "_ranked", ranked_spy)
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 100 = 0"), rows_per_shard=63
    )
    unpruned_count = 64 * 40 * 10
    assert recall(results_df, vectors, 10) >= 0.95
    assert sum(candidate_counts) < unpruned_count / 3


def test_ties_across_shards_are_broken_by_smallest_key(spark):
    duplicates_df = frame(
        spark, VECTOR_SCHEMA, [(vec_id, [0.1, 0.7]) for vec_id in [*range(60), 59]]
    )
    results_df = VectorIndex.build(duplicates_df).search(
        duplicates_df.where("vec_id = 59"), k=4, rows_per_shard=6
    )
    assert as_multiset(results_df.select("rank", "vec_id")) == as_multiset(
        enumerate(range(4), 1)
    )


@pytest.mark.parametrize("size", [3000, MIN_CODES_FOR_16_BITS])
def test_probing_retrieves_exactly_the_codes_within_each_radius(size):
    rng = np.random.default_rng(0)
    bits = rng.random((size, 128)) < np.linspace(0, 1, size)[:, None]
    codes = np.packbits(bits, axis=1).view(np.uint64)
    expected_distances = (bits != bits[40]).sum(axis=1)
    retrieved_ids = []
    for radius, row_ids, actual_distances in MultiIndexHashTables(
        codes
    ).widening_search(codes[40]):
        assert (actual_distances == expected_distances[row_ids]).all()
        retrieved_ids += row_ids.tolist()
        assert (
            sorted(retrieved_ids)
            == np.flatnonzero(expected_distances <= radius).tolist()
        )
    assert len(retrieved_ids) == size


@pytest.mark.parametrize("size", [0, 40, 3000, 50_000])
@pytest.mark.parametrize("words", [1, 2])
def test_probing_retrieves_all_codes_within_max_radius(size, words):
    rng = np.random.default_rng(0)
    bits = (
        rng.random((size, 64 * words)) < np.linspace(0, 5, size).clip(max=0.5)[:, None]
    )
    tables = MultiIndexHashTables(np.packbits(bits, axis=1).view(np.uint64))
    distances = bits.sum(axis=1)
    for max_radius in np.arange(-0.5, 35 * words):
        steps = tables.widening_search(np.zeros(words, np.uint64), max_radius.item)
        retrieved_ids = [
            row_id for _, row_ids, _ in steps for row_id in row_ids.tolist()
        ]
        assert sorted(retrieved_ids) == np.flatnonzero(distances <= max_radius).tolist()


def test_large_radius_search_uses_far_fewer_probes_than_codes(monkeypatch):
    codes = np.random.default_rng(0).integers(2**64, size=(50_000, 2), dtype=np.uint64)
    tables = MultiIndexHashTables(codes)
    probe_counts = []
    original_postings = tables._postings

    def postings_spy(keys):
        probe_counts.append(len(keys))
        return original_postings(keys)

    monkeypatch.setattr(tables, "_postings", postings_spy)
    assert sum(
        len(row_ids) for _, row_ids, _ in tables.widening_search(codes[0])
    ) == len(codes)
    assert 0 < sum(probe_counts) < len(codes) / 4


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = rng.normal(rng.normal(0, 1, (20, 64))[rng.integers(20, size=500)], 0.2)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    learned_rotation, random_rotation = (
        BinaryQuantizer.fit(vectors, 1.0, 64).rotation
        for vectors in (sample, sample[:0])
    )
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(64))
    assert (
        np.abs(sample @ learned_rotation[:-1]).mean()
        > 1.1 * np.abs(sample @ random_rotation[:-1]).mean()
    )


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0] * 3,
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = with_clashing_columns(frame(spark, VECTOR_SCHEMA, rows))
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id >= 10"), k=20
    )
    assert as_multiset(results_df) == as_multiset(
        [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)]
    )


@pytest.mark.parametrize(
    ("kind", "number"), [("float", np.float32), ("double", np.float64)]
)
def test_preserves_element_type_and_scores_in_double_precision(spark, kind, number):
    query, neighbour = np.array([[0.1, 3e20], [7e20, 0.3]], number).tolist()
    vectors_df = frame(
        spark, f"vec_id bigint, embedding array<{kind}>", [(0, query), (1, neighbour)]
    )
    index = VectorIndex.build(vectors_df)
    results_df = index.search(vectors_df.where("vec_id = 0"))
    assert dict(index.rows.dtypes)["vector"] == f"array<{kind}>"
    assert as_multiset(results_df) == as_multiset(
        [(0, 1, 1, query[0] * neighbour[0] + query[1] * neighbour[1])]
    )


def test_handles_duplicate_keys_and_ties_at_rank_k(spark):
    top_rows = [(7, [3.0, 0.0])] * 5 + [(7, [2.5, 0.0]), (None, [9.0, 0.0]), (1, None)]
    tied_rows = [(9, [2.0, 0.0]), (4, [2.0, 0.5]), (2, [2.0, -0.5]), (2, [1.0, 0.0])]
    vectors_df = frame(
        spark, VECTOR_SCHEMA, [(0, [1.0, 0.0])] * 2 + top_rows + tied_rows
    )
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0"), k=3, margin=4
    )
    assert as_multiset(results_df) == as_multiset(
        [(0, 1, 7, 3.0), (0, 2, 2, 2.0), (0, 3, 4, 2.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    vectors_df = frame(spark, VECTOR_SCHEMA, rows)
    assert VectorIndex.build(vectors_df).search(vectors_df).collect() == []
