"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are quantized to binary codes with a learned rotation (Gong and Lazebnik, "Iterative
Quantization", 2011) and hash-partitioned into shards by key, so duplicate vectors do not cause
skew. Each task searches one shard for one block of queries. Shards are searched in batches of
increasing size, and each batch uses the scores from earlier ones as a lower bound. As the index
grows, most shards are therefore searched with a smaller radius and shuffle fewer result rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
)

from quaymark.llm.frames import bounded_sample
from quaymark.llm.hamming import BinaryQuantizer, MultiIndexHashTables
from quaymark.operators.skew import skew_join
from quaymark.session import get_shuffle_partitions
from quaymark.sources.scratch import materialize

COMPONENTS_PER_SHARD = 2**22
MIN_QUERIES_PER_BLOCK = 256
SHARD_BATCH_GROWTH_FACTOR = 8
SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Search index with one row of `id`, `vector` and binary `code` per valid vector."""

    rows: DataFrame
    size: int
    dimension: int
    coder: BinaryQuantizer

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        bits: int = 128,
        max_training_rows: int = 8_192,
    ) -> VectorIndex:
        """Build the index, learning the rotation from a sample of at most `max_training_rows`.

        Keys must be integers. A row is skipped if its key is null, or if its vector is null, is all
        zeros, has a null or non-finite component, or differs from the most common length. Other
        columns are ignored. If no rows are valid, the index is empty and searches return nothing.
        """
        valid_vectors = _filter_valid_vectors(vectors, key, vector)
        double_vector = col("vector").cast("array<double>")
        squared_norm = aggregate(double_vector, lit(0.0), lambda acc, x: acc + x * x)
        length_stats = valid_vectors.groupBy(F.size("vector").alias("length")).agg(
            count("*").alias("rows"), sqrt(F.max(squared_norm))
        )
        dimension, size, max_norm = length_stats.orderBy(
            desc("rows"), "length"
        ).first() or (1, 0, 1)
        valid_vectors = valid_vectors.where(F.size("vector") == dimension)

        sample = (
            bounded_sample(valid_vectors, col("id"), max_training_rows)
            .toArrow()
            .sort_by("id")
        )
        quantizer = BinaryQuantizer.fit(
            _to_float64_matrix(sample["vector"], dimension), max_norm, bits
        )

        @arrow_udf("array<bigint>")
        def encode_udf(batch: pa.Array) -> pa.Array:
            codes = quantizer.encode_rows(_to_float64_matrix(batch, dimension)).view(
                np.int64
            )
            return pa.array(codes.tolist(), pa.list_(pa.int64()))

        return cls(
            materialize(valid_vectors.withColumn("code", encode_udf("vector"))),
            size,
            dimension,
            quantizer,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        key: str = "vec_id",
        vector: str = "embedding",
        margin: float = 1.5,
        exclude_self: bool = True,
        queries_per_block: int | None = None,
        rows_per_shard: int | None = None,
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query as query_id, rank, vec_id and score.

        The Hamming radius expands until it is `margin` standard deviations beyond the expected
        distance of the current k-th best match, so a larger margin improves recall. All codes
        within the radius are retrieved and reranked by exact inner product in double precision.
        Ties are broken by the smaller key. With `exclude_self`, a query never matches its own key.

        Invalid queries, as defined in `build`, return no rows. A key duplicated in the index or in
        the queries is reported once, with its best score.
        """
        valid_queries = _filter_valid_vectors(queries, key, vector).where(
            F.size("vector") == self.dimension
        )
        rows_per_shard = rows_per_shard or max(
            COMPONENTS_PER_SHARD // self.dimension, 1
        )
        n_shards = max(math.ceil(self.size / rows_per_shard), 1)
        # The index is replicated once per query block, so use as few blocks as possible.
        n_queries = valid_queries.count()
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        blocks_for_memory = n_queries / (queries_per_block or rows_per_shard)
        searcher = _ShardSearch(self.coder, self.dimension, k, margin, exclude_self)
        sharded = self.rows.withColumn("shard", _hash_partition_id(n_shards))

        def search_batch(shard_batch: range, bounded_queries: DataFrame) -> DataFrame:
            blocks_for_cores = min(
                n_cores / len(shard_batch), n_queries / MIN_QUERIES_PER_BLOCK
            )
            n_blocks = math.ceil(max(blocks_for_memory, blocks_for_cores, 1))
            return searcher.in_tiles(sharded, shard_batch, bounded_queries, n_blocks)

        first_batch, *remaining_batches = _iter_shard_batches(n_shards)
        nearest = _ranked(
            search_batch(
                first_batch, valid_queries.withColumn("floor", lit(-math.inf))
            ),
            k,
        )
        for shard_batch in remaining_batches:
            nearest = materialize(nearest)
            min_scores = nearest.where(col("rank") == k).select("query_id", "score")
            bounded_queries = skew_join(
                valid_queries, min_scores.toDF("id", "floor"), ["id"]
            ).fillna(-math.inf, "floor")
            nearest = _ranked(
                nearest.drop("rank").union(search_batch(shard_batch, bounded_queries)),
                k,
            )
        return nearest


@dataclass(frozen=True)
class _ShardSearch:
    coder: BinaryQuantizer
    dimension: int
    k: int
    margin: float
    skip_own: bool

    def in_tiles(
        self, rows: DataFrame, shard_batch: range, queries: DataFrame, n_blocks: int
    ) -> DataFrame:
        """Cogroup each shard in the batch with each query block and search every pair."""
        n_partitions = min(
            len(shard_batch) * n_blocks, 2**15
        ) + get_shuffle_partitions(queries.sparkSession)

        def group_by_shard_block(df: DataFrame, shard: Column, block: Column):
            keyed = df.withColumns({"shard": shard, "block": block})
            return keyed.repartition(n_partitions, "shard", "block").groupBy(
                "shard", "block"
            )

        batch_rows = rows.where(col("shard").between(shard_batch[0], shard_batch[-1]))
        return (
            group_by_shard_block(
                batch_rows, col("shard"), _explode_partition_ids(range(n_blocks))
            )
            .cogroup(
                group_by_shard_block(
                    queries,
                    _explode_partition_ids(shard_batch),
                    _hash_partition_id(n_blocks),
                )
            )
            .applyInArrow(
                lambda shard, block: self.run(shard, block), SEARCH_RESULT_SCHEMA
            )
        )

    def run(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        """Return the shard's top-k matches scoring at least `floor` for each query in the block."""
        ids = shard["id"].to_numpy()
        vectors = _to_matrix(shard["vector"], self.dimension)
        tables = MultiIndexHashTables(
            _to_matrix(shard["code"], self.coder.words).view(np.uint64)
        )
        results = {"query_id": [], "vec_id": [], "score": []}
        queries = _to_float64_matrix(block["vector"], self.dimension)
        query_ids = block["id"].to_pylist()
        min_scores = block["floor"].to_pylist()
        for query_id, query, min_score in zip(
            query_ids, queries, min_scores, strict=True
        ):
            best_ids, scores = self._nearest(
                query_id, query, min_score, tables, ids, vectors
            )
            results["query_id"] += [query_id] * len(scores)
            results["vec_id"] += best_ids.tolist()
            results["score"] += scores.tolist()
        fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table(results, pa.schema(fields))

    def _nearest(
        self,
        query_id: int,
        query: np.ndarray,
        min_score: float,
        tables: MultiIndexHashTables,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        best_ids, scores = ids[:0], np.zeros(0)
        radius = self.coder.radius(query, min_score, self.margin)
        for _, rows, _ in tables.widening_search(
            self.coder.encode_query(query), lambda: radius
        ):
            if self.skip_own:
                rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, this rounds equal vectors identically at any row position.
            products = vectors.take(rows, axis=0).astype(np.float64, copy=False)
            products *= query
            candidate_scores = products.sum(axis=1)
            meets_min_score = candidate_scores >= min_score
            if not meets_min_score.any():
                continue
            scores = np.append(scores, candidate_scores[meets_min_score])
            best_ids, scores = _top_k(
                np.append(best_ids, ids[rows[meets_min_score]]), scores, self.k
            )
            if len(scores) == self.k:
                min_score = scores[-1]
                radius = self.coder.radius(query, min_score, self.margin)
        return best_ids, scores


def _iter_shard_batches(n_shards: int) -> Iterator[range]:
    """Yield ranges covering all shard IDs, starting with a single shard.

    Each later batch multiplies the total number of shards covered by SHARD_BATCH_GROWTH_FACTOR.
    """
    start, stop = 0, 1
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start = stop
        stop = stop * SHARD_BATCH_GROWTH_FACTOR


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct IDs and their scores, best first, breaking ties by smaller ID."""
    order = np.lexsort((ids, -scores))
    _, first_indices = np.unique(ids[order], return_index=True)
    top_indices = order[np.sort(first_indices)[:k]]
    return ids[top_indices], scores[top_indices]


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    # Float vectors are stored and shuffled as is, and cast to double only for multiplication.
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(-1, width)


def _to_float64_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    return _to_matrix(list_array, width).astype(np.float64, copy=False)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(F.hash("id"), lit(n_partitions))


def _explode_partition_ids(partition_ids: range) -> Column:
    return explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1])))
