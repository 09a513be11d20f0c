"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document has a deterministic sampling hash. A mix includes each source for a whole number of
epochs, plus one more copy of the documents whose hash is below a per-source threshold. The
threshold comes from a histogram of sizes by hash bucket, and only the bucket containing it is
subdivided. Hashes are stable, so the mix for a smaller budget is a subset of that for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    xxhash64,
)

from quaymark.functions.frames import union_all
from quaymark.functions.rows import total
from quaymark.llm.frames import join_lookup
from quaymark.operators.skew import skew_join
from quaymark.sources.scratch import materialize

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan: `source_size`, `target`, `epochs` and `threshold` per budget and source."""

    thresholds: DataFrame
    budgets: tuple[float, ...]
    key: str
    source: str
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        key: str = "doc_id",
        source: str = "source",
        size: str = "size",
        seed: int = 0,
    ) -> MixPlan:
        """Plan one mix per budget, where each budget is a fraction of the total corpus size.

        `sizes` holds each document's key, source and size. It is scanned once per histogram, so
        pass a materialized table. `weights` holds the source and its `weight`. Each target is
        capped at `max_epochs` times the source size, and the excess is redistributed to the other
        sources by weight. Documents are never split, so a source can miss its target by at most
        half of one document.

        A null source is treated as a regular source, and a null size as 0. A source with zero size
        or no positive weight contributes nothing; multiple weights for a source are summed. Rows
        with the same key, including null, all count and are included or excluded together. Other
        columns are ignored.
        """
        budgets = tuple(dict.fromkeys(map(float, budgets)))
        if not budgets or min(budgets) < 0 or max_epochs < 1:
            raise ValueError(
                "give at least one budget, none below 0, and max_epochs of 1 or more"
            )
        hashed_docs = sizes.select(
            col(source).alias("source"),
            col(size).alias("size"),
            _sampling_hash(key, seed).alias("place"),
        )
        sources = materialize(
            _source_sizes_and_weights(hashed_docs, weights.select(source, "weight"))
        )
        targets = union_all(
            _allocate_budget(sources, budget, max_epochs) for budget in budgets
        )

        remainder = try_mod("target", "source_size")
        epochs = F.round(try_divide(col("target") - remainder, "source_size")).cast(
            "int"
        )
        sample_sizes = targets.select(
            "budget", "source", remainder.alias("wanted")
        ).where("wanted > 0")
        sample_thresholds = _find_sampling_thresholds(
            hashed_docs.where("size > 0"), sample_sizes
        )
        thresholds = skew_join(
            targets, sample_thresholds, ["budget", "source"], nulls_match=True
        )
        thresholds = thresholds.withColumn("epochs", epochs).fillna(
            0, ["epochs", "threshold"]
        )
        return cls(materialize(thresholds), budgets, key, source, seed)

    def with_copies(
        self, documents: DataFrame, budget: float | None = None
    ) -> DataFrame:
        """Add each row's number of `copies` in the mix, along with `source_size` and `target`.

        `budget` defaults to the first planned budget. Existing columns with those three names are
        replaced. Sources missing from the plan get 0 copies. Empty input returns no rows.
        """
        source_plan = self._at(budget).select(
            "source",
            "source_size",
            "target",
            struct("epochs", "threshold").alias("copies"),
        )
        is_sampled = _sampling_hash(self.key, self.seed) < col("copies.threshold")
        copies = coalesce(col("copies.epochs") + is_sampled.cast("int"), lit(0))
        return join_lookup(documents, col(self.source), source_plan).withColumn(
            "copies", copies
        )

    def take(self, documents: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the mix, with each row emitted once per planned copy and its columns unchanged."""
        packed = documents.select(self.key, self.source, struct("*").alias("_row"))
        copies = array_repeat("_row", col("copies"))
        return self.with_copies(packed, budget).select(inline(copies))

    def _at(self, budget: float | None) -> DataFrame:
        budget = self.budgets[0] if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"the budget {budget} is not among the planned {self.budgets}"
            )
        return self.thresholds.where(col("budget") == budget)


def _sampling_hash(key: str, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - SAMPLING_HASH_BITS)


def _source_sizes_and_weights(hashed_docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate the total `source_size` and `weight` for each `source`."""
    combined = hashed_docs.unionByName(
        weights.toDF("source", "weight"), allowMissingColumns=True
    )
    return combined.groupBy("source").agg(
        total("size", col("size") > 0).alias("source_size"),
        total("weight", col("weight") > 0).cast("double").alias("weight"),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate a budget by weight, iteratively redistributing the excess from capped sources."""
    weight = col("weight")
    size_cap = col("source_size") * max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (size_cap <= weight * size_per_weight)
        corpus_size, capped_size, uncapped_weight = sources.agg(
            total("source_size"), total(size_cap, is_capped), total(weight, ~is_capped)
        ).first()
        next_size_per_weight = (
            (budget * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = least(size_cap.cast("double"), weight * size_per_weight)
    return sources.select(
        lit(budget).alias("budget"), "source", "source_size", target.alias("target")
    )


def _find_sampling_thresholds(
    hashed_docs: DataFrame, sample_sizes: DataFrame
) -> DataFrame:
    """Find the hash threshold whose sample size is closest to `wanted`, per budget and source."""
    boundaries = sample_sizes.withColumn("bucket", lit(0).cast("bigint"))
    for shift in range(SAMPLING_HASH_BITS, 0, -BUCKET_BITS):
        boundaries = materialize(_refine_boundaries(hashed_docs, boundaries, shift))
        if boundaries.where("first < last").isEmpty():
            break
    include_boundary = col("wanted") * 2 >= col("size")
    threshold = col("first") + include_boundary.cast("int")
    return boundaries.select("budget", "source", threshold.alias("threshold"))


def _refine_boundaries(
    hashed_docs: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where cumulative size crosses `wanted`.

    Each window partition is a single histogram, so it has at most 2 ** BUCKET_BITS rows.
    """
    bucketed = hashed_docs.withColumn("bucket", shiftright("place", shift))
    boundary_buckets = boundaries.select("budget", "source", "bucket", "wanted")
    histogram = (
        skew_join(
            bucketed, boundary_buckets, ["source", "bucket"], "inner", nulls_match=True
        )
        .withColumn("bucket", shiftright("place", shift - BUCKET_BITS))
        .groupBy("budget", "source", "wanted", "bucket")
        .agg(
            F.sum("size").alias("size"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    )
    remaining_size = col("wanted") - (cumulative_size - col("size"))
    return histogram.withColumn("wanted", remaining_size).where(
        "wanted >= 0 AND wanted < size"
    )
