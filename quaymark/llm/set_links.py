"""Exact Jaccard similarity joins that avoid enumerating all pairs in a large group of sets.

Each set is a row of `node` and `shingles`. In a large group, each set's shingles are ordered by
ascending frequency. Two sets can match only if enough shingles follow their rarest shared shingle
in both. These are the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). Shared boilerplate sorts last, so it generates no candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    row_number,
    size,
    struct,
)

from quaymark.operators.skew import skew_join
from quaymark.sources.scratch import materialize


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose Jaccard similarity is at least `threshold`.

    Compares the full sets using exact integer arithmetic.
    """
    ordered_cols = (
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    pairs = materialize(pairs.select(*ordered_cols).distinct())
    sets = sets.select("node", "shingles")
    with_other_set = skew_join(
        pairs, sets.toDF("other", "other_shingles"), ["other"], "inner"
    )
    joined_df = skew_join(with_other_set, sets, ["node"], "inner", keys_from=pairs)

    overlap = size(array_intersect("shingles", "other_shingles")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("other_shingles")
    numer, denom = threshold.as_integer_ratio()
    return joined_df.where(overlap * (numer + denom) >= total_size * numer).select(
        "node", "other"
    )


@dataclass(frozen=True)
class PrefixIndex:
    """Inverted index of each set's rarest shingles, as (`shingle`, `node`, `size`, `reach`) rows.

    `reach` is the maximum size of a matching set, assuming this shingle is the rarest one that the
    two sets share.
    """

    postings: DataFrame

    @classmethod
    def of(cls, sets: DataFrame, threshold: Fraction) -> PrefixIndex:
        exploded_df = sets.select("node", "size", explode("shingles").alias("shingle"))
        counts_df = (
            exploded_df.groupBy("shingle")
            .agg(count("*").alias("uses"))
            .where("uses > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "shingle")
        ranked_df = skew_join(exploded_df, counts_df, ["shingle"], "inner").withColumn(
            "left", row_number().over(frequency_window).cast("bigint")
        )
        numer, denom = threshold.as_integer_ratio()
        max_match_size = expr(f"left * {numer + denom} DIV {numer} - size")
        prefixes = ranked_df.where(col("left") * denom >= col("size") * numer)
        return cls(
            materialize(
                prefixes.select(
                    "shingle", "node", "size", max_match_size.alias("reach")
                )
            )
        )

    def hub_pairs(self) -> DataFrame:
        """Pair each set with the hub of each of its shingles, giving at most one pair per posting.

        The hub is the most representative set containing the shingle. It has the fewest rarer
        shingles, so in a cluster of near-duplicates it is the original.
        """
        slack = (col("reach") / col("size")).alias("slack")
        hub_expr = F.max(struct(slack, "node", "size", "reach")).alias("hub")
        hubs = self.postings.groupBy("shingle").agg(hub_expr)
        return (
            skew_join(self.postings, hubs, ["shingle"], "inner")
            .where("node != hub.node AND size <= hub.reach AND hub.size <= reach")
            .select("node", col("hub.node").alias("other"))
        )

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different connected components in `roots`.

        Each posting is checked against one summary per component, then joined only to members of
        the other components that pass the size filter. Already connected sets are never paired.
        """
        with_roots = materialize(
            skew_join(self.postings, roots, ["node"]).withColumn(
                "root", coalesce("root", "node")
            )
        )
        # The smaller set in a matching pair must have a `reach` of at least its own size.
        smaller_df = with_roots.where("reach >= size").select(
            "shingle", "root", "node", "size", "reach"
        )
        smaller_df = smaller_df.toDF(
            "shingle", "other_root", "other", "other_size", "other_reach"
        )
        summaries = smaller_df.groupBy("shingle", "other_root").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_reach").alias("other_reach"),
        )
        probes = (
            skew_join(with_roots, summaries, ["shingle"], "inner")
            .where((col("root") != col("other_root")) & _passes_size_filter())
            .drop("other_size", "other_reach")
        )
        candidates_df = skew_join(
            smaller_df, probes, ["shingle", "other_root"], "inner"
        )
        return candidates_df.where(_passes_size_filter()).select("node", "other")


def _passes_size_filter() -> Column:
    return expr("other_size <= least(size, reach) AND size <= other_reach")
