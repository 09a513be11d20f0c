"""Detect spelling variants and near-duplicate strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from quaymark.functions.text import normalize_text, is_blank, is_one_edit_apart
from quaymark.operators.skew import skew_join, with_size_stats
from quaymark.sources.scratch import materialize

NO_DELETION = 0


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return spellings that differ only in case or surrounding spaces, with their `preferred` form.

    The most frequent spelling is preferred, with ties going to the first in sort order. Any other
    columns in `df` act as grouping keys, and values are only compared within a group.
    """
    scope_columns = [name for name in df.columns if name != column]
    group_keys = [*scope_columns, "folded"]
    spellings_df = with_size_stats(
        df.where(~is_blank(column))
        .groupBy(*scope_columns, col(column).alias("spelling"))
        .agg(count("*").alias("row_count"))
        .select(
            *scope_columns,
            "spelling",
            normalize_text("spelling").alias("folded"),
            "row_count",
        )
    )
    most_frequent = F.min(struct(-col("row_count"), "spelling"))["spelling"]
    variant_groups_df = (
        spellings_df.groupBy(*group_keys)
        .agg(most_frequent.alias("preferred"), count("*").alias("spellings"))
        .where("spellings > 1")
        .drop("spellings")
    )
    return skew_join(spellings_df, variant_groups_df, group_keys, "inner")


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Find all pairs of normalized strings with a Levenshtein distance of 1.

    Returns `text_a` < `text_b` and the row count of each. Two distinct strings differ by a
    substitution if and only if deleting the same position makes them equal, and by an insertion if
    and only if a deletion from one gives the other. Joining on deletion variants therefore yields
    only true pairs, however many strings share a prefix or suffix. Hashes are shuffled instead of
    the strings, and each candidate pair is verified against the strings themselves.
    """
    texts_df = materialize(
        df.groupBy(normalize_text(column).alias("text"))
        .agg(count("*").alias("rows"))
        .where(col("text") != "")
        .withColumn("id", xxhash64("text"))
    )
    variants_df = materialize(_shared_deletion_variants(texts_df))
    left_df = variants_df.withColumnRenamed("id", "id_a").where(
        col("deleted") != NO_DELETION
    )
    right_df = variants_df.withColumnRenamed("id", "id_b")
    substitutions_df = left_df.join(right_df, ["variant", "deleted"]).where(
        "id_a < id_b"
    )
    insertions_df = left_df.join(
        right_df.where(col("deleted") == NO_DELETION).drop("deleted"), "variant"
    )
    pairs_df = (
        substitutions_df.unionByName(insertions_df).select("id_a", "id_b").distinct()
    )

    for side in "ab":
        text_struct = struct("text", "rows").alias(side)
        pairs_df = pairs_df.join(
            texts_df.select(col("id").alias(f"id_{side}"), text_struct), f"id_{side}"
        )
    lesser = least("a", "b")
    greater = greatest("a", "b")
    return pairs_df.where(is_one_edit_apart("a.text", "b.text")).select(
        lesser["text"].alias("text_a"),
        greater["text"].alias("text_b"),
        lesser["rows"].alias("rows_a"),
        greater["rows"].alias("rows_b"),
    )


def _shared_deletion_variants(texts_df: DataFrame) -> DataFrame:
    """Hash each string and its single-character deletions, keeping variants shared across strings.

    The number of strings per variant is bounded by the variant length times the alphabet size,
    regardless of table size.
    """
    text, position = col("text"), col("deleted")
    variant = concat(left(text, position - 1), substr(text, position + 1))
    variant_window = Window.partitionBy("variant")
    return (
        texts_df.select(
            "id",
            text,
            explode(sequence(lit(NO_DELETION), length(text))).alias("deleted"),
        )
        .select("id", position, xxhash64(variant).alias("variant"))
        .withColumn(
            "shared",
            F.min("id").over(variant_window) < F.max("id").over(variant_window),
        )
        .where("shared")
        .drop("shared")
    )
