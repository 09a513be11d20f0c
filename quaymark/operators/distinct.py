"""Skew-aware distinct values per key, shuffling most rows only once.

Rows of a non-skewed key are sorted within one partition, which makes duplicates adjacent; larger
tables use more partitions. Any hot keys need a second scan and are distributed across all
partitions by value. The sample that detects them affects only partitioning, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_distinct, isnotnull, lag

from quaymark.functions.rows import all_not_null
from quaymark.operators.skew import (
    skew_join,
    with_size_stats,
    estimate_tasks_and_hot_keys,
)


def distinct_key_value_pairs(
    df: DataFrame, key_col: str, value_col: str, reference_df: DataFrame
) -> DataFrame:
    """Return the distinct non-null (`key_col`, `value_col`) pairs with a key in `reference_df`."""
    pairs_df = df.select(key_col, value_col).where(all_not_null([key_col, value_col]))
    keys_df = reference_df.select(key_col).distinct()
    num_partitions, hot_keys = estimate_tasks_and_hot_keys(pairs_df, key_col)
    is_hot = col(key_col).isin(hot_keys)
    non_skewed_df = (
        pairs_df.where(~is_hot)
        .repartition(num_partitions, key_col)
        .withColumn("_first", _is_first_occurrence(key_col, value_col))
        .where("_first")
        .drop("_first")
    )
    # Hot keys are already filtered out, so the join reuses the window's partitioning and order.
    matched_df = skew_join(
        non_skewed_df,
        keys_df.repartition(num_partitions, key_col),
        [key_col],
        "inner",
        keys_from=pairs_df.limit(0),
    )
    if not hot_keys:
        return matched_df
    skewed_df = skew_join(
        pairs_df.where(is_hot),
        with_size_stats(keys_df.where(is_hot)),
        [key_col],
        "left_semi",
    )
    return matched_df.union(skewed_df.distinct())


def partial_distinct_counts(df: DataFrame, key_col: str, **columns: str) -> DataFrame:
    """Return partial counts summing to each column's non-null distinct count per non-null key."""
    df = df.where(isnotnull(key_col))
    num_partitions, hot_keys = estimate_tasks_and_hot_keys(df, key_col)
    is_hot = col(key_col).isin(hot_keys)
    first_occurrence_flags = [
        _is_first_occurrence(key_col, column).cast("bigint").alias(name)
        for name, column in columns.items()
    ]
    non_skewed_df = (
        df.where(~is_hot)
        .repartition(num_partitions, key_col)
        .select(key_col, *first_occurrence_flags)
    )
    if not hot_keys:
        return non_skewed_df
    distinct_counts = [
        count_distinct(column).alias(name) for name, column in columns.items()
    ]
    return non_skewed_df.union(df.where(is_hot).groupBy(key_col).agg(*distinct_counts))


def _is_first_occurrence(key_col: str, value_col: str) -> Column:
    """Flag exactly one row for each distinct non-null value within a key."""
    previous_value = lag(value_col).over(Window.partitionBy(key_col).orderBy(value_col))
    return isnotnull(value_col) & ~previous_value.eqNullSafe(col(value_col))
