"""Find rows and values that violate data quality rules. An empty result means the rule passes.

Null handling differs between otherwise similar checks, so each function documents its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from quaymark.functions.rows import all_not_null, is_violated, true_flag_names
from quaymark.operators.skew import skew_join, with_size_stats


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], ignore_nulls: bool = False
) -> DataFrame:
    """Return duplicate values with their `row_count`. Nulls compare equal unless ignored."""
    if ignore_nulls:
        df = df.where(all_not_null(columns))
    return (
        df.groupBy(*columns).agg(count("*").alias("row_count")).where("row_count > 1")
    )


def find_unmatched_rows(
    df: DataFrame,
    columns: Sequence[str],
    reference_df: DataFrame,
    ignore_nulls: bool = True,
) -> DataFrame:
    """Return rows whose `columns` have no match in `reference_df`, matching columns by position.

    Nulls and duplicates in `reference_df` do not affect the result. A null in `columns` never
    matches, so such rows are returned unless `ignore_nulls` is set.
    """
    if ignore_nulls:
        df = df.where(all_not_null(columns))
    return skew_join(df, reference_df.toDF(*columns).distinct(), columns, "left_anti")


def filter_not_in(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Filter with SQL `NOT IN` semantics, without broadcasting `reference_df` as Spark would.

    If `reference_df` is empty, all rows are returned, including those where `column` is null. If
    it contains a null, no rows are returned.
    """
    row_count, non_null_count = reference_df.agg(
        count("*"), count(reference_df.columns[0])
    ).first()
    if row_count == 0:
        return df
    if non_null_count < row_count:
        return df.where(lit(False))
    return find_unmatched_rows(df, [column], reference_df)


def find_rule_violations(df: DataFrame, condition: str | Column) -> DataFrame:
    """Return rows where the validity `condition` evaluates to false or null."""
    return df.where(is_violated(condition))


def find_groups_with_duplicates(
    df: DataFrame, group_key: str, column: str
) -> DataFrame:
    """Return groups with non-null duplicates in `column`, with `entries` and `distinct_members`."""
    counts_df = df.groupBy(group_key).agg(
        count(column).alias("entries"), count_distinct(column).alias("distinct_members")
    )
    return counts_df.where("entries > distinct_members")


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return `row_count`, distinct `versions` and `differing_columns` per duplicate non-null key.

    Duplicates are detected using only the key column, and only rows with those keys are compared.
    """
    non_key_columns = [name for name in df.columns if name != key]
    duplicates_df = with_size_stats(
        find_duplicate_values(df, [key], ignore_nulls=True).select(key)
    )
    versions_df = (
        skew_join(df, duplicates_df, [key], "left_semi").groupBy(*df.columns).count()
    )
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in non_key_columns
    }
    return versions_df.groupBy(key).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        true_flag_names(conflict_flags).alias("differing_columns"),
    )
