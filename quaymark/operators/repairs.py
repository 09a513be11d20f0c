"""Repairs for incrementally loaded tables: missing, stale and duplicate rows, and small files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from quaymark.functions.rows import typed_literal
from quaymark.operators.loads import latest_per_key, replace_by_key
from quaymark.operators.reconcile import range_bucket, compare_key_ranges
from quaymark.operators.skew import skew_join, repeat_rows, count_surplus_rows
from quaymark.operators.violations import find_duplicate_values, find_unmatched_rows
from quaymark.sources.scratch import materialize
from quaymark.sources.warehouse import WarehouseTable

ROWS_PER_FILE = 5_000_000


def backfill(source: DataFrame, target: WarehouseTable, key: str) -> DataFrame:
    """Append rows that incremental loads will never pick up, leaving the watermark unchanged.

    Returns the appended rows with a `reason`:

    - below_mark: the key is below the watermark and missing from the target.
    - null_key: the key is null, and the source has more copies of the row than the target.
    """
    target_df = target.read()
    watermark = typed_literal(target.mark(key).value, source.schema[key].dataType)
    below_watermark_df = find_unmatched_rows(
        source.where(col(key) < watermark), [key], target_df.select(key)
    )
    is_null_key = col(key).isNull()
    null_key_df = repeat_rows(
        count_surplus_rows(source.where(is_null_key), target_df.where(is_null_key)),
        "_surplus",
    )
    missing_df = materialize(below_watermark_df.unionByName(null_key_df))
    target.append(missing_df)
    return missing_df.withColumn(
        "reason", when(is_null_key, "null_key").otherwise("below_mark")
    )


def reload_ranges(
    source: DataFrame, target: WarehouseTable, key: str, width: int
) -> DataFrame:
    """Reload the target key ranges that differ from the source, and return those ranges.

    Keys above the watermark are left for the next incremental load. Only files containing a
    mismatched range are rewritten.
    """
    target_df = target.read()
    watermark = typed_literal(target.mark(key).value, source.schema[key].dataType)
    source = source.where(isnull(key) | (col(key) <= watermark))
    mismatched_ranges = materialize(
        compare_key_ranges(source, target_df, key, width).where("state <> 'equal'")
    )

    def with_range_bucket(df: DataFrame) -> DataFrame:
        return df.select("*", range_bucket(key, width))

    if not mismatched_ranges.isEmpty():
        reload_df = skew_join(
            with_range_bucket(source),
            mismatched_ranges,
            ["range_no"],
            "left_semi",
            nulls_match=True,
        )
        replace_by_key(
            target,
            reload_df.drop("range_no"),
            ["range_no"],
            mismatched_ranges,
            with_keys=with_range_bucket,
        )
    return mismatched_ranges


def deduplicate(target: WarehouseTable, key: str, updated_at: str) -> DataFrame:
    """Keep the latest row per key, and return those rows with the original count as `merged_rows`.

    Rows with a null key are deduplicated only if identical in every column. Only the key column and
    the rows with duplicate keys are aggregated, and only files containing those rows are rewritten.
    """
    target_df = target.read()
    has_key = col(key).isNotNull()
    duplicate_keys = materialize(
        find_duplicate_values(target_df, [key], ignore_nulls=True).select(key)
    )

    unique_df = skew_join(target_df.where(has_key), duplicate_keys, [key], "left_anti")
    duplicates_df = skew_join(
        target_df.where(has_key), duplicate_keys, [key], "left_semi"
    )
    latest_df = latest_per_key(
        duplicates_df, [key], [updated_at], merged_rows=count("*")
    )
    null_key_df = (
        target_df.where(~has_key)
        .groupBy(*target_df.columns)
        .agg(count("*").alias("merged_rows"))
    )
    deduped_df = materialize(latest_df.unionByName(null_key_df))

    replace_by_key(
        target,
        deduped_df.drop("merged_rows"),
        [key],
        touched=deduped_df.select(key).distinct(),
    )
    return unique_df.withColumn("merged_rows", lit(1).cast("bigint")).unionByName(
        deduped_df
    )


def compact(
    table: WarehouseTable, key: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the table into files of about `rows_per_file` rows, range-partitioned by key.

    This lets key filters skip most files and reduces the number of files a merge rewrites.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    df = table.read()
    num_files = max(math.ceil(df.count() / rows_per_file), 1)
    # Use each row's scan position as a tiebreaker so a hot key can be split across partitions.
    indexed_df = df.withColumn("_place", monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        num_files, key, "_place"
    ).sortWithinPartitions(key)
    table.replace(partitioned_df.drop("_place"))
