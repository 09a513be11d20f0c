"""Join and partitioning helpers that mitigate data skew, especially from hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from quaymark.functions.rows import all_of
from quaymark.session import get_shuffle_partitions
from quaymark.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 3
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 1_000
# Salts are hash-partitioned, so a small number of them would often collide in one partition.
MIN_SALTS = 64
REPEATS_PER_BLOCK = 50_000
BYTES_PER_SPLIT = 8 * 2**20
MAX_PARTIAL_RESULTS = 4_096
GROUPS_PER_TASK = 500_000
HOT_SHARE_OF_TASK = 0.25
HASHED_TYPES = (NumericType, StringType)
SALT = "_salt"


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup `table` with few rows per key.

    `how` is inner, left, left_semi or left_anti. A table within the session's broadcast threshold
    is left for Spark to broadcast. Otherwise hot keys are salted across all reducers, and only
    the lookup rows for those keys are replicated. Hot key sampling affects partitioning, never
    the result. When chaining lookups, pass the first DataFrame as `keys_from` so that sampling
    does not recompute the earlier joins.
    """
    join_keys = list(join_keys)
    sample_source_df = rows if keys_from is None else keys_from
    hot_hashes = (
        []
        if is_broadcastable(table)
        else find_hot_key_hashes(sample_source_df, join_keys)
    )
    if hot_hashes:
        rows, table = _salt_hot_keys(rows, table, join_keys, hot_hashes)
        join_keys.append(SALT)
    if not nulls_match:
        return rows.join(table, join_keys, how).select(
            *_output_columns(rows, table, join_keys, how)
        )
    right_df = table.withColumnsRenamed({key: f"_other_{key}" for key in join_keys})
    condition = all_of(col(key).eqNullSafe(col(f"_other_{key}")) for key in join_keys)
    return rows.join(right_df, condition, how).select(
        *_output_columns(rows, table, join_keys, how)
    )


def with_match_flag(
    rows: DataFrame,
    join_keys: Sequence[str],
    reference_df: DataFrame,
    flag_column: str,
    unique: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether each row's key exists in `reference_df`.

    Reference columns are matched by position. The flag always comes from a join, regardless of
    table size, so rows that arrive after planning are evaluated like any other. Set `unique` when
    `rows` is unique by key to skip hot key detection.
    """
    join_keys = list(join_keys)
    lookup_df = (
        reference_df.toDF(*join_keys).distinct().withColumn(flag_column, lit(True))
    )
    if unique:
        joined_df = rows.join(lookup_df, join_keys, "left")
    else:
        joined_df = skew_join(rows, lookup_df, join_keys, keys_from=keys_from)
    return joined_df.select(*rows.columns, isnotnull(flag_column).alias(flag_column))


def missing_keys(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are missing from `reference_df`.

    Columns are matched by position and compared null-safely, using a single aggregation. The
    result is materialized so that Spark has accurate size statistics.
    """
    union_df = df.withColumn("_known", lit(False)).union(
        reference_df.withColumn("_known", lit(True))
    )
    flagged_df = union_df.groupBy(*df.columns).agg(bool_or("_known").alias("_known"))
    return materialize(flagged_df.where("NOT _known").drop("_known").hint("rebalance"))


def count_surplus_rows(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows that occur more often in `rows` than in `other_df`.

    `_surplus` holds the difference in counts. This avoids `exceptAll`, which would produce all
    copies of a row in a single task.
    """
    signed_df = rows.withColumn("_sign", lit(1)).unionByName(
        other_df.withColumn("_sign", lit(-1))
    )
    return (
        signed_df.groupBy(*rows.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .where("_surplus > 0")
    )


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its positive `count_column` value, splitting large counts across tasks."""
    blocks = explode(sequence(col(count_column), lit(1), lit(-REPEATS_PER_BLOCK)))
    block_size = F.least("_left", lit(REPEATS_PER_BLOCK)).cast("int")
    return (
        rows.withColumn("_left", blocks)
        .repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, "_left")
        .withColumn("_repeat", explode(array_repeat(lit(True), block_size)))
        .drop(count_column, "_left", "_repeat")
    )


def row_hash(rows: DataFrame) -> Column:
    """Hash each row's numeric and string columns. The hash is deterministic across task retries."""
    columns = [
        field.name for field in rows.schema if isinstance(field.dataType, HASHED_TYPES)
    ]
    return F.hash(lit(0), *columns)


def with_size_stats(table: DataFrame) -> DataFrame:
    """Give Spark accurate size statistics for a table that is likely much smaller than its source.

    Otherwise Spark would only detect that it can be broadcast after shuffling the other join side.
    """
    return table if is_broadcastable(table) else materialize(table.hint("rebalance"))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a table too small to use every core. Call before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if _estimated_bytes(rows) < cores * BYTES_PER_SPLIT
        else rows
    )


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce before a sketch or top-k to limit the partial results merged by the final task."""
    return rows.coalesce(MAX_PARTIAL_RESULTS)


class ValueSample:
    """Frequent values for all columns, computed lazily from a single sample."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    def frequent(self, column: str, least: float) -> DataFrame:
        """Return the values of `column`, including null, with a sample count of `least` or more."""
        is_frequent = (col("_column") == column) & (col("_sampled") >= least)
        return self._counts.where(is_frequent).select(column)

    @cached_property
    def _counts(self) -> DataFrame:
        columns = self._rows.columns
        value_exprs = [when(col("_column") == c, col(c)).alias(c) for c in columns]
        counts_df = (
            self._rows.sample(SAMPLE_FRACTION, seed=0)
            .withColumn("_column", explode(lit(columns)))
            .groupBy("_column", *value_exprs)
            .agg(F.count("*").alias("_sampled"))
        )
        # Materialize so that all consumers see the same values, even after a task retry.
        return materialize(
            counts_df.where(col("_sampled") >= MIN_SAMPLED_ROWS).hint("rebalance")
        )


def split_for_grouping(
    rows: DataFrame,
    key: str,
    size: int,
    fan_out: int = 1,
    sample: ValueSample | None = None,
) -> list[DataFrame]:
    """Split `rows` into DataFrames with disjoint keys and about GROUPS_PER_TASK groups per task.

    `size` is the row count. Each row may contribute to `fan_out` groups, all of which include
    `key`. Most rows are partitioned by key, so grouping them needs no further shuffle. Hot keys,
    including null, go into a second DataFrame that is salted across all tasks. `size` and the hot
    key sample affect partitioning, never the resulting groups. To split one table on several
    keys, pass the same `sample` to each call.
    """
    num_tasks = math.ceil(size * fan_out / GROUPS_PER_TASK)
    if num_tasks <= 1:
        return [rows]
    sample = sample or ValueSample(rows.select(key))
    min_count = size / num_tasks * HOT_SHARE_OF_TASK * SAMPLE_FRACTION
    hot_keys_df = broadcast(sample.frequent(key, min_count).toDF("_hot"))
    is_hot = col(key).eqNullSafe(col("_hot"))
    num_tasks = max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    salt = F.hash(spark_partition_id(), *rows.columns)
    salted_df = rows.join(hot_keys_df, is_hot, "left_semi").withColumn(SALT, salt)
    return [
        rows.join(hot_keys_df, is_hot, "left_anti").repartition(num_tasks, key),
        salted_df.repartition(num_tasks, SALT).drop(SALT),
    ]


def estimate_tasks_and_hot_keys(rows: DataFrame, key: str) -> tuple[int, list]:
    """Estimate the task count and hot keys for grouping `rows`, using a single sample.

    `key` must not be null. At most MAX_HOT_KEYS keys are collected; any key beyond that limit
    accounts for less than 0.1% of the rows.
    """
    counts_df = rows.select(key).sample(SAMPLE_FRACTION, seed=0).rollup(key).count()
    key_counts = dict(
        counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    sample_size = key_counts.pop(None, 0)
    num_tasks = math.ceil(sample_size / SAMPLE_FRACTION / GROUPS_PER_TASK)
    num_tasks = max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    min_count = max(sample_size / num_tasks * HOT_SHARE_OF_TASK, MIN_SAMPLED_ROWS)
    return num_tasks, [
        value for value, count in key_counts.items() if count >= min_count
    ]


def is_broadcastable(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within spark.sql.autoBroadcastJoinThreshold."""
    return (
        _estimated_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys in a sample, including null.

    A key is hot if it has at least HOT_KEY_ROWS rows, or enough to fill an average shuffle
    partition. At most MAX_HOT_KEYS keys are collected. Any key beyond that limit accounts for less
    than 0.1% of the rows and is left to Spark's adaptive skew handling.
    """
    top_keys_df = (
        rows.select(xxhash64(*keys).alias("key_hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .where(col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS + 1)
    )
    key_counts = dict(top_keys_df.collect())
    sampled_rows_per_task = key_counts.pop(None, 0) / get_shuffle_partitions(
        rows.sparkSession
    )
    min_count = min(HOT_KEY_ROWS * SAMPLE_FRACTION, sampled_rows_per_task)
    return [key_hash for key_hash, count in key_counts.items() if count >= min_count]


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    hot_hashes: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    num_salts = max(get_shuffle_partitions(rows.sparkSession), MIN_SALTS)
    # Equal numbers of different types hash differently, so cast both sides to the type in `rows`.
    is_hot = xxhash64(
        *[col(k).try_cast(rows.schema[k].dataType) for k in join_keys]
    ).isin(*hot_hashes)
    # The row hash distributes distinct rows, and the partition ID distributes duplicates. Unlike a
    # random salt, both are deterministic across task retries.
    salt = pmod(F.hash(spark_partition_id(), row_hash(rows)), lit(num_salts))
    row_salt = when(is_hot, salt).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return rows.withColumn(SALT, row_salt), table.withColumn(SALT, exploded_salts)


def _output_columns(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> list[str]:
    is_semi_or_anti = how in ("left_semi", "left_anti")
    right_columns = (
        [] if is_semi_or_anti else [c for c in table.columns if c not in join_keys]
    )
    return [c for c in rows.columns if c != SALT] + right_columns
