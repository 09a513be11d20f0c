"""Skewed keys are distributed across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from quaymark.operators import sequences
from quaymark.operators.checks import ReferentialCheck
from quaymark.operators.sequences import CHUNK_COL, Sequences
from quaymark.operators.skew import skew_join, repeat_rows
from tests.support import as_multiset, frame, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 96,000 rows in 48 partitions, a third of which have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 96_000, 1, 48).withColumn("key", key)


def largest_share(df, group_col):
    sizes = as_multiset(df.select(group_col)).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, as_if_large, how, nulls_match):
    df = frame(spark, "key int", [1] * 20 + [None] * 9 + [2, 3] + [4] * 9)
    lookup_df = frame(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "n")]
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    joined_df = skew_join(df, lookup_df, ["key"], how, nulls_match)
    assert "_salt" in get_physical_plan(joined_df)
    assert as_multiset(joined_df) == as_multiset(
        df.join(lookup_df, condition, how).drop(lookup_df.key)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed, set_conf):
    lookup_df = spark.range(96_000).select(
        col("id").alias("key"), lit("x").alias("name")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(skewed, lookup_df, ["key"])
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "24")
    assert largest_share(skewed.join(lookup_df, "key"), spark_partition_id()) > 1 / 3
    assert (
        largest_share(skew_join(skewed, lookup_df, ["key"]), spark_partition_id())
        < 0.12
    )
    coalesced_join_df = skew_join(skewed.coalesce(1), lookup_df, ["key"])
    assert largest_share(coalesced_join_df, spark_partition_id()) < 0.12


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_detects_orphan_added_after_planning(
    spark, set_conf, tmp_path, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    (source := tmp_path / "keys.csv").write_text("1\n2\n")
    df = spark.read.csv(str(source), "key bigint")
    check = ReferentialCheck("orphan", ["key"], spark.range(5))
    violations_df = check.violations(df)
    flagged_df = check.flag_rows(df, "orphan")
    source.write_text("1\n9\n")
    assert as_multiset(violations_df) == as_multiset([9])
    assert as_multiset(flagged_df) == as_multiset([(1, False), (9, True)])


def test_referential_check_distributes_hot_key(spark, skewed, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    flagged_df = ReferentialCheck("orphan", ["key"], spark.range(50_000)).flag_rows(
        skewed, "orphan"
    )
    assert (
        largest_share(flagged_df.where("orphan OR id >= 0"), spark_partition_id()) < 0.2
    )


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    repeat_counts = {"once": 1, "one block": 50_000, None: 1_000_001}
    repeated_df = repeat_rows(
        frame(spark, "name string, times bigint", repeat_counts.items()), "times"
    )
    assert as_multiset(repeated_df.groupBy("name").count()) == as_multiset(
        repeat_counts.items()
    )
    assert (
        repeated_df.where("name IS NULL")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_skewed_sequence_is_split_into_chunks(skewed):
    partition_key = struct("key", CHUNK_COL)
    assert (
        largest_share(Sequences.of(skewed, ["key"], ["id"]).frame, partition_key) < 0.06
    )
    assert CHUNK_COL not in Sequences.of(skewed, ["id"], ["key"]).frame.columns


@pytest.mark.parametrize("keys", [["key"], []])
def test_chunked_scans_match_window_functions(spark, as_if_large, set_conf, keys):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, i]), i, rng.randint(-9, 99)) for i in range(300)
    ]
    df = frame(spark, "key int, at int, value int", rows)
    value_col = col("value")
    sparse_col = when(col("value") > 95, col("at"))
    chunked = Sequences.of(df, keys, ["at"]).scan(
        previous=sequences.lag(value_col),
        following=sequences.lead(value_col),
        highest=sequences.max_before(sparse_col),
        total=sequences.sum_before(value_col),
    )
    window = Window.partitionBy(*keys).orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        lag(value_col).over(window),
        lead(value_col).over(window),
        F.max(sparse_col).over(preceding_window),
        coalesce(F.sum(value_col).over(preceding_window), lit(0)),
    )
    assert chunked.frame.select(CHUNK_COL).distinct().count() > 4
    assert as_multiset(chunked.rows) == as_multiset(expected_df)
