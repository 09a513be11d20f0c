"""Join, filter and sampling helpers that preserve the caller's other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from quaymark.operators.skew import skew_join
from quaymark.sources.scratch import materialize

# About 64 MB as a hash table of 64-bit keys.
MAX_BROADCAST_KEYS = 2_000_000


def join_lookup(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Add lookup columns with a null-safe join of `key` to the first column of `table`.

    Handles skewed keys in `rows`. Lookup columns replace existing columns of the same name.
    """
    lookup_key, *value_cols = table.columns
    packed = rows.select(key.alias("key"), struct("*").alias("row"))
    lookup = table.select(
        col(lookup_key).alias("key"), struct(*value_cols).alias("added")
    )
    joined = skew_join(packed, lookup, ["key"], nulls_match=True)
    passthrough_cols = [
        col("row")[name].alias(name) for name in rows.drop(*value_cols).columns
    ]
    return joined.select(*passthrough_cols, "added.*")


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose `key` is (left_semi) or is not (left_anti) in the single column of `keys`.

    The distinct keys are counted first. Up to MAX_BROADCAST_KEYS are broadcast to avoid shuffling
    the rows and their text; larger key sets use a shuffle join.
    """
    distinct_keys = materialize(keys.toDF("key").distinct())
    packed = rows.select(key.alias("key"), struct("*").alias("row"))
    if distinct_keys.count() <= MAX_BROADCAST_KEYS:
        return packed.join(broadcast(distinct_keys), "key", how).select("row.*")
    return skew_join(packed, distinct_keys, ["key"], how).select("row.*")


def bounded_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """Return a deterministic training sample of up to `limit` rows with the lowest `key` hashes."""
    n_rows = rows.count()
    if n_rows <= limit:
        return rows.limit(limit)
    # Pre-filter so that each task does not send `limit` rows to the final merge.
    scaled_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        rows.where(scaled_hash < (2 * limit + 100) / n_rows)
        .orderBy(scaled_hash)
        .limit(limit)
    )
