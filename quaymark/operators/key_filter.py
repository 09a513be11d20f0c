"""A Bloom filter of loaded keys, stored as a table so it does not have to fit on one machine.

This is a split-block filter: each key hashes to one block of eight 64-bit words and sets one bit
per word. At two bytes per key, the false positive rate is about 0.1%.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count, lit, pmod, shiftright, xxhash64

from quaymark.functions.rows import all_of, is_violated, single_bit_mask
from quaymark.operators.skew import skew_join

WORD_COLS = tuple(f"word_{position}" for position in range(8))
BITS_PER_KEY = 16


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter with one row per non-empty block: `block_no`, its words and `block_count`."""
    keys_df = df.select(key).dropna()
    block_count = max(
        1, math.ceil(keys_df.count() * BITS_PER_KEY / (64 * len(WORD_COLS)))
    )
    return (
        keys_df.groupBy(_block_no(key, block_count))
        .agg(*[bit_or(mask).alias(word) for word, mask in _bits(key).items()])
        .withColumn("block_count", lit(block_count).cast("bigint"))
    )


def find_absent_keys(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Return keys that are definitely not in the Bloom filter, with their `source_rows` counts.

    The key must have the same data type as when the filter was built. Keys are filtered before
    aggregation, so only absent keys are counted.
    """
    keys_df = df.select(key).dropna()
    if first_block := bloom_filter.select("block_count").first():
        key_blocks = keys_df.select(key, _block_no(key, first_block.block_count))
        might_contain = all_of(
            col(word).bitwiseAND(mask) != 0 for word, mask in _bits(key).items()
        )
        keys_df = skew_join(key_blocks, bloom_filter, ["block_no"]).where(
            is_violated(might_contain)
        )
    return keys_df.groupBy(key).agg(count("*").alias("source_rows"))


def _block_no(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count)).alias("block_no")


def _bits(key: str) -> dict[str, Column]:
    """Return the key's bit mask for each word, derived from successive 6-bit slices of one hash."""
    key_hash = xxhash64(lit("bits"), key)
    return {
        word: single_bit_mask(shiftright(key_hash, 6 * i))
        for i, word in enumerate(WORD_COLS)
    }
