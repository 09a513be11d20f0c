"""Source-to-target reconciliation by row count, key, key range and value.

The two sides are unioned and aggregated instead of joined. This needs one shuffle, pre-aggregates
hot keys, and avoids join fan-out on duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from quaymark.functions.frames import combine_single_rows
from quaymark.functions.rows import (
    all_of,
    is_violated,
    fingerprint,
    explode_records,
    single_bit_mask,
)
from quaymark.functions.times import delay_seconds
from quaymark.operators.increments import get_rows_above_watermark
from quaymark.operators.sequences import Sequences, max_before
from quaymark.operators.skew import skew_join, with_size_stats
from quaymark.sources.base import Table

IN_SOURCE_COL = "_in_source"


def compare_row_counts(source: Table, target: Table) -> DataFrame:
    """Return both row counts and their difference. A mismatch or missing target is only a warning."""
    source_count = source.read().agg(count("*").alias("source_rows"))
    if target.exists():
        counts_df = combine_single_rows(
            source_count, target.read().agg(count("*").alias("target_rows"))
        )
    else:
        counts_df = source_count.withColumn("target_rows", lit(None).cast("bigint"))
    difference = col("source_rows") - col("target_rows")
    status = when(is_violated(difference == 0), "warn").otherwise("pass")
    return counts_df.withColumns({"difference": difference, "status": status})


def check_freshness(
    source: Table, target: Table, key: str, updated_at: str, max_lag_seconds: int
) -> DataFrame:
    """Report how far the target's latest update lags the source's, and the pending row count."""
    metrics_df = combine_single_rows(
        source.read().agg(F.max(updated_at).alias("source_latest")),
        target.read().agg(F.max(updated_at).alias("target_latest")),
        get_rows_above_watermark(source, target, key).agg(
            count("*").alias("pending_rows")
        ),
    )
    lag = delay_seconds("target_latest", "source_latest")
    status = (
        when(lag.isNull(), "unknown")
        .when(lag > max_lag_seconds, "stale")
        .otherwise("fresh")
    )
    return metrics_df.select(
        "source_latest",
        "target_latest",
        lag.alias("lag_seconds"),
        "pending_rows",
        status.alias("status"),
    )


def compare_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return source and target row counts and the match state for each non-null key."""
    keys_df = _union_source_and_target(source.select(key), target.select(key)).where(
        col(key).isNotNull()
    )
    counts_df = keys_df.groupBy(key).agg(*_source_and_target_counts())
    return counts_df.withColumn("state", _one_sided_state().otherwise("matched"))


def compare_key_versions(
    source: DataFrame, target: DataFrame, key: str, updated_at: str
) -> DataFrame:
    """Compare row counts and latest update times per non-null key; `state` is null if they match.

    This is a single aggregation, so it also works on two streams.
    """
    in_source = col(IN_SOURCE_COL)
    combined_df = _union_source_and_target(
        source.select(key, updated_at), target.select(key, updated_at)
    )
    summary_df = (
        combined_df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            *_source_and_target_counts(),
            F.max(when(in_source, col(updated_at))).alias("source_latest"),
            F.max(when(~in_source, col(updated_at))).alias("target_latest"),
        )
    )
    state = (
        _one_sided_state()
        .when(col("source_rows") != col("target_rows"), "count_differs")
        .when(~col("source_latest").eqNullSafe(col("target_latest")), "time_differs")
    )
    return summary_df.withColumn("state", state)


def range_bucket(key: str, width: int) -> Column:
    """Floor-divide the key by `width`; Spark's `div` alone truncates towards zero."""
    truncated = call_function("div", col(key), lit(width))
    return (truncated - (col(key) % width < 0).cast("int")).alias("range_no")


def compare_key_ranges(
    source: DataFrame, target: DataFrame, key: str, width: int
) -> DataFrame:
    """Compare ranges of `width` keys by checksum, so only mismatched ranges need reloading.

    Row fingerprints are added for the source and subtracted for the target, so the comparison is
    order-independent, accounts for duplicates, and shuffles only a few numbers per range. With 128
    bits, a checksum collision is far less likely than an undetected hardware fault.
    """
    # Sum 16-bit slices so the totals cannot overflow 64 bits at any realistic row count.
    hashes = dict(zip(("_first", "_second"), fingerprint(source.columns), strict=True))
    hash_slices = [
        shiftright(name, shift).bitwiseAND(0xFFFF)
        for name in hashes
        for shift in (0, 16, 32, 48)
    ]
    sign = when(col(IN_SOURCE_COL), 1).otherwise(-1)
    checksums_match = all_of(
        F.sum(sign * hash_slice) == 0 for hash_slice in hash_slices
    )
    ranges_df = (
        _union_source_and_target(source, target)
        .withColumns(hashes)
        .groupBy(range_bucket(key, width))
        .agg(*_source_and_target_counts(), checksums_match.alias("cancelled"))
    )
    is_equal = col("cancelled") & (col("source_rows") == col("target_rows"))
    state = _one_sided_state().when(is_equal, "equal").otherwise("different")
    return ranges_df.withColumn("state", state).drop("cancelled")


def find_value_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """For keys on both sides, return the columns whose value sets differ, with an example per side.

    Mismatched keys are identified by row fingerprint first, so wide rows are shuffled only for keys
    that have differences.
    """
    in_source = col(IN_SOURCE_COL)
    presence_flags = bool_or(in_source).alias("at_source"), bool_or(~in_source).alias(
        "at_target"
    )
    is_unmatched = col("at_source") != col("at_target")
    value_cols = [name for name in source.columns if name != key]
    combined_df = _union_source_and_target(source, target).where(col(key).isNotNull())

    has_mismatch = bool_or("at_source") & bool_or("at_target") & bool_or(is_unmatched)
    mismatched_keys = (
        combined_df.groupBy(key, *fingerprint(value_cols))
        .agg(*presence_flags)
        .groupBy(key)
        .agg(has_mismatch.alias("differs"))
        .where("differs")
        .select(key)
    )
    unpivoted_values = explode_records(
        {"column_name": c, "value": col(c).cast("string")} for c in value_cols
    )
    unmatched_values = (
        skew_join(combined_df, with_size_stats(mismatched_keys), [key], "left_semi")
        .select(key, IN_SOURCE_COL, unpivoted_values)
        .groupBy(key, "column_name", "value")
        .agg(*presence_flags)
        .where(is_unmatched)
    )
    return unmatched_values.groupBy(key, "column_name").agg(
        count_if("at_source").alias("source_only_values"),
        count_if("at_target").alias("target_only_values"),
        F.min(when(col("at_source"), col("value"))).alias("source_example"),
        F.min(when(col("at_target"), col("value"))).alias("target_example"),
    )


def find_key_gaps(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Find gaps in the target's key sequence and count the source keys within each gap."""
    in_target = col("landed")
    target_key = when(in_target, col("key"))
    key_sequence = Sequences.of(_keys_near_gaps(source, target, key), [], ["key"])
    gaps_df = (
        key_sequence.scan(landed_before=max_before(target_key))
        .rows.where(~(in_target & col("follows_landed")))
        .groupBy((col("landed_before") + 1).alias("gap_start"))
        .agg(
            F.max(target_key).alias("landed_after"),
            count_if(~in_target).alias("source_keys"),
        )
    )
    return gaps_df.where("gap_start < landed_after").select(
        "gap_start", (col("landed_after") - 1).alias("gap_end"), "source_keys"
    )


def _keys_near_gaps(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of both sides, dropping most inside contiguous target key ranges.

    Keys are shuffled as bitmaps of 64 consecutive values, so contiguous ranges are very cheap.
    """
    numeric_key = col(key).cast("bigint")
    key_mask = single_bit_mask(numeric_key)
    bitmaps_df = (
        _union_source_and_target(source.select(key), target.select(key))
        .dropna()
        .groupBy(numeric_key.bitwiseAND(-64).alias("first_key"))
        .agg(
            bit_or(key_mask).alias("present"),
            bit_or(when(col(IN_SOURCE_COL), 0).otherwise(key_mask)).alias("landed"),
        )
    )
    prev_in_target = shiftleft("landed", 1)
    next_in_target = shiftrightunsigned("landed", 1)
    interior_mask = col("landed").bitwiseAND(prev_in_target).bitwiseAND(next_in_target)
    return (
        bitmaps_df.withColumn("at", explode(sequence(lit(0), lit(63))))
        .where(bit_get(col("present").bitwiseXOR(interior_mask), "at") == 1)
        .select(
            (col("first_key") + col("at")).alias("key"),
            (bit_get("landed", "at") == 1).alias("landed"),
            (bit_get(prev_in_target, "at") == 1).alias("follows_landed"),
        )
    )


def _one_sided_state() -> Column:
    """Build the source-only and target-only branches of a CASE expression for callers to extend."""
    source_only = when(col("target_rows") == 0, "source_only")
    return source_only.when(col("source_rows") == 0, "target_only")


def _union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.withColumn(IN_SOURCE_COL, lit(True)).unionByName(
        target.withColumn(IN_SOURCE_COL, lit(False))
    )


def _source_and_target_counts() -> tuple[Column, Column]:
    in_source = col(IN_SOURCE_COL)
    return count_if(in_source).alias("source_rows"), count_if(~in_source).alias(
        "target_rows"
    )
