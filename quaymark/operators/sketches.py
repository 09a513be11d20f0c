"""Sketch-based estimates that need one scan and a shuffle whose size is independent of row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from quaymark.functions.frames import union_all
from quaymark.functions.rows import all_not_null
from quaymark.functions.times import calendar_days
from quaymark.operators.checks import Check, report
from quaymark.operators.skew import limit_partitions

# 2**14 registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# The rank error is about 0.04%.
KEY_SKETCH_SIZE = 8_192
# The count error is less than 0.1% of the total row count.
MAX_TRACKED_VALUES = 4_096


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column of any type, ignoring nulls."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, DISTINCT_PRECISION)


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("non_null_rows"),
            least(hll_sketch_estimate(distinct_sketch(name)), count(name)).alias(
                "distinct_estimate"
            ),
        )
        for name in df.columns
    ]
    stats_df = limit_partitions(df).agg(array(*column_stats).alias("columns"))
    return stats_df.select(inline("columns"))


def estimate_percentiles(
    df: DataFrame, measures: Mapping[str, Column], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of numeric expressions, ignoring nulls. Estimates are input values."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(value).alias("value_count"),
            percentile_approx(value, fractions, PERCENTILE_ACCURACY).alias("estimates"),
        )
        for name, value in measures.items()
    ]
    return (
        limit_partitions(df)
        .agg(array(*summaries).alias("measures"))
        .select(inline("measures"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percentile"))
        .select(
            "measure",
            "percentile",
            "value_count",
            get("estimates", "position").alias("estimate"),
        )
    )


def compute_balanced_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Split an integer key column into at most `num_ranges` ranges with similar row counts.

    A key value never spans two ranges. Boundaries come from a KLL sketch that preserves full
    64-bit precision; the row counts are exact.
    """
    keys_df = df.select(key).dropna()
    sketch = kll_sketch_agg_bigint(key, KEY_SKETCH_SIZE)
    fractions = lit([i / num_ranges for i in range(1, num_ranges)]).cast(
        "array<double>"
    )
    quantiles = when(count("*") > 0, kll_sketch_get_quantile_bigint(sketch, fractions))
    boundaries = sorted(set(limit_partitions(keys_df).agg(quantiles).first()[0] or ()))
    # Each boundary is an existing key and an inclusive upper bound, so only the last range can
    # be empty.
    return keys_df.groupBy(_range_index(col(key), boundaries, 1).alias("range_no")).agg(
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        count("*").alias("row_count"),
    )


def _range_index(key: Column, boundaries: Sequence[int], start_index: int) -> Column:
    """Build a binary search expression for the index of the first boundary at or above `key`."""
    if not boundaries:
        return lit(start_index)
    middle = len(boundaries) // 2
    lower = _range_index(key, boundaries[:middle], start_index)
    upper = _range_index(key, boundaries[middle + 1 :], start_index + middle + 1)
    return when(key <= boundaries[middle], lower).otherwise(upper)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return values in at least `min_share` of a column's non-null rows, with estimated counts.

    Values slightly below `min_share` may also be returned, but none below half of it.
    """
    threshold = 0.75 * min_share
    k = int(2 / threshold)
    max_tracked = max(MAX_TRACKED_VALUES, 8 * k)
    top_k_df = union_all(
        limit_partitions(df.select(name).dropna()).agg(
            lit(name).alias("column_name"),
            call_function("approx_top_k", col(name), lit(k), lit(max_tracked)).alias(
                "top"
            ),
            count("*").alias("non_null_rows"),
        )
        for name in columns
    )
    candidates_df = top_k_df.select(
        "column_name",
        inline("top").alias("key_value", "estimated_rows"),
        "non_null_rows",
    )
    return candidates_df.where(
        col("estimated_rows") >= threshold * col("non_null_rows")
    )


def estimate_failure_rates(
    df: DataFrame, checks: Sequence[Check], fraction: float, seed: int | None = None
) -> DataFrame:
    """Run row and referential checks on a single random sample and report their failure rates."""
    return report(df.sample(fraction=fraction, seed=seed), checks).select(
        "check_name",
        lit(df.count()).cast("bigint").alias("row_count"),
        col("rows_checked").alias("sample_rows"),
        col("failures").alias("sample_failures"),
        try_divide("failures", "rows_checked").alias("estimated_rate"),
    )


def build_daily_sketches(
    df: DataFrame, column: str, timestamp_column: str
) -> DataFrame:
    """Return the non-null count and a storable HyperLogLog sketch of `column` for each day."""
    return (
        limit_partitions(df.where(all_not_null([column, timestamp_column])))
        .groupBy(to_date(timestamp_column).alias("write_day"))
        .agg(count("*").alias("row_count"), distinct_sketch(column).alias("sketch"))
        .withColumn("column_name", lit(column))
    )


def estimate_running_distinct(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct counts.

    Only the output of `build_daily_sketches` is needed. A day may have multiple sketches, for
    example when each load appends its own.
    """
    daily_df = sketches_df.groupBy("column_name", "write_day").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )

    def estimate_distinct_since(start_offset: int) -> Column:
        window = calendar_days(
            Window.partitionBy("column_name"), "write_day", start_offset, 0
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return daily_df.select(
        "column_name",
        "write_day",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_values"),
        estimate_distinct_since(-6).alias("week_values"),
        estimate_distinct_since(Window.unboundedPreceding).alias("total_values"),
    )
