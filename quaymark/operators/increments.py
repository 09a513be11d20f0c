"""Read-only helpers for inspecting loaded and pending rows in incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    posexplode,
    sort_array,
    struct,
)

from quaymark.operators.skew import limit_partitions
from quaymark.sources.base import HighWaterMark, Table


def get_rows_to_copy(source: Table, key: str, watermark: HighWaterMark) -> DataFrame:
    """Return rows above the watermark, or all rows (including null keys) if the target is empty."""
    return source.read_above(key, watermark.value) if watermark.rows else source.read()


def get_rows_above_watermark(source: Table, target: Table, key: str) -> DataFrame:
    """Return source rows above the target's watermark, or all with a non-null key if it has none.

    The watermark is fetched first so the filter is a literal that can be pushed down to the scan.
    """
    return source.read_above(key, target.mark(key).value)


def _key_first_columns(df: DataFrame, key: str) -> list[str]:
    """Return all columns with the key first, as a sort order in which only identical rows tie."""
    return [key, *[name for name in df.columns if name != key]]


def get_last_row(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the maximum key, breaking ties by the other columns (desc, nulls last)."""
    return df.orderBy(*map(desc_nulls_last, _key_first_columns(df, key))).limit(1)


def get_page(df: DataFrame, key: str, offset: int, page_size: int) -> DataFrame:
    """Return `page_size` rows after skipping `offset` in key order, with their position as `row_no`.

    Each task keeps only its lowest `offset + page_size` rows, which avoids a global sort. Intended
    for inspecting a few pages; loads do not paginate.
    """
    sort_cols = _key_first_columns(df, key)
    page_df = limit_partitions(df).orderBy(*sort_cols).offset(offset).limit(page_size)
    sorted_page_df = page_df.agg(
        sort_array(collect_list(struct(*sort_cols))).alias("page")
    )
    return sorted_page_df.select(posexplode("page")).select(
        (col("pos").cast("bigint") + offset + 1).alias("row_no"),
        *[col("col")[name].alias(name) for name in df.columns],
    )
