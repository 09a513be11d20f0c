"""Idempotent load strategies that can be interrupted and rerun without losing or duplicating rows.

All state is stored in the target itself, and every write is atomic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quaymark.functions.rows import all_not_null
from quaymark.operators.increments import get_rows_to_copy
from quaymark.operators.skew import is_broadcastable, skew_join, missing_keys, row_hash
from quaymark.sources.base import (
    KeyRange,
    HighWaterMark,
    Table,
    Target,
    conform_to_schema,
    filter_to_batch_range,
)
from quaymark.sources.warehouse import FILE_COLUMN, WarehouseTable

Conversion = Callable[[DataFrame], DataFrame]


class LoadResult(NamedTuple):
    """The target's pre-load row count and watermark (if used), and a summary of the rows written."""

    mark: HighWaterMark
    written: KeyRange


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def copy_new_rows(
    source: Table, target: Target, key: str, transform: Conversion = unchanged
) -> LoadResult:
    """Append source rows whose key is above the target's maximum key, without a shuffle.

    Later updates, deletes and rows at or below the watermark are not picked up; use the other
    strategies or the repair operations for those.
    """
    watermark = target.mark(key)
    return LoadResult(
        watermark,
        target.append(transform(get_rows_to_copy(source, key, watermark)), key),
    )


def full_refresh(
    source: Table, target: WarehouseTable, key: str, transform: Conversion = unchanged
) -> LoadResult:
    """Overwrite the target with the source. Readers see the old rows until the write completes."""
    return LoadResult(
        HighWaterMark(rows=target.row_count()),
        target.replace(transform(source.read()), key),
    )


def upsert_changed_rows(
    source: Table,
    target: WarehouseTable,
    keys: Sequence[str],
    updated_at: str,
    transform: Conversion = unchanged,
) -> LoadResult:
    """Upsert the latest row per key among source rows above the target's `updated_at` watermark.

    Rows with a null key cannot be merged and are skipped. If nothing has changed, the target is
    not rewritten.
    """
    watermark = target.mark(updated_at)
    changed_df = (
        source.read()
        if watermark.value is None
        else source.read_above(updated_at, watermark.value)
    )
    latest_df = latest_per_key(
        transform(changed_df).where(all_not_null(keys)), keys, [updated_at]
    )
    with target.stage(latest_df, updated_at) as staged:
        if not watermark.rows:
            target.publish(staged)
        elif staged.written.rows:
            replace_by_key(target, staged.rows, keys)
        return LoadResult(watermark, staged.written)


def append_missing_keys(
    source: Table,
    target: Target,
    keys: Sequence[str],
    updated_at: str,
    transform: Conversion = unchanged,
) -> LoadResult:
    """Append the latest row for each key missing from the target, using null-safe key matching.

    Suited to junction tables, whose composite key is not monotonically increasing.
    """
    watermark = target.mark(updated_at)
    source_df = transform(source.read())
    if watermark.rows:
        new_keys = missing_keys(source_df.select(*keys), target.read().select(*keys))
        source_df = skew_join(source_df, new_keys, keys, "left_semi", nulls_match=True)
    return LoadResult(
        watermark,
        target.append(latest_per_key(source_df, keys, [updated_at]), updated_at),
    )


def synchronize(
    source: Table,
    target: WarehouseTable,
    keys: Sequence[str],
    updated_at: str,
    transform: Conversion = unchanged,
) -> LoadResult:
    """Sync the target to the latest source row per key, soft-deleting keys no longer in the source.

    Adds `is_deleted` and `sync_action` (inserted, updated, unchanged or deleted) to the target.
    Rows with a null key cannot be matched and are dropped.
    """
    watermark = HighWaterMark(rows=target.row_count())
    source_df = transform(source.read())
    target_df = target.read() if watermark.rows else source_df.limit(0)
    version = _version(source_df, keys, [updated_at])
    was_deleted = col("is_deleted") if "is_deleted" in target_df.columns else lit(False)
    combined_df = source_df.select(*keys, version.alias("new")).unionByName(
        target_df.select(*keys, version.alias("old"), was_deleted.alias("was_deleted")),
        allowMissingColumns=True,
    )
    versions_df = (
        combined_df.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in ("new", "old", "was_deleted")])
    )
    new, old = col("new"), col("old")
    action = (
        when(new.isNull(), "deleted")
        .when(old.isNull() | col("was_deleted"), "inserted")
        .when(new == old, "unchanged")
        .otherwise("updated")
    )
    merged_df = versions_df.select(
        *_unpack_version(coalesce(new, old), source_df.columns, keys),
        new.isNull().alias("is_deleted"),
        action.alias("sync_action"),
    )
    return LoadResult(watermark, target.replace(merged_df, updated_at))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest full row per key, plus any `aggregates` over that key's rows.

    Selects the row with the highest `order_by` values, breaking ties by the highest remaining
    columns; nulls sort lowest. Using an aggregation reduces hot keys within each task before the
    shuffle, and also works on streams.
    """
    latest_df = rows.groupBy(*keys).agg(
        F.max(_version(rows, keys, order_by)).alias("_latest"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return latest_df.select(
        *_unpack_version(col("_latest"), rows.columns, keys), *aggregates
    )


def replace_by_key(
    target: WarehouseTable,
    rows: DataFrame,
    keys: Sequence[str],
    touched: DataFrame | None = None,
    with_keys: Conversion = unchanged,
) -> None:
    """Delete target rows matching the keys in `touched` and insert `rows` in a single write.

    `touched` has one row per key and defaults to `rows`. `with_keys` adds derived key columns that
    are not stored. Only files containing a matching key are rewritten, and finding them reads only
    the key columns. The operation is idempotent.
    """
    if not target.exists():
        target.append(rows)
        return
    affected_keys = (rows if touched is None else touched).select(*keys)
    candidates_df = filter_to_batch_range(
        with_keys(target.read_with_files()), affected_keys, keys[0]
    )
    matched_df = skew_join(
        candidates_df.select(*keys, FILE_COLUMN),
        affected_keys,
        keys,
        "left_semi",
        nulls_match=True,
    )
    # Safe to collect: Spark has already listed these file names to plan the scan.
    files = [file for (file,) in matched_df.select(FILE_COLUMN).distinct().collect()]
    if not files:
        target.append(rows)
        return
    existing_df = target.read_files(files)
    retained_df = skew_join(
        with_keys(existing_df), affected_keys, keys, "left_anti", nulls_match=True
    )
    merged_df = retained_df.select(*existing_df.columns).union(
        conform_to_schema(rows, existing_df.schema, target.name)
    )
    # A shuffle join scatters adjacent keys, so re-sort or the next merge would rewrite every file.
    if not is_broadcastable(affected_keys):
        merged_df = (
            with_keys(merged_df)
            .orderBy(*keys, row_hash(merged_df))
            .select(*existing_df.columns)
        )
    target.replace_files(files, merged_df)


def _version(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    return struct(*order_by, *other_cols)


def _unpack_version(
    version: Column, columns: Sequence[str], keys: Sequence[str]
) -> list[Column]:
    return [
        col(name) if name in keys else version[name].alias(name) for name in columns
    ]
