"""Incrementally updated monitoring reports that do not depend on micro-batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    window,
)

from quaymark.functions.rows import typed_literal
from quaymark.functions.times import delay_seconds
from quaymark.operators.checks import Check, report
from quaymark.operators.feeds import FeedLayout
from quaymark.operators.loads import replace_by_key
from quaymark.operators.reconcile import compare_key_versions
from quaymark.operators.sketches import build_daily_sketches
from quaymark.sources.base import filter_to_batch_range
from quaymark.sources.scratch import temporary_copy
from quaymark.sources.warehouse import WarehouseTable
from quaymark.streaming.runs import (
    create_if_missing,
    upsert_aggregates,
    run_available_now,
)


def check_increments(
    stream: DataFrame,
    checks: Sequence[Check],
    increment_column: str,
    landing_table: WarehouseTable,
    report_table: WarehouseTable,
) -> None:
    """Append each batch and upsert a data quality report per value of `increment_column`.

    The column must be non-null. Increments in a batch's range are rechecked from the landing table,
    so an increment split across batches is still validated in full.
    """

    def append_and_validate(batch_df: DataFrame, load_id: str) -> None:
        landing_table.append(batch_df, load_id=load_id)
        affected_df = filter_to_batch_range(
            landing_table.read(), batch_df, increment_column
        )
        with temporary_copy(
            report(affected_df, checks, by=[increment_column])
        ) as results_df:
            replace_by_key(report_table, results_df, [increment_column, "check_name"])

    run_available_now(stream, append_and_validate, landing_table.progress_folder)
    create_if_missing(landing_table, stream)
    if not report_table.exists():
        report_table.replace(
            report(landing_table.read(), checks, by=[increment_column])
        )


def track_hourly_volume(
    feed: DataFrame,
    table: WarehouseTable,
    layout: FeedLayout,
    late_threshold: timedelta,
) -> None:
    """Track row counts, deletes, delivery delay and key range in hourly windows of change time."""
    delay = delay_seconds(layout.changed_at, layout.polled_at)
    hourly_stats = (
        feed.where(col(layout.changed_at).isNotNull())
        .groupBy(window(layout.changed_at, "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(layout.is_a("delete")).alias("delete_rows"),
            count_if(delay > late_threshold.total_seconds()).alias("late_rows"),
            F.max(delay).alias("max_delay_seconds"),
            F.min(layout.key).alias("min_key"),
            F.max(layout.key).alias("max_key"),
        )
    )
    upsert_aggregates(hourly_stats, table, ["hour_start"])


def track_duplicates(
    stream: DataFrame, table: WarehouseTable, column: str, key: str, updated_at: str
) -> None:
    """Track duplicate non-null values of `column` across the entire stream."""
    counts = (
        stream.where(col(column).isNotNull())
        .groupBy(column)
        .agg(
            count("*").alias("row_count"),
            F.min(key).alias(f"min_{key}"),
            F.max(key).alias(f"max_{key}"),
            F.max(updated_at).alias("latest_update"),
        )
    )
    # Counts never decrease, so values seen once can be filtered out before the write.
    upsert_aggregates(counts.where("row_count > 1"), table, [column])


def append_daily_sketches(
    stream: DataFrame, table: WarehouseTable, column: str, written_at: str
) -> None:
    """Append daily sketches of each batch's values, so that source rows are never rescanned."""

    def append_sketches(batch_df: DataFrame, load_id: str) -> None:
        table.append(
            build_daily_sketches(batch_df, column, written_at), load_id=load_id
        )

    run_available_now(
        stream.select(column, written_at), append_sketches, table.progress_folder
    )
    create_if_missing(table, build_daily_sketches(stream, column, written_at))


def track_differences(
    source: DataFrame,
    target: DataFrame,
    table: WarehouseTable,
    key: str,
    updated_at: str,
) -> None:
    """Track keys that differ between two streams, removing each key once both sides match."""
    differences = compare_key_versions(source, target, key, updated_at)
    upsert_aggregates(differences, table, [key], keep=col("state").isNotNull())


def track_inactivity(
    stream: DataFrame,
    sender_column: str,
    time_column: str,
    max_gap: timedelta,
    activity_table: WarehouseTable,
    gap_table: WarehouseTable,
) -> None:
    """Track each sender's inactivity gaps longer than `max_gap`, including ongoing ones.

    Events are grouped into tumbling windows of length `max_gap`. A longer gap cannot fit inside one
    window, so `activity_table` only needs each sender's first and last event time per window. State
    size is therefore independent of the number of events in a window.
    """
    window_start = window(time_column, f"{int(max_gap.total_seconds())} seconds")[
        "start"
    ]
    activity_df = stream.groupBy(sender_column, window_start.alias("slot_start")).agg(
        F.min(time_column).alias("first_seen"), F.max(time_column).alias("last_seen")
    )
    upsert_aggregates(activity_df, activity_table, [sender_column, "slot_start"])

    max_event_time = typed_literal(
        activity_table.mark("last_seen").value, stream.schema[time_column].dataType
    )
    next_seen = lead("first_seen").over(
        Window.partitionBy(sender_column).orderBy("slot_start")
    )
    gaps_df = (
        activity_table.read()
        .dropna(subset=sender_column)
        .select(
            sender_column,
            col("last_seen").alias("silent_from"),
            coalesce(next_seen, max_event_time).alias("silent_until"),
            next_seen.isNull().alias("is_open"),
        )
    )
    gap_table.replace(gaps_df.where(expr("silent_until - silent_from") > lit(max_gap)))
