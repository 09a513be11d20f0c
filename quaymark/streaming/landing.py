"""Streaming ingestion: append, deduplicate, merge CDC changes, or route rows to multiple tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaymark.operators.feeds import FeedLayout
from quaymark.operators.loads import latest_per_key, replace_by_key
from quaymark.operators.skew import skew_join
from quaymark.session import run_in_parallel
from quaymark.sources.base import filter_to_batch_range
from quaymark.sources.scratch import temporary_copy
from quaymark.sources.warehouse import WarehouseTable
from quaymark.streaming.runs import create_if_missing, run_available_now


def append_stream(stream: DataFrame, table: WarehouseTable) -> None:
    """Append all incoming rows. Progress is tracked by file, so late and null keys are included."""
    run_available_now(
        stream,
        lambda df, load_id: table.append(df, load_id=load_id),
        table.progress_folder,
    )
    create_if_missing(table, stream)


def append_deduplicated(stream: DataFrame, table: WarehouseTable, key: str) -> None:
    """Append the first row for each non-null `key`, dropping duplicates however late they arrive.

    Batches are deduplicated against the landing table, which avoids an unbounded state store. Only
    files within the batch's key range are read.
    """

    def append_new_rows(batch_df: DataFrame, load_id: str) -> None:
        deduplicated_df = batch_df.dropDuplicates([key])
        if table.exists():
            existing_keys = filter_to_batch_range(table.read(), batch_df, key).select(
                key
            )
            deduplicated_df = deduplicated_df.join(existing_keys, key, "left_anti")
        table.append(deduplicated_df, load_id=load_id)

    run_available_now(stream, append_new_rows, table.progress_folder)
    create_if_missing(table, stream)


def apply_changes(feed: DataFrame, table: WarehouseTable, layout: FeedLayout) -> None:
    """Merge CDC inserts, updates and deletes that may be out of order or duplicated.

    The state store keeps the latest change per key, including deletes, so a stale change cannot
    overwrite a newer one or restore a deleted key. Changes with a null key are ignored.
    """
    metadata_columns = [layout.change_id, layout.change_type, layout.polled_at]
    keyed_df = feed.where(col(layout.key).isNotNull())
    latest_changes = latest_per_key(
        keyed_df, [layout.key], [layout.changed_at, layout.change_id]
    )

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        with temporary_copy(batch_df) as changes_df:
            upserts_df = changes_df.where(~layout.is_a("delete")).drop(
                *metadata_columns
            )
            replace_by_key(table, upserts_df, [layout.key], touched=changes_df)

    run_available_now(latest_changes, merge_batch, table.progress_folder, "update")
    create_if_missing(table, feed.drop(*metadata_columns))


def route_stream(
    stream: DataFrame,
    column: str,
    assign_routes: Callable[[DataFrame], DataFrame],
    tables: Mapping[str, WarehouseTable],
    route_table: WarehouseTable,
) -> None:
    """Route each row to one of `tables` based on its value in `column`.

    `assign_routes` adds a `destination` column to a batch's distinct values. Its lookup data may
    change across restarts, so routes are saved to `route_table` before any rows are written. This
    prevents a replay from sending a row to a second destination.
    """

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        route_table.append(
            assign_routes(batch_df.select(column).distinct()), load_id=load_id
        )
        routes_df = route_table.read_load(load_id)

        def append_to_destination(destination: str) -> None:
            route_keys = routes_df.where(col("destination") == destination)
            routed_df = skew_join(
                batch_df, route_keys, [column], "left_semi", nulls_match=True
            )
            tables[destination].append(routed_df, load_id=load_id)

        run_in_parallel(stream.sparkSession, append_to_destination, tables)

    run_available_now(stream, route_batch, route_table.progress_folder)
    for table in tables.values():
        create_if_missing(table, stream)
