"""Streaming jobs over the rental tables.

Each call processes the available files and returns the resulting table. Calling a job again with
the same warehouse resumes where the previous run stopped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from quaymark.functions.frames import union_with_label
from quaymark.operators.checks import (
    ROW_COUNT,
    WARN,
    ReferentialCheck,
    RowCheck,
    UniqueCheck,
)
from quaymark.operators.skew import with_match_flag
from quaymark.rental.project import (
    INVENTORY_FEED,
    UPDATED_AT,
    open_tables,
    open_warehouse,
)
from quaymark.sources.warehouse import Warehouse
from quaymark.streaming import landing, monitors

POLL_INTERVAL = timedelta(hours=1)
MAX_INACTIVITY = timedelta(hours=6)


def stream_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the raw feed incrementally, processing only files added since the last run."""
    tables = open_tables(spark, data_dir)
    landing_table = open_warehouse(tables, warehouse).table("raw_inventory_feed")
    landing.append_stream(tables.stream("inventory_feed"), landing_table)
    return landing_table.read()


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each change exactly once, deduplicating redelivered records by change ID."""
    tables = open_tables(spark, data_dir)
    changes_table = open_warehouse(tables, warehouse).table("inventory_changes")
    landing.append_deduplicated(
        tables.stream("inventory_feed"), changes_table, INVENTORY_FEED.change_id
    )
    return changes_table.read()


def stream_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes, arriving in any order, to the inventory landing table."""
    tables = open_tables(spark, data_dir)
    inventory_table = open_warehouse(tables, warehouse, "raw_inventory").table(
        "raw_inventory"
    )
    landing.apply_changes(
        tables.stream("inventory_feed"), inventory_table, INVENTORY_FEED
    )
    return inventory_table.read()


def stream_foreign_key_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Route each change by whether its film is already ingested, pending, or does not exist."""
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(tables, warehouse)

    def assign_destinations(films_df: DataFrame) -> DataFrame:
        for flag, table in (("has_landed", "raw_film"), ("exists", "film")):
            reference_df = tables.read(table).select("film_id")
            films_df = with_match_flag(
                films_df, ["film_id"], reference_df, flag, unique=True
            )
        destination = (
            when(isnull("film_id") | col("has_landed"), "landed")
            .when(col("exists"), "waiting")
            .otherwise("quarantine")
        )
        return films_df.select("film_id", destination.alias("destination"))

    output_tables = {
        name: warehouse.table(f"feed_{name}")
        for name in ("landed", "waiting", "quarantine")
    }
    routes_table = warehouse.table("feed_routes")
    landing.route_stream(
        tables.stream("inventory_feed"),
        "film_id",
        assign_destinations,
        output_tables,
        routes_table,
    )
    routed_df = union_with_label(
        {name: table.read() for name, table in output_tables.items()}, "destination"
    )
    return routed_df.select("change_id", "inventory_id", "film_id", "destination")


def stream_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate each hourly feed increment on ingestion and store a report per increment."""
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(tables, warehouse)
    checks = [
        ROW_COUNT,
        UniqueCheck("uniqueness", ["change_id"], severity=WARN),
        ReferentialCheck(
            "integrity", ["film_id"], tables.read("film").select("film_id")
        ),
        RowCheck(
            "characteristics", "inventory_id IS NOT NULL AND last_update IS NOT NULL"
        ),
    ]
    landing_table = warehouse.table("checked_feed")
    reports_table = warehouse.table("feed_reports")
    feed_df = tables.stream("inventory_feed")
    monitors.check_increments(
        feed_df, checks, INVENTORY_FEED.polled_at, landing_table, reports_table
    )
    return reports_table.read()


def stream_hourly_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track hourly feed volume, key range and lag, updating past hours as late data arrives."""
    tables = open_tables(spark, data_dir)
    metrics_table = open_warehouse(tables, warehouse).table("feed_hours")
    monitors.track_hourly_volume(
        tables.stream("inventory_feed"), metrics_table, INVENTORY_FEED, POLL_INTERVAL
    )
    return metrics_table.read()


def stream_unique_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect duplicate barcodes in the inventory stream, both within and across micro-batches."""
    tables = open_tables(spark, data_dir)
    duplicates_table = open_warehouse(tables, warehouse).table("repeated_barcodes")
    monitors.track_duplicates(
        tables.stream("inventory"),
        duplicates_table,
        "barcode",
        "inventory_id",
        UPDATED_AT,
    )
    return duplicates_table.read()


def stream_reconcile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track actor keys with unresolved differences between the source and landing streams."""
    tables = open_tables(spark, data_dir)
    differences_table = open_warehouse(tables, warehouse).table("actor_differences")
    source_df = tables.stream("actor")
    target_df = tables.stream("raw_actor")
    monitors.track_differences(
        source_df, target_df, differences_table, "actor_id", UPDATED_AT
    )
    return differences_table.read()


def stream_store_silence(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect stores that send no changes for more than six hours."""
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(tables, warehouse)
    activity_table = warehouse.table("store_activity")
    inactivity_table = warehouse.table("store_silences")
    feed_df = tables.stream("inventory_feed")
    timestamp_column = INVENTORY_FEED.polled_at
    monitors.track_inactivity(
        feed_df,
        "store_id",
        timestamp_column,
        MAX_INACTIVITY,
        activity_table,
        inactivity_table,
    )
    return inactivity_table.read()
