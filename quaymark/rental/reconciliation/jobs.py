"""Jobs that reconcile the landing tables with their sources and repair discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymark.functions.frames import union_with_label
from quaymark.operators import feeds, key_filter, reconcile, repairs
from quaymark.rental.project import (
    INVENTORY_FEED,
    SOURCE_TABLES,
    UPDATED_AT,
    open_tables,
    open_warehouse,
)
from quaymark.sources.warehouse import Warehouse


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and landing row counts for each table, and warn on mismatches."""
    get_table = open_tables(spark, data_dir).table
    return union_with_label(
        {
            name: reconcile.compare_row_counts(
                get_table(name), get_table(f"raw_{name}")
            )
            for name in SOURCE_TABLES
        }
    )


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every inventory key as matched, source-only or landing-only."""
    return reconcile.compare_keys(
        *_read_source_and_landing(spark, data_dir, "inventory"), "inventory_id"
    )


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level differences between the source and landing film tables."""
    return reconcile.find_value_differences(
        *_read_source_and_landing(spark, data_dir, "film"), "film_id"
    )


def reconcile_key_ranges(
    spark: SparkSession, data_dir: str, width: int = 100
) -> DataFrame:
    """Compare the inventory by key range, so that only mismatched ranges need reloading."""
    return reconcile.compare_key_ranges(
        *_read_source_and_landing(spark, data_dir, "inventory"), "inventory_id", width
    )


def landed_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key gaps in the inventory landing table, separating missing rows from unused keys."""
    return reconcile.find_key_gaps(
        *_read_source_and_landing(spark, data_dir, "inventory"), "inventory_id"
    )


def late_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late inventory inserts per poll that a key-based incremental load would miss."""
    return feeds.late_inserts(
        open_tables(spark, data_dir).read("inventory_feed"), INVENTORY_FEED
    )


def stack_source_and_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union source, landing and feed inventory rows, for tracing an item across all three."""
    read = open_tables(spark, data_dir).read
    origins = {
        "source": "inventory",
        "landed": "raw_inventory",
        "feed": "inventory_feed",
    }
    combined_df = union_with_label(
        {origin: read(name) for origin, name in origins.items()}, "origin"
    )
    return combined_df.select(
        "origin", "change_id", "inventory_id", "store_id", "copy_state", UPDATED_AT
    )


def approx_missing_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Screen for inventory keys missing from the landing table, using a Bloom filter."""
    tables = open_tables(spark, data_dir)
    key = "inventory_id"
    bloom_filter_table = open_warehouse(tables, warehouse).table(
        "landed_inventory_keys"
    )
    bloom_filter_table.replace(
        key_filter.build_bloom_filter(tables.read("raw_inventory"), key)
    )
    return key_filter.find_absent_keys(
        tables.read("inventory"), key, bloom_filter_table.read()
    )


def backfill_missed_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill and return the inventory rows that incremental loads will never pick up."""
    tables = open_tables(spark, data_dir)
    landing_table = open_warehouse(tables, warehouse, "raw_inventory").table(
        "raw_inventory"
    )
    return repairs.backfill(tables.read("inventory"), landing_table, "inventory_id")


def reload_differing_ranges(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    width: int = 100,
) -> DataFrame:
    """Reload mismatched inventory key ranges, up to the landing table's high-water mark."""
    tables = open_tables(spark, data_dir)
    landing_table = open_warehouse(tables, warehouse, "raw_inventory").table(
        "raw_inventory"
    )
    repairs.reload_ranges(
        tables.read("inventory"), landing_table, "inventory_id", width
    )
    return landing_table.read()


def dedupe_landing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the inventory landing table after repeated loads, keeping one row per key."""
    tables = open_tables(spark, data_dir)
    landing_table = open_warehouse(tables, warehouse, "raw_inventory").table(
        "raw_inventory"
    )
    return repairs.deduplicate(landing_table, "inventory_id", UPDATED_AT)


def _read_source_and_landing(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, data_dir)
    return tables.read(name), tables.read(f"raw_{name}")
