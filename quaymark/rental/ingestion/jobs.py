"""Ingestion jobs for the rental tables. Load results are read back from the warehouse."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quaymark.functions.frames import create_literal_df, union_with_label
from quaymark.operators import gates, increments, repairs
from quaymark.operators.checks import (
    WARN,
    Check,
    ReferentialCheck,
    RowCheck,
    UniqueCheck,
)
from quaymark.operators.profiles import describe_columns
from quaymark.plans.ingest import IngestRun, load_table
from quaymark.rental.project import (
    FILM_EXPORT_SCHEMA,
    KEYS,
    LANDED_TABLES,
    RUNS_FILE,
    open_tables,
    open_warehouse,
    load_row_conditions,
    load_run_settings,
)
from quaymark.session import run_in_parallel
from quaymark.sources.base import Store
from quaymark.sources.json_lines import LOADED
from quaymark.sources.parquet import ParquetFolder
from quaymark.sources.warehouse import FILE_COLUMN, Warehouse


def hourly_run(
    tables: Store,
    warehouse: Warehouse | None = None,
    settings_file: str | Path = RUNS_FILE,
) -> IngestRun:
    """Build the hourly ingestion run from its settings.

    After the run executes, `suite().violations` gives the rows that failed each check.
    """
    settings = load_run_settings("hourly", settings_file)
    warehouse = warehouse or Warehouse.scratch(tables.spark, settings.target_schema)
    return IngestRun(
        settings, tables, open_warehouse(tables, warehouse, "raw_actor", "raw_film")
    )


def hourly_ingest_and_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load new rows for each configured table, run monitors and checks, and report the results."""
    return hourly_run(open_tables(spark, data_dir), warehouse).copy_and_check()


def hourly_copy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each configured table's new rows, and report the watermark, row counts and key range."""
    run = hourly_run(open_tables(spark, data_dir), warehouse)
    run.copy()
    return run.task_log().select(
        "table_name",
        col("mark").cast("bigint"),
        "rows_before",
        col("row_count").alias("rows_written"),
        col("min_key").cast("bigint"),
        col("max_key").cast("bigint"),
    )


def run_metrics_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Execute the hourly run and log each task's duration, throughput, attempts and outcome."""
    run = hourly_run(open_tables(spark, data_dir), warehouse)
    run.copy_and_check()
    return run.task_log()


def initial_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully load all seven source tables with their schemas as is, and describe their columns."""
    settings = load_run_settings("everything")
    source = ParquetFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark, settings.target_schema)
    IngestRun(settings, source, warehouse).copy()
    landing_dfs = warehouse.read_each(
        *[table.landing_name for table in settings.tables.values()]
    )
    return union_with_label(
        {name: describe_columns(df) for name, df in landing_dfs.items()}
    )


def incremental_copy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the inventory rows above the landing table's watermark."""
    return _load_table("new_inventory", spark, data_dir, warehouse, adopt=True)


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the film landing table to pick up updates, deletes and late-arriving rows."""
    return _load_table("refreshed_films", spark, data_dir, warehouse, adopt=True)


def keyed_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert films changed since the last load, keeping the latest version of each key."""
    return _load_table("edited_films", spark, data_dir, warehouse, adopt=True)


def link_table_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert missing film-actor pairs, as the link table has no monotonically increasing key."""
    return _load_table("new_cast_links", spark, data_dir, warehouse)


def sync_with_deletes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync the actor landing table with the source, soft-deleting rows removed from the source."""
    return _load_table("mirrored_actors", spark, data_dir, warehouse, adopt=True)


def cast_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the inventory, casting barcodes, prices and dates. Failed casts produce nulls."""
    return _load_table("typed_inventory", spark, data_dir, warehouse)


def limit_string_length(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load films, truncating titles and descriptions to the target's length limits."""
    return _load_table("shortened_films", spark, data_dir, warehouse)


def export_file_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load exported JSON lines with the declared schema and quarantine nonconforming lines."""
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(tables, warehouse)
    landing, quarantine = map(
        warehouse.table, ("raw_film_export", "quarantined_film_export")
    )
    schema = StructType.fromDDL(FILM_EXPORT_SCHEMA)
    gates.load_json_lines(
        tables.read("film_export"), "line_text", schema, landing, quarantine
    )
    lines = landing.read().withColumn("outcome", lit(LOADED))
    lines = lines.unionByName(quarantine.read(), allowMissingColumns=True)
    return lines.select("line_id", "outcome", *schema.names)


def validated_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid films and quarantine invalid ones, recording every rule they violate."""
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(tables, warehouse)
    language_ids = tables.read("film_language").select("language_id")
    categorised_film_ids = tables.read("film_category").select("film_id")
    rules = [
        RowCheck("key_missing", "film_id IS NOT NULL"),
        UniqueCheck("key_repeated", ["film_id"], ignore_nulls=True),
        ReferentialCheck("language_unknown", ["language_id"], language_ids),
        ReferentialCheck(
            "no_category", ["film_id"], categorised_film_ids, ignore_nulls=False
        ),
        RowCheck("year_invalid", load_row_conditions()["film"]),
    ]
    landing, quarantine = map(warehouse.table, ("valid_film", "invalid_film"))
    gates.load_valid_rows(tables.read("film"), rules, landing, quarantine)
    result_df = union_with_label(
        {"landed": landing.read(), "quarantine": quarantine.read()}, "destination"
    )
    output_columns = [
        "film_id",
        "title",
        "release_year",
        "language_id",
        "destination",
        "reasons",
    ]
    return result_df.select(*output_columns).fillna("", "reasons")


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each incremental batch before publishing. Errors block the batch; warnings do not.

    With `strict`, a blocked batch also fails the run.
    """
    tables = open_tables(spark, data_dir)
    conditions = load_row_conditions()
    warehouse = open_warehouse(
        tables, warehouse, *[f"raw_{name}" for name in LANDED_TABLES]
    )

    def validate_and_publish(name: str) -> tuple:
        checks: list[Check] = [UniqueCheck("uniqueness", [KEYS[name]], severity=WARN)]
        if name in conditions:
            checks.append(RowCheck("characteristics", conditions[name]))
        source = tables.table(name)
        target = warehouse.table(f"raw_{name}")
        return name, *gates.publish_if_valid(source, target, KEYS[name], checks, strict)

    results_table = warehouse.table("gate_verdicts")
    schema = f"table_name string, {gates.PUBLISH_RESULT_SCHEMA}"
    results_table.replace(
        create_literal_df(
            spark, run_in_parallel(spark, validate_and_publish, LANDED_TABLES), schema
        )
    )
    return results_table.read()


def compact_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rows_per_file: int = repairs.ROWS_PER_FILE,
) -> DataFrame:
    """Compact the inventory landing table in key order, and return each row with its file name."""
    tables = open_tables(spark, data_dir)
    landing = open_warehouse(tables, warehouse, "raw_inventory").table("raw_inventory")
    repairs.compact(landing, KEYS["inventory"], rows_per_file)
    return landing.read_with_files().withColumnRenamed(FILE_COLUMN, "file_name")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing table's row count and the watermark (maximum key) for its next load."""
    tables = open_tables(spark, data_dir)

    def get_watermark(name: str) -> tuple:
        return f"raw_{name}", *tables.table(f"raw_{name}").mark(KEYS[name])

    watermarks = run_in_parallel(spark, get_watermark, LANDED_TABLES)
    return create_literal_df(
        spark, watermarks, "table_name string, mark bigint, landed_rows bigint"
    )


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the inventory rows that the next load would append, without writing them."""
    table = open_tables(spark, data_dir).table
    key = KEYS["inventory"]
    return increments.get_rows_to_copy(
        table("inventory"), key, table("raw_inventory").mark(key)
    )


def last_landed_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded inventory row with the maximum key, after which the next load resumes."""
    return increments.get_last_row(
        open_tables(spark, data_dir).read("raw_inventory"), "inventory_id"
    )


def ordered_page(
    spark: SparkSession, data_dir: str, offset: int = 200, size: int = 100
) -> DataFrame:
    """Fetch one page of pending inventory rows for inspection or replay."""
    tables = open_tables(spark, data_dir)
    key = KEYS["inventory"]
    source = tables.table("inventory")
    watermark = tables.table("raw_inventory").mark(key).value
    pending_df = (
        source.read() if watermark is None else source.read_above(key, watermark)
    )
    return increments.get_page(pending_df, key, offset, size)


def _load_table(
    run_name: str,
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    adopt: bool = False,
) -> DataFrame:
    """Load the single table of a configured run and read it back.

    With `adopt`, the load resumes from the existing landing table in `data_dir`.
    """
    settings = load_run_settings(run_name)
    tables = open_tables(spark, data_dir)
    (table_settings,) = settings.tables.values()
    warehouse = warehouse or Warehouse.scratch(spark, settings.target_schema)
    if adopt:
        open_warehouse(tables, warehouse, table_settings.landing_name)
    target = warehouse.table(table_settings.landing_name)
    load_table(table_settings, tables.table(table_settings.name), target)
    return target.read()
