"""Table schemas, settings files and warehouse setup for the rental jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quaymark.operators.feeds import FeedLayout
from quaymark.plans.settings import RunSettings, read_runs
from quaymark.plans.sources import Sources
from quaymark.session import run_in_parallel
from quaymark.sources.base import Store
from quaymark.sources.parquet import ParquetFolder
from quaymark.sources.warehouse import Warehouse

SETTINGS_DIR = Path(__file__).parent / "settings"
RUNS_FILE = SETTINGS_DIR / "runs.yml"
SOURCES_FILE = SETTINGS_DIR / "sources.yml"
MODELS_FILE = SETTINGS_DIR / "models.yml"

SOURCE_SCHEMAS = {
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "category": "category_id bigint, name string, last_update timestamp_ntz",
    "film": (
        "film_id bigint, title string, description string, release_year int, language_id bigint, "
        "prequel_id bigint, runtime_minutes int, rental_rate decimal(6,2), "
        "replacement_cost decimal(8,2), rating string, last_update timestamp_ntz"
    ),
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "film_category": "film_id bigint, category_id bigint, last_update timestamp_ntz",
    "film_language": "language_id bigint, name string, last_update timestamp_ntz",
    "inventory": (
        "inventory_id bigint, film_id bigint, store_id bigint, barcode string, copy_state string, "
        "price_paid string, bought_on string, last_update timestamp_ntz"
    ),
}
SCHEMAS = {
    **SOURCE_SCHEMAS,
    **{f"raw_{name}": schema for name, schema in SOURCE_SCHEMAS.items()},
    "inventory_feed": (
        "change_id bigint, extracted_at timestamp_ntz, change_type string, "
        + SOURCE_SCHEMAS["inventory"]
    ),
    "film_export": "line_id bigint, exported_at timestamp_ntz, line_text string",
}
FILM_EXPORT_SCHEMA = (
    "film_id bigint, title string, release_year int, language_id bigint, "
    "rental_rate decimal(6,2), rating string"
)
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
KEYS = {
    "actor": "actor_id",
    "category": "category_id",
    "film": "film_id",
    "film_language": "language_id",
    "inventory": "inventory_id",
}
LANDED_TABLES = ("actor", "film", "inventory")
UPDATED_AT = "last_update"
INVENTORY_FEED = FeedLayout(key="inventory_id")


def open_tables(spark: SparkSession, data_dir: str) -> ParquetFolder:
    """Open the Parquet folder containing the source tables, feeds and existing landing tables."""
    return ParquetFolder(spark, data_dir, SCHEMAS)


def open_warehouse(
    tables: Store, warehouse: Warehouse | None, *seed_tables: str
) -> Warehouse:
    """Return the given warehouse or a scratch one, copying in any missing `seed_tables`.

    Seeding lets incremental loads resume from landing tables that predate the warehouse.
    """
    warehouse = warehouse or Warehouse.scratch(tables.spark)
    missing = [name for name in seed_tables if not warehouse.table(name).exists()]
    run_in_parallel(
        tables.spark,
        lambda name: warehouse.table(name).append(tables.read(name)),
        missing,
    )
    return warehouse


def load_run_settings(name: str, path: str | Path = RUNS_FILE) -> RunSettings:
    """Load the settings for the named run."""
    return read_runs(path)[name]


def load_sources(tables: Store, landing_store: Store | None = None) -> Sources:
    """Load the declared tables, with landing tables in `landing_store` (default: `tables`)."""
    return Sources.from_file(
        SOURCES_FILE, source_db=tables, target_db=landing_store or tables
    )


def load_row_conditions() -> dict[str, str]:
    """Load the SQL row validation condition for each source table that declares one."""
    table_configs = Sources.from_file(SOURCES_FILE).declared["source_db"]
    return {
        name: config.checks.condition
        for name, config in table_configs.items()
        if config.checks.condition
    }


def load_equivalent_sql(job: Callable[..., DataFrame]) -> str | None:
    """Load a job's equivalent DuckDB query from its directory, or return None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
