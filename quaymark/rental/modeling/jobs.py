"""Jobs that publish views and tables derived from the rental tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quaymark.functions.frames import union_with_label
from quaymark.operators.feeds import validity_periods
from quaymark.operators.loads import copy_new_rows
from quaymark.operators.summaries import IncrementalAggregate
from quaymark.plans.models import Models, parse_models
from quaymark.plans.settings import read_document
from quaymark.rental.modeling.catalog import build_film_catalog
from quaymark.rental.project import (
    INVENTORY_FEED,
    MODELS_FILE,
    UPDATED_AT,
    load_sources,
    open_tables,
    open_warehouse,
)
from quaymark.sources.warehouse import Warehouse


def model_build_and_test(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the starter and actor models, then run their declared column tests."""
    models = _models(spark, data_dir, warehouse)
    models.build("starter_view", "matched_actors")
    return models.test().select(
        "model_name",
        "test_name",
        "materialization",
        "rows_checked",
        "failures",
        "status",
    )


def model_group_deployment(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    settings: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Deploy the grouped models to their configured targets, and describe the deployed models.

    If provided, `settings` is used instead of the project's models file.
    """
    settings = settings or read_document(MODELS_FILE)
    sources = load_sources(open_tables(spark, data_dir))
    warehouse = warehouse or Warehouse.scratch(spark, "models")
    models = Models(parse_models(settings), sources, warehouse)
    grouped_model_names = [
        config["name"] for config in settings["models"] if "group" in config
    ]
    models.build(*grouped_model_names)
    return models.describe(*grouped_model_names)


def matched_actor_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a view of the loaded actors whose keys still exist in the source."""
    models = _models(spark, data_dir, warehouse)
    models.build("matched_actors")
    return models.read("matched_actors")


def model_chain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize loaded films with a valid year, and publish a view of the family-rated ones."""
    models = _models(spark, data_dir, warehouse)
    models.build("family_films")
    return models.read("family_films")


def model_view_and_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the named actors as both a view and a table. Only the view reflects later loads."""
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(tables, warehouse, "raw_actor")
    models = Models.from_file(MODELS_FILE, load_sources(tables, warehouse), warehouse)
    models.build("named_actors", "named_actors_snapshot")
    copy_new_rows(tables.table("actor"), warehouse.table("raw_actor"), "actor_id")
    model_dfs = {
        "view": models.read("named_actors"),
        "table": models.read("named_actors_snapshot"),
    }
    return union_with_label(model_dfs, "materialization")


def film_catalog_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one row per film with its language, categories, and actor and inventory counts."""
    tables = open_tables(spark, data_dir)
    catalog = open_warehouse(tables, warehouse).table("film_catalog")
    catalog.replace(build_film_catalog(tables))
    return catalog.read()


def incremental_stock_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the per-film inventory aggregate, reading only unprocessed rows."""
    tables = open_tables(spark, data_dir)
    stock_aggregate = IncrementalAggregate(
        open_warehouse(tables, warehouse).table("film_stock"),
        group_by=["film_id"],
        key="inventory_id",
        measures={
            "row_count": (F.sum, lit(1)),
            "rented_rows": (F.sum, col("copy_state").eqNullSafe("rented").cast("int")),
            "latest_update": (F.max, col(UPDATED_AT)),
        },
    )
    for table_name in ("raw_inventory", "inventory"):
        stock_aggregate.add(tables.read(table_name))
    return stock_aggregate.table.read().select(
        "film_id", "row_count", "rented_rows", "max_inventory_id", "latest_update"
    )


def change_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each inventory item's store and state from the change feed."""
    tables = open_tables(spark, data_dir)
    history = open_warehouse(tables, warehouse).table("inventory_history")
    feed = tables.read("inventory_feed")
    history.replace(validity_periods(feed, INVENTORY_FEED, ["store_id", "copy_state"]))
    return history.read()


def _models(spark: SparkSession, data_dir: str, warehouse: Warehouse | None) -> Models:
    tables = open_tables(spark, data_dir)
    return Models.from_file(
        MODELS_FILE, load_sources(tables), open_warehouse(tables, warehouse)
    )
