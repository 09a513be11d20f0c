"""Build the denormalized film catalog.

Each input is reduced to one row per film before the final joins. This prevents join fan-out from
duplicate keys and avoids skew from films that account for a large share of the inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_set, lit, sort_array

from quaymark.functions.frames import union_all
from quaymark.operators.distinct import (
    distinct_key_value_pairs,
    partial_distinct_counts,
)
from quaymark.operators.loads import latest_per_key
from quaymark.operators.skew import skew_join
from quaymark.rental.project import UPDATED_AT
from quaymark.sources.base import Store

COUNT_COLUMNS = ["actor_count", "copy_count", "store_count"]


def build_film_catalog(tables: Store) -> DataFrame:
    """Return one row per film ID: title, language, categories, and actor, copy and store counts."""
    catalog = _titles(tables)
    for aggregate_df in (_categories(tables), _counts(tables)):
        catalog = catalog.join(aggregate_df, "film_id", "left")
    return catalog.fillna(0, COUNT_COLUMNS)


def _titles(tables: Store) -> DataFrame:
    films = tables.read("film").select("film_id", "title", "language_id", UPDATED_AT)
    latest_films = latest_per_key(
        films.dropna(subset="film_id"), ["film_id"], [UPDATED_AT]
    )
    languages = tables.read("film_language")
    names = languages.groupBy("language_id").agg(F.min("name").alias("language_name"))
    return skew_join(latest_films, names, ["language_id"]).select(
        "film_id", "title", "language_name"
    )


def _categories(tables: Store) -> DataFrame:
    names = tables.read("category").select("category_id", "name").dropna().distinct()
    links = tables.read("film_category").select("film_id", "category_id")
    # The collected set is bounded by the category table's size, however many links a film has.
    concatenated_names = array_join(sort_array(collect_set("name")), "|")
    film_categories = skew_join(links, names, ["category_id"], "inner")
    return film_categories.groupBy("film_id").agg(
        concatenated_names.alias("categories")
    )


def _counts(tables: Store) -> DataFrame:
    partial_counts = union_all([_cast_sizes(tables), _inventory_counts(tables)])
    return partial_counts.groupBy("film_id").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def _cast_sizes(tables: Store) -> DataFrame:
    actor_ids = tables.read("actor").select("actor_id")
    film_actors = distinct_key_value_pairs(
        tables.read("film_actor").drop(UPDATED_AT), "actor_id", "film_id", actor_ids
    )
    return film_actors.select("film_id", lit(1).alias("actor_count"))


def _inventory_counts(tables: Store) -> DataFrame:
    return partial_distinct_counts(
        tables.read("inventory"),
        "film_id",
        copy_count="inventory_id",
        store_count="store_id",
    )
