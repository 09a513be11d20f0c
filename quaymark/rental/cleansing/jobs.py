"""Jobs for cross-row data quality issues: spelling variants, near-duplicates and broken chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from quaymark.functions.frames import prepend_literal_columns, union_all
from quaymark.functions.text import normalize_text
from quaymark.operators import graphs, spelling
from quaymark.rental.cleansing.cascade import quarantine_with_dependants
from quaymark.rental.project import open_tables, open_warehouse
from quaymark.sources.warehouse import Warehouse

NAME_COLUMNS = {
    "category": "name",
    "film_language": "name",
    "actor": "last_name",
    "film": "rating",
    "inventory": "copy_state",
}


def naming_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and codes with inconsistent spellings, and suggest the most frequent variant."""
    read = open_tables(spark, data_dir).read
    names = union_all(
        prepend_literal_columns(
            read(table).select(col(column).alias("name")),
            table_name=table,
            column_name=column,
        )
        for table, column in NAME_COLUMNS.items()
    )
    return spelling.find_spelling_variants(names, "name")


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of film titles at edit distance 1, which the uniqueness check misses."""
    pairs = spelling.find_one_edit_pairs(
        open_tables(spark, data_dir).read("film"), "title"
    )
    return pairs.withColumnsRenamed({"text_a": "title_a", "text_b": "title_b"})


def prequel_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each film's prequel chain to detect dangling references and cycles."""
    return graphs.resolve_parent_chains(
        open_tables(spark, data_dir).read("film"), "film_id", "prequel_id"
    )


def duplicate_actor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster actor IDs connected by shared names, using the lowest as the canonical ID."""
    first_name = normalize_text("first_name")
    last_name = normalize_text("last_name")
    full_name = when(
        (first_name != "") & (last_name != ""), struct(first_name, last_name)
    )
    actors = open_tables(spark, data_dir).read("actor").withColumn("name", full_name)
    return graphs.cluster_by_shared_value(actors, "actor_id", "name")


def cascade_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid rows and any rows orphaned by their removal, and report their keys."""
    tables = open_tables(spark, data_dir)
    return quarantine_with_dependants(tables, open_warehouse(tables, warehouse))
