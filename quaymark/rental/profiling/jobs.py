"""Profiling jobs that inform the choice of keys, validation rules, casts and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from quaymark.functions.frames import union_with_label
from quaymark.operators import discovery, sketches
from quaymark.operators.discovery import ColumnRef, ForeignKey
from quaymark.operators.profiles import profile_columns
from quaymark.rental.project import KEYS, SOURCE_TABLES, open_tables

FOREIGN_KEYS = [
    ForeignKey(ColumnRef(child, column), ColumnRef(parent, KEYS[parent]))
    for child, column, parent in (
        ("film", "language_id", "film_language"),
        ("film", "prequel_id", "film"),
        ("film_actor", "actor_id", "actor"),
        ("film_actor", "film_id", "film"),
        ("film_category", "category_id", "category"),
        ("film_category", "film_id", "film"),
        ("inventory", "film_id", "film"),
    )
]
HEAVY_KEY_COLUMNS = {
    "inventory": ["film_id", "store_id"],
    "film_actor": ["actor_id"],
    "film": ["language_id"],
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, distinct counts, lengths and ranges for every source column."""
    return profile_columns(open_tables(spark, data_dir).read_each(*SOURCE_TABLES))


def referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every foreign key for orphan rows, unreferenced parents and maximum fan-out."""
    tables = open_tables(spark, data_dir).read_each(*SOURCE_TABLES)
    return discovery.audit_foreign_keys(tables, FOREIGN_KEYS)


def candidate_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every column and column pair as a candidate key for tables with no declared key."""
    tables = open_tables(spark, data_dir).read_each(
        "film_actor", "film_category", "inventory"
    )
    return discovery.rate_candidate_keys(tables)


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest undeclared foreign keys by measuring each ID column's containment in each key."""
    tables = open_tables(spark, data_dir).read_each(*SOURCE_TABLES)
    id_columns = [
        ColumnRef(name, column)
        for name, df in tables.items()
        for column in df.columns
        if column.endswith("_id")
    ]
    return discovery.measure_containment(
        tables, id_columns, [ColumnRef(*key) for key in KEYS.items()]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for every column of the large tables, with one scan per table."""
    tables = open_tables(spark, data_dir).read_each("film", "film_actor", "inventory")
    return union_with_label(
        {name: sketches.estimate_distinct(df) for name, df in tables.items()}
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of numeric film columns and text lengths, for range rules and limits."""
    numeric_columns = (
        "release_year",
        "runtime_minutes",
        "rental_rate",
        "replacement_cost",
    )
    measures = {name: col(name) for name in numeric_columns}
    measures |= {f"{name}_length": length(name) for name in ("title", "description")}
    films_df = open_tables(spark, data_dir).read("film")
    estimates_df = sketches.estimate_percentiles(
        films_df, measures, [1, 25, 50, 75, 99]
    )
    return estimates_df.withColumn("estimate", col("estimate").cast("decimal(12,2)"))


def balanced_key_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 32
) -> DataFrame:
    """Split the skewed inventory keys into ranges with similar row counts, for parallel reloads."""
    inventory_df = open_tables(spark, data_dir).read("inventory")
    return sketches.compute_balanced_ranges(inventory_df, "inventory_id", ranges)


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and hot keys: values that make up at least 1% of a foreign key column."""
    tables = open_tables(spark, data_dir)
    return union_with_label(
        {
            name: sketches.find_heavy_hitters(tables.read(name), columns)
            for name, columns in HEAVY_KEY_COLUMNS.items()
        }
    )
