"""Data quality jobs that report check results and list violations in the rental tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quaymark.functions.frames import (
    prepend_literal_columns,
    union_with_label,
    union_all,
)
from quaymark.functions.rows import explode_records
from quaymark.functions.text import normalize_for_collation
from quaymark.operators import violations
from quaymark.operators.checks import (
    ROW_COUNT,
    WARN,
    ReferentialCheck,
    CheckSuite,
    UniqueCheck,
    expected_value,
    require_non_empty,
    table_row_counts,
)
from quaymark.rental.project import (
    KEYS,
    LANDED_TABLES,
    SOURCE_TABLES,
    UPDATED_AT,
    load_sources,
    open_tables,
    load_row_conditions,
)
from quaymark.sources.base import Store

# Maps each check name to its query and expected value.
EXPECTED_VALUES = {
    "inventory_rows": ("SELECT count(*) FROM ${source_db.inventory}", 1),
    "null_cast_actors": (
        "SELECT count(*) FROM ${source_db.film_actor} WHERE actor_id IS NULL",
        0,
    ),
    "language_count": (
        "SELECT count(DISTINCT language_id) FROM ${source_db.film_language}",
        30,
    ),
    "latest_release_year": ("SELECT max(release_year) FROM ${source_db.film}", 2024),
}

# The column that identifies a row in reports; link tables have no primary key of their own.
ROW_KEYS = {**KEYS, "film_actor": "film_id", "film_category": "film_id"}


def film_catalog_suite(tables: Store) -> CheckSuite:
    """Build the film catalog check suite; `violations` gives the failing records of each check."""
    categorized_films_df = tables.read("film_category").select("film_id")
    checks = {
        "film": [
            ROW_COUNT,
            UniqueCheck("uniqueness", ["title"], severity=WARN),
            ReferentialCheck(
                "integrity", ["film_id"], categorized_films_df, ignore_nulls=False
            ),
        ],
        "film_actor": [UniqueCheck("consistency", ["actor_id", "film_id"])],
    }
    return CheckSuite(tables.read_each(*checks), checks)


def film_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the film count, duplicate titles, uncategorized films and duplicate cast entries."""
    return film_catalog_suite(open_tables(spark, data_dir)).report()


def table_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and duplicate keys for the keyed source tables, scanning each key once."""
    checks = {
        name: [ROW_COUNT, UniqueCheck("uniqueness", [key], severity=WARN)]
        for name, key in KEYS.items()
    }
    return CheckSuite(open_tables(spark, data_dir).read_each(*checks), checks).report()


def declared_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared source table checks, flagging any whose definition is incomplete."""
    return load_sources(open_tables(spark, data_dir)).suite("source_db").report()


def check_not_empty(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Report each source table's row count. If `gate` is set, raise when any table is empty."""
    tables = open_tables(spark, data_dir).read_each(*SOURCE_TABLES)
    if gate:
        require_non_empty(tables)
    return table_row_counts(tables)


def check_expected_value(
    spark: SparkSession,
    data_dir: str,
    checks: Mapping[str, tuple[str, Any]] = EXPECTED_VALUES,
) -> DataFrame:
    """Compare the results of scalar queries with their expected values."""
    sources = load_sources(open_tables(spark, data_dir))
    return union_all(
        expected_value(name, sources.query(sql), expected)
        for name, (sql, expected) in checks.items()
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the keyed source tables."""
    tables = open_tables(spark, data_dir)
    keys_df = union_with_label(
        {
            name: tables.read(name).select(key).toDF("key_value")
            for name, key in KEYS.items()
        }
    )
    return violations.find_duplicate_values(keys_df, keys_df.columns)


def check_unique_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate film titles, both by exact match and ignoring case and trailing spaces."""
    title_variants = explode_records(
        [
            {"comparison": "exact", "title": col("title")},
            {"comparison": "folded", "title": normalize_for_collation("title")},
        ]
    )
    titles_df = open_tables(spark, data_dir).read("film").select(title_variants)
    return violations.find_duplicate_values(titles_df, titles_df.columns)


def check_unique_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actors who appear more than once in the same film."""
    film_actor_df = open_tables(spark, data_dir).read("film_actor")
    return violations.find_duplicate_values(film_actor_df, ["actor_id", "film_id"])


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicates in nullable columns whose non-null values must be unique."""
    tables = open_tables(spark, data_dir)

    def find_duplicates(table: str, column: str) -> DataFrame:
        duplicates_df = violations.find_duplicate_values(
            tables.read(table), [column], ignore_nulls=True
        )
        report_df = duplicates_df.select(
            col(column).cast("string").alias("checked_value"), "row_count"
        )
        return prepend_literal_columns(report_df, table_name=table, column_name=column)

    return union_all(
        [
            find_duplicates("category", "category_id"),
            find_duplicates("inventory", "barcode"),
        ]
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan rows, whose foreign key has no matching parent row."""
    tables = open_tables(spark, data_dir)

    def find_orphans(child: str, parent: str) -> DataFrame:
        column = KEYS[parent]
        child_df = (
            tables.read(child)
            .select(ROW_KEYS[child], column)
            .toDF("row_key", "missing_value")
        )
        orphans_df = violations.find_unmatched_rows(
            child_df, ["missing_value"], tables.read(parent).select(column)
        )
        return prepend_literal_columns(orphans_df, table_name=child, column_name=column)

    parents = {"film": "film_language", "film_actor": "actor", "inventory": "film"}
    return union_all(find_orphans(child, parent) for child, parent in parents.items())


def check_unreferenced_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actors who do not appear in any film."""
    tables = open_tables(spark, data_dir)
    film_actor_df = tables.read("film_actor").select("actor_id")
    return violations.find_unmatched_rows(
        tables.read("actor").drop(UPDATED_AT), ["actor_id"], film_actor_df
    )


def check_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films that have no category link, including those with a null key."""
    tables = open_tables(spark, data_dir)
    films_df = tables.read("film").select("film_id", "title")
    categorized_films_df = tables.read("film_category").select("film_id")
    return violations.find_unmatched_rows(
        films_df, ["film_id"], categorized_films_df, ignore_nulls=False
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that violate their table's declared condition."""
    tables = open_tables(spark, data_dir)

    def find_invalid_rows(name: str, condition: str) -> DataFrame:
        invalid_df = violations.find_rule_violations(tables.read(name), condition)
        return invalid_df.select(col(ROW_KEYS[name]).alias("row_key"), UPDATED_AT)

    return union_with_label(
        {
            name: find_invalid_rows(name, condition)
            for name, condition in load_row_conditions().items()
        }
    )


def filter_by_condition(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, str] | None = None,
    columns: Sequence[str] = (UPDATED_AT,),
) -> DataFrame:
    """Select the key and `columns` of the rows that satisfy their table's SQL condition.

    By default, returns the valid actors, categories and films.
    """
    tables = open_tables(spark, data_dir)
    if conditions is None:
        conditions = {
            name: rule for name, rule in load_row_conditions().items() if name in KEYS
        }

    def filter_table(name: str, condition: str) -> DataFrame:
        filtered_df = tables.read(name).where(condition)
        return filtered_df.select(col(ROW_KEYS[name]).alias("row_key"), *columns)

    return union_with_label(
        {name: filter_table(name, condition) for name, condition in conditions.items()}
    )


def null_aware_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity with NOT IN null semantics, matching the source database."""
    tables = open_tables(spark, data_dir)

    def find_unmatched(table: str, column: str, reference_table: str) -> DataFrame:
        df = (
            tables.read(table)
            .select(KEYS[table], column)
            .toDF("row_key", "checked_value")
        )
        return violations.filter_not_in(
            df, "checked_value", tables.read(reference_table).select(column)
        )

    return union_with_label(
        {
            "actor": find_unmatched("actor", "actor_id", "film_actor"),
            "film": find_unmatched("film", "language_id", "film_language"),
        }
    )


def repeats_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that have more cast entries than distinct actors."""
    film_actor_df = open_tables(spark, data_dir).read("film_actor")
    films_df = violations.find_groups_with_duplicates(
        film_actor_df, "film_id", "actor_id"
    )
    return films_df.toDF("film_id", "cast_entries", "distinct_actors")


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys as exact duplicates or conflicts, listing the columns that differ."""
    tables = open_tables(spark, data_dir)

    def find_conflicts(name: str) -> DataFrame:
        conflicts_df = violations.find_key_conflicts(tables.read(name), KEYS[name])
        return conflicts_df.withColumnRenamed(KEYS[name], "key_value")

    return union_with_label({name: find_conflicts(name) for name in LANDED_TABLES})
