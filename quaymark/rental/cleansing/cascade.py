"""Compute the largest subset of the rental tables that passes all row and integrity rules.

The rules are interdependent, but only the self-referencing prequel rule requires iteration. A film
and its category link satisfy each other's referential checks once both are otherwise valid, as do
an actor and a cast entry. Once the valid films are known, each table can therefore be split into
valid and quarantined rows in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from quaymark.functions.frames import union_with_label, union_all
from quaymark.functions.rows import total
from quaymark.operators.checks import Check, ReferentialCheck, RowCheck
from quaymark.operators.gates import load_valid_rows, filter_valid_rows
from quaymark.operators.graphs import find_satisfiable_ids
from quaymark.operators.skew import skew_join
from quaymark.rental.project import load_row_conditions
from quaymark.session import run_in_parallel
from quaymark.sources.base import Store
from quaymark.sources.scratch import materialize
from quaymark.sources.warehouse import Warehouse


def quarantine_with_dependants(tables: Store, warehouse: Warehouse) -> DataFrame:
    """Write `clean_<table>` and `quarantined_<table>`, and report keys with quarantined rows."""
    rules = _build_rules(tables)

    def split_table(name: str) -> DataFrame:
        clean = warehouse.table(f"clean_{name}")
        quarantine = warehouse.table(f"quarantined_{name}")
        df = tables.read(name)
        load_valid_rows(df, rules[name], clean, quarantine)
        return _count_removed_by_key(clean.read(), quarantine.read(), df.columns[0])

    return union_with_label(
        dict(zip(rules, run_in_parallel(tables.spark, split_table, rules), strict=True))
    )


def _count_removed_by_key(
    valid_df: DataFrame, quarantined_df: DataFrame, key: str
) -> DataFrame:
    """Count removed and retained rows per key, aggregating only keys that had rows removed."""
    removed_counts = quarantined_df.groupBy(key).agg(count("*").alias("removed_rows"))
    retained_df = skew_join(
        valid_df.select(key),
        removed_counts.select(key),
        [key],
        "left_semi",
        nulls_match=True,
    )
    return (
        union_all([removed_counts, retained_df.withColumn("kept_rows", lit(1))])
        .groupBy(col(key).alias("key_value"))
        .agg(
            total("removed_rows").alias("removed_rows"),
            total("kept_rows").alias("kept_rows"),
        )
    )


def _build_rules(tables: Store) -> dict[str, list[Check]]:
    """Build each table's rules, checking references against the other tables' valid keys."""
    read = tables.read
    conditions = load_row_conditions()

    category_ids = read("category").select("category_id")
    category_check = ReferentialCheck(
        "category_unknown", ["category_id"], category_ids, ignore_nulls=False
    )
    categorised_film_ids = _get_valid_keys(
        read("film_category"), category_check, "film_id"
    )
    base_film_checks = [
        RowCheck("year_invalid", conditions["film"]),
        ReferentialCheck(
            "language_unknown",
            ["language_id"],
            read("film_language").select("language_id"),
        ),
        ReferentialCheck(
            "no_category", ["film_id"], categorised_film_ids, ignore_nulls=False
        ),
    ]
    candidates = filter_valid_rows(read("film"), base_film_checks).select(
        "film_id", "prequel_id"
    )
    valid_film_ids = materialize(find_satisfiable_ids(candidates.toDF("id", "needs")))
    film_fk_check = ReferentialCheck(
        "film_removed", ["film_id"], valid_film_ids, ignore_nulls=False
    )

    name_check = RowCheck("name_missing", conditions["actor"])
    named_actor_ids = filter_valid_rows(read("actor"), [name_check]).select("actor_id")
    credited_actor_ids = _get_valid_keys(read("film_actor"), film_fk_check, "actor_id")
    return {
        "film": [
            *base_film_checks,
            ReferentialCheck("prequel_removed", ["prequel_id"], valid_film_ids),
        ],
        "film_category": [film_fk_check, category_check],
        "actor": [
            name_check,
            ReferentialCheck(
                "in_no_film", ["actor_id"], credited_actor_ids, ignore_nulls=False
            ),
        ],
        "film_actor": [
            film_fk_check,
            ReferentialCheck(
                "actor_removed", ["actor_id"], named_actor_ids, ignore_nulls=False
            ),
        ],
        "inventory": [film_fk_check],
    }


def _get_valid_keys(df: DataFrame, check: Check, key: str) -> DataFrame:
    return materialize(filter_valid_rows(df, [check]).select(key).distinct())
