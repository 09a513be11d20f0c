"""The film catalog computes exact distinct counts while shuffling most rows only once."""

import pytest
from pyspark.sql.functions import spark_partition_id

from quaymark.operators import skew
from quaymark.operators.distinct import (
    distinct_key_value_pairs,
    partial_distinct_counts,
)
from quaymark.rental.modeling.catalog import COUNT_COLUMNS, build_film_catalog
from quaymark.rental.project import SOURCE_SCHEMAS
from quaymark.sources.base import Store
from tests.support import DataFrameTable, as_multiset, frame


class StubTables(Store):
    """Source tables backed by DataFrames. Omitted columns are null and omitted tables are empty."""

    def __init__(self, spark, **table_dfs):
        self.spark, self._given = spark, table_dfs

    def table(self, name):
        empty_df = frame(self.spark, SOURCE_SCHEMAS[name], [])
        return DataFrameTable(
            empty_df.unionByName(
                self._given.get(name, empty_df), allowMissingColumns=True
            )
        )


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize(
    ("table", "columns", "counts"),
    [
        (
            "inventory",
            ["id % 500 AS film_id", "id AS inventory_id", "id AS store_id"],
            (0, 80, 80),
        ),
        (
            "film_actor",
            ["id % 10 AS film_id", "least(id DIV 10, 1999) AS actor_id"],
            (2000, 0, 0),
        ),
    ],
)
def test_inventory_and_film_actor_are_shuffled_once(
    spark, set_conf, table, columns, counts
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(40_000).selectExpr(*columns)
    film_df = spark.range(10).toDF("film_id")
    actor_df = spark.range(4_000).toDF("actor_id")
    catalog_df = build_film_catalog(
        StubTables(spark, film=film_df, actor=actor_df, **{table: df})
    ).select(*COUNT_COLUMNS)
    assert as_multiset(catalog_df) == {counts: 10}
    assert (
        count_shuffled_rows(catalog_df._jdf.queryExecution().executedPlan())
        < 1.25 * 40_000
    )


@pytest.mark.parametrize("hot_repeats", [1, 200])
def test_counts_exclude_nulls_duplicates_and_orphans(spark, as_if_large, hot_repeats):
    inventory = [(1, 10, 5)] * hot_repeats + [
        (1, 10, 6),
        (1, None, 7),
        (1, 11, None),
        (None, 12, 5),
    ]
    inventory += [
        (2, 10, 5),
        (2, 10, 5),
        (2, 10, 6),
        (2, None, 7),
        (2, 13, None),
        (3, None, None),
    ]
    film_actors = (
        [(7, 1)] * hot_repeats
        + [(99, 1)] * hot_repeats
        + [(7, 2), (7, None), (None, 3)]
    )
    film_actors += [(8, 1), (8, 1), (98, 2), (8, 55)]
    tables = StubTables(
        spark,
        film=frame(spark, "film_id bigint", [1, 1, 2, 3, 4, None]),
        actor=frame(spark, "actor_id bigint", [7, 7, 8, 8, None]),
        film_actor=frame(spark, "actor_id bigint, film_id bigint", film_actors),
        inventory=frame(
            spark, "film_id bigint, inventory_id bigint, store_id bigint", inventory
        ),
    )
    expected = [(1, 2, 2, 3), (2, 1, 2, 3), (3, 0, 0, 0), (4, 0, 0, 0)]
    assert as_multiset(
        build_film_catalog(tables).select("film_id", *COUNT_COLUMNS)
    ) == as_multiset(expected)


def test_partition_size_is_bounded_for_large_skewed_input(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 200)
    df = spark.range(8_000).selectExpr(
        "IF(id < 2000, 0, id DIV 2) AS key", "id % 2 AS value"
    )
    for result_df in (
        distinct_key_value_pairs(df, "key", "value", df),
        partial_distinct_counts(df, "key", values="value"),
    ):
        assert max(as_multiset(result_df.select(spark_partition_id())).values()) <= 300
