"""Value counts stay exact when a large table is aggregated in partitions of bounded size."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, expr, spark_partition_id

from quaymark.operators import discovery, profiles, skew
from tests.support import as_multiset, frame

COLUMNS = ["id", "ref", "label", "flag"]
CANDIDATES = [*combinations(COLUMNS, 1), *combinations(COLUMNS, 2)]
# Covers a nearly unique column, two skewed columns, nulls and duplicate rows.
ROWS = [
    (
        n if n % 50 else None,
        n % 90 if n % 3 else 0,
        f"t{n % 41}" if n % 4 else None,
        n % 2 or None,
    )
    for n in [*range(400), *range(60)]
]


@pytest.fixture
def small_tasks(monkeypatch, as_if_large):
    for module in (profiles, skew):
        monkeypatch.setattr(module, "GROUPS_PER_TASK", 100)


@pytest.fixture
def things(spark):
    return frame(spark, "id bigint, ref int, label string, flag int", ROWS)


@pytest.mark.parametrize(
    "key", ["id DIV 2", "IF(id % 2 = 0, -1, id)", "IF(id % 2 = 0, NULL, id)"]
)
def test_high_cardinality_counts_use_more_partitions_than_configured(
    spark, set_conf, key
):
    set_conf("spark.sql.shuffle.partitions", "2")
    mod_exprs = {
        f"mod_{divisor}": f"id % {divisor}"
        for divisor in (99_989, 99_991, 100_003, 100_019)
    }
    columns = {"key": key, **mod_exprs}
    df = spark.range(0, 400_000, 1, 1).selectExpr(*columns.values()).toDF(*columns)
    counts_df = profiles.value_counts(df, [["key", name] for name in mod_exprs])
    partition_stats = (
        counts_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    assert sum(row_count for _, _, row_count in partition_stats) == 4 * 400_000
    assert max(group_count for _, group_count, _ in partition_stats) <= 500_000


def test_split_for_grouping_distributes_hot_key_and_colocates_others(
    spark, small_tasks
):
    df = spark.range(0, 1_200, 1, 1).withColumn(
        "key", expr("IF(id < 600, 0, id DIV 2)")
    )
    regular_df, hot_df = skew.split_for_grouping(df, "key", 1_200)
    assert as_multiset(regular_df) + as_multiset(hot_df) == as_multiset(df)
    assert set(
        as_multiset(regular_df.select("key", spark_partition_id())).values()
    ) == {2}
    assert as_multiset(hot_df.select("key")) == {0: 600}
    assert max(as_multiset(hot_df.select(spark_partition_id())).values()) <= 100


def test_partitioned_value_counts_are_exact(things, small_tasks):
    expected = Counter(
        (
            *[value if name in columns else None for name, value in zip(COLUMNS, row)],
            set_no,
        )
        for set_no, columns in enumerate(CANDIDATES)
        for row in ROWS
    )
    counts_df = profiles.value_counts(things, CANDIDATES)
    assert as_multiset(counts_df) == as_multiset(
        (*value, count) for value, count in expected.items()
    )


def test_values_that_compare_equal_are_grouped_together(spark, small_tasks):
    rows = [("a", 0.0)] * 100 + [("A", -0.0)] + [(f"t{n}", n + 1.0) for n in range(200)]
    df = frame(spark, "name string, amount double", rows)
    df = df.withColumn("name", collate("name", "UTF8_LCASE"))
    counts_df = profiles.value_counts(df, [["name"], ["amount"]]).select(
        "set_no", "count"
    )
    assert as_multiset(counts_df) == {
        (0, 101): 1,
        (0, 1): 200,
        (1, 101): 1,
        (1, 1): 200,
    }


def test_candidate_key_metrics_are_exact_with_partitioned_counts(things, small_tasks):
    expected = []
    for columns in CANDIDATES:
        values = [tuple(row[COLUMNS.index(name)] for name in columns) for row in ROWS]
        non_null = [value for value in values if None not in value]
        expected.append(
            (",".join(columns), len(ROWS) - len(non_null), len(set(non_null)))
        )
    ratings_df = discovery.rate_candidate_keys({"things": things})
    assert as_multiset(
        ratings_df.select("candidate", "null_rows", "distinct_values")
    ) == as_multiset(expected)


def count_scans(df, operator):
    """Return the number of times `operator` scans `df`."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    operator({"things": df.coalesce(1).mapInArrow(count_rows, df.schema)}).collect()
    return rows_read.value / df.count()


def test_rate_candidate_keys_computes_stats_and_samples_once(spark, small_tasks):
    df = frame(
        spark, "a int, b int, c int", [(n % 61, n % 67, n % 71) for n in range(300)]
    )
    stats_scans = 1
    sample_scans = 1
    value_count_scans = 3
    assert (
        count_scans(df, discovery.rate_candidate_keys)
        <= stats_scans + sample_scans + value_count_scans
    )


def test_nearly_unique_columns_share_duplicate_row_scan(spark):
    df = frame(
        spark, "a int, b int, c int", [(n, n % 290, n % 280) for n in range(300)]
    )
    stats_scans = 1
    duplicate_value_scans = 3
    duplicate_row_scans = 1
    total_scans = count_scans(df, discovery.rate_candidate_keys)
    assert total_scans <= stats_scans + duplicate_value_scans + duplicate_row_scans


@pytest.mark.parametrize("is_large", [False, True])
def test_rates_nearly_unique_column_pairs_with_nulls_and_duplicates(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    column_names = ["id", "code", "note", "kind"]
    rows = [(n, f"c{n}", None if n % 3 else f"n{n}", n % 2) for n in range(90)]
    rows += [rows[0], rows[0], rows[1], (3, "other", "n3", 1), (99, "c6", "n6", 0)]
    rows += [(None, "c7", None, 1), (8, None, None, 0), (9, "c10", None, None)]
    rows += [(None, None, "n12", 0), (None, "", "", 1), (None,) * 4] * 2
    expected = []
    for columns in [*combinations(column_names, 1), *combinations(column_names, 2)]:
        values = [
            tuple(row[column_names.index(name)] for name in columns) for row in rows
        ]
        non_null = [value for value in values if None not in value]
        expected.append(
            (
                ",".join(columns),
                len(rows),
                len(rows) - len(non_null),
                len(set(non_null)),
            )
        )
    df = frame(spark, "id bigint, code string, note string, kind int", rows)
    ratings_df = discovery.rate_candidate_keys({"things": df})
    metrics_df = ratings_df.select(
        "candidate", "row_count", "null_rows", "distinct_values"
    )
    assert as_multiset(metrics_df) == as_multiset(expected)
