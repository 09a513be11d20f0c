"""Discovery and auditing of candidate keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    rank,
    try_divide,
    when,
)

from quaymark.functions.frames import create_literal_df, union_with_label, union_all
from quaymark.functions.rows import all_of, total
from quaymark.operators.profiles import TableStats, value_counts
from quaymark.operators.skew import skew_join, with_size_stats, split_for_grouping
from quaymark.operators.violations import find_duplicate_values
from quaymark.session import run_in_parallel
from quaymark.sources.scratch import materialize

MAX_ID_COLUMNS = 63
NEARLY_UNIQUE_THRESHOLD = 0.5
SPARSE_THRESHOLD = 0.1


class ColumnRef(NamedTuple):
    table: str
    column: str


class ForeignKey(NamedTuple):
    child: ColumnRef
    parent: ColumnRef


def rate_candidate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every column and column pair as a key, ranked per table by distinct count."""
    spark = next(iter(tables.values())).sparkSession
    table_counts = run_in_parallel(spark, _candidate_counts, tables.values())
    counts_df = union_with_label(dict(zip(tables, table_counts, strict=True)))
    rank_window = Window.partitionBy("table_name").orderBy(desc("distinct_values"))
    return (
        counts_df.groupBy("table_name", "candidate")
        .agg(
            total("row_count").alias("row_count"),
            total("null_rows").alias("null_rows"),
            (total("row_count") - total("null_rows") - total("surplus")).alias(
                "distinct_values"
            ),
            total("surplus").alias("surplus_rows"),
        )
        .withColumn("is_key", expr("row_count > 0 AND distinct_values = row_count"))
        .withColumn("key_rank", rank().over(rank_window))
    )


def _candidate_counts(rows: DataFrame) -> DataFrame:
    """Return partial counts per candidate key, for the caller to sum.

    Pairs that include a nearly unique column would each shuffle the whole table. A pair can have
    duplicates only where that column does, so these pairs are counted on just those few rows. The
    cardinality estimate that selects such columns affects performance, not the counts.
    """
    candidates = [*combinations(rows.columns, 1), *combinations(rows.columns, 2)]
    stats = TableStats.of(rows, candidates)
    null_counts_df = create_literal_df(
        rows.sparkSession,
        [
            (stats.size, set_no, stats.null_rows[candidate])
            for set_no, candidate in enumerate(candidates)
        ],
        "row_count bigint, set_no int, null_rows bigint",
    )
    partial_counts = [_with_candidate_names(null_counts_df, candidates)]

    for columns in _group_columns_for_scan(_nearly_unique_columns(stats), stats):
        duplicates_df = _filter_rows_with_duplicates(rows, columns, stats)
        for column in columns:
            column_candidates = [
                candidate for candidate in candidates if column in candidate
            ]
            partial_counts.append(
                _count_duplicates(
                    duplicates_df.where(isnotnull(column)), column_candidates
                )
            )
            candidates = [
                candidate for candidate in candidates if column not in candidate
            ]
        rows = rows.drop(*columns)
    if candidates:
        partial_counts.append(_count_duplicates(rows, candidates, stats))
    return union_all(partial_counts)


def _nearly_unique_columns(stats: TableStats) -> list[str]:
    non_null_counts = {
        name: stats.size - stats.null_rows[(name,)] for name in stats.values
    }
    return [
        name
        for name, cardinality in stats.values.items()
        if cardinality > NEARLY_UNIQUE_THRESHOLD * non_null_counts[name]
    ]


def _group_columns_for_scan(
    columns: Sequence[str], stats: TableStats
) -> list[list[str]]:
    """Group the dense columns and isolate each sparse one, to keep its nulls out of joins."""
    sparse_cols = [
        name
        for name in columns
        if stats.null_rows[(name,)] > SPARSE_THRESHOLD * stats.size
    ]
    dense_cols = [name for name in columns if name not in sparse_cols]
    return ([dense_cols] if dense_cols else []) + [[name] for name in sparse_cols]


def _filter_rows_with_duplicates(
    rows: DataFrame, columns: Sequence[str], stats: TableStats
) -> DataFrame:
    """Keep rows with a duplicate in any of `columns`, nulling out those columns' unique values."""
    any_not_null = ~all_of(map(isnull, columns))
    masked_df = rows.where(any_not_null)
    for column in columns:
        duplicates_df = union_all(
            find_duplicate_values(split_df, [column], ignore_nulls=True).select(column)
            for split_df in split_for_grouping(
                rows.select(column), column, stats.size, 1, stats.sample
            )
        )
        flags_df = with_size_stats(duplicates_df).withColumn("_repeats", lit(True))
        masked_df = (
            skew_join(masked_df, flags_df, [column], keys_from=rows)
            .withColumn(column, when(col("_repeats"), col(column)))
            .drop("_repeats")
        )
    return materialize(masked_df.where(any_not_null).hint("rebalance"))


def _count_duplicates(
    rows: DataFrame,
    candidates: Sequence[tuple[str, ...]],
    stats: TableStats | None = None,
) -> DataFrame:
    """Count duplicate rows per candidate key, excluding first occurrences and keys with nulls."""
    counts_df = value_counts(rows, candidates, stats).where("count > 1")
    non_null_count = sum(
        isnotnull(name).cast("int")
        for name in rows.columns
        if name in counts_df.columns
    )
    has_no_nulls = non_null_count == lit(list(map(len, candidates)))[col("set_no")]
    duplicate_count = F.sum(col("count") - 1).alias("surplus")
    return _with_candidate_names(
        counts_df.where(has_no_nulls).groupBy("set_no").agg(duplicate_count), candidates
    )


def _with_candidate_names(
    counts_df: DataFrame, candidates: Sequence[tuple[str, ...]]
) -> DataFrame:
    return counts_df.withColumn(
        "candidate", lit(list(map(",".join, candidates)))[col("set_no")]
    )


def measure_containment(
    tables: Mapping[str, DataFrame],
    children: Sequence[ColumnRef],
    parents: Sequence[ColumnRef],
) -> DataFrame:
    """Compute the fraction of each child column's distinct values found in each parent key.

    A single shuffle assigns every value a bitmask of the columns that contain it. The metrics for
    all column pairs are then derived from the mask counts, without joining the tables.
    """
    columns = list(dict.fromkeys([*children, *parents]))
    if len(columns) > MAX_ID_COLUMNS:
        raise ValueError(f"compare at most {MAX_ID_COLUMNS} columns in one call")
    bits = {column: 1 << position for position, column in enumerate(columns)}
    values_df = union_all(
        tables[table].select(
            col(name).alias("value"), lit(bit).cast("bigint").alias("bit")
        )
        for (table, name), bit in bits.items()
    )
    value_masks_df = (
        values_df.dropna().groupBy("value").agg(bit_or("bit").alias("mask"))
    )
    mask_counts_df = value_masks_df.groupBy("mask").count()

    pairs = [
        (child, parent) for child in children for parent in parents if child != parent
    ]
    required_masks = {
        *bits.values(),
        *(bits[child] | bits[parent] for child, parent in pairs),
    }
    intersection_counts_df = (
        mask_counts_df.select(
            "*",
            explode(lit(sorted(required_masks)).cast("array<bigint>")).alias("bits"),
        )
        .where(col("mask").bitwiseAND(col("bits")) == col("bits"))
        .groupBy("bits")
        .agg(F.sum("count").alias("values"))
    )
    metric_masks_df = create_literal_df(
        mask_counts_df.sparkSession,
        [
            (*child, parent.table, metric, mask)
            for child, parent in pairs
            for metric, mask in (
                ("child_values", bits[child]),
                ("parent_values", bits[parent]),
                ("shared_values", bits[child] | bits[parent]),
            )
        ],
        "child_table string, child_column string, parent_table string, figure string, bits bigint",
    )
    metrics = ["child_values", "parent_values", "shared_values"]
    return (
        metric_masks_df.join(intersection_counts_df, "bits", "left")
        .groupBy("child_table", "child_column", "parent_table")
        .agg(*[total("values", col("figure") == name).alias(name) for name in metrics])
        .withColumn("containment", try_divide("shared_values", "child_values"))
        .withColumn("coverage", try_divide("shared_values", "parent_values"))
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Report null and orphaned child rows, unused parent keys and max fan-out per foreign key.

    Child and parent values of all foreign keys are counted in one shuffle, with no table joins.
    """
    values_df = union_all(
        tables[table].select(
            lit(fk_index).alias("link_no"),
            col(column).alias("value"),
            lit(is_child).alias("is_child"),
        )
        for fk_index, fk in enumerate(foreign_keys)
        for (table, column), is_child in ((fk.child, True), (fk.parent, False))
    )
    counts_df = values_df.groupBy("link_no", "value").agg(
        count_if("is_child").alias("children"),
        bool_or(~col("is_child")).alias("is_parent"),
    )
    child_count = col("children")
    is_not_null = col("value").isNotNull()
    has_parent = is_not_null & col("is_parent")
    is_orphan = is_not_null & ~col("is_parent")
    metrics_df = counts_df.groupBy("link_no").agg(
        total(child_count).alias("child_rows"),
        total(child_count, ~is_not_null).alias("null_rows"),
        total(child_count, is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(has_parent & (child_count == 0)).alias("unused_parent_keys"),
        F.max(when(has_parent, child_count)).alias("max_children"),
    )
    foreign_keys_df = create_literal_df(
        values_df.sparkSession,
        [
            (fk_index, *fk.child, fk.parent.table)
            for fk_index, fk in enumerate(foreign_keys)
        ],
        "link_no int, child_table string, child_column string, parent_table string",
    )
    return foreign_keys_df.join(metrics_df, "link_no", "left").fillna(0).drop("link_no")
