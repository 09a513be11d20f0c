"""Exact column profiling, used to choose keys, validation rules, casts and length limits."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    grouping,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, StringType

from quaymark.functions.frames import create_literal_df, union_with_label, union_all
from quaymark.functions.rows import all_of, all_not_null, explode_records, total
from quaymark.functions.text import is_blank
from quaymark.operators.checks import Check
from quaymark.operators.gates import with_violation_flags
from quaymark.operators.skew import GROUPS_PER_TASK, ValueSample, split_for_grouping
from quaymark.session import run_in_parallel

NUMERIC_TYPE = "decimal(21,2)"

IndexedColumnSets = Mapping[int, Sequence[str]]


@dataclass(frozen=True)
class TableStats:
    """Table statistics for planning count aggregations. Only `values` and `sample` are approximate."""

    size: int
    values: Mapping[str, int]
    null_rows: Mapping[tuple[str, ...], int]
    sample: ValueSample

    @classmethod
    def of(
        cls, rows: DataFrame, null_column_sets: Sequence[tuple[str, ...]] = ()
    ) -> TableStats:
        """Count rows, distinct values per column and rows with a null per column set in one scan."""
        row_count, distinct_counts, null_counts = rows.agg(
            count("*"),
            array(*[approx_count_distinct(name) for name in rows.columns]),
            array(*[count_if(~all_not_null(columns)) for columns in null_column_sets]),
        ).first()
        return cls(
            row_count,
            dict(zip(rows.columns, distinct_counts, strict=True)),
            dict(zip(null_column_sets, null_counts, strict=True)),
            ValueSample(rows),
        )


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type and null count, computed in one scan."""
    counts_df = rows.agg(
        count("*").alias("row_count"), array(*map(count, rows.columns)).alias("filled")
    )
    return counts_df.select(
        explode_records(
            {
                "column_name": field.name,
                "column_no": position + 1,
                "data_type": field.dataType.simpleString(),
                "row_count": col("row_count"),
                "null_rows": col("row_count") - col("filled")[position],
            }
            for position, field in enumerate(rows.schema)
        )
    )


def value_counts(
    rows: DataFrame,
    column_sets: Sequence[Sequence[str]],
    stats: TableStats | None = None,
) -> DataFrame:
    """Return the exact `count` of each value per column set, using more tasks for larger tables.

    `set_no` is the index of the set; columns outside it are null. Low-cardinality sets are
    aggregated during the scan. The others are aggregated after a shuffle on their
    highest-cardinality column, with one shuffle for all sets sharing that column. Cardinality
    estimates affect only performance, not the counts. The input is read several times, so
    materialize an expensive DataFrame first, and pass its `stats` if available.
    """
    indexed_sets = dict(enumerate(column_sets))
    used_cols = _used_columns(rows, indexed_sets)
    stats = stats or TableStats.of(rows.select(*used_cols))
    sets_by_shuffle_key, low_cardinality_sets = _group_sets_by_shuffle_key(
        rows, indexed_sets, stats
    )
    count_dfs = (
        [_count_set_values(rows, low_cardinality_sets)] if low_cardinality_sets else []
    )
    for shuffle_key, shuffle_sets in sets_by_shuffle_key.items():
        projected_df = rows.select(*_used_columns(rows, shuffle_sets))
        splits = split_for_grouping(
            projected_df, shuffle_key, stats.size, len(shuffle_sets), stats.sample
        )
        count_dfs += [_count_set_values(split, shuffle_sets) for split in splits]
    return union_all(count_dfs).select(*used_cols, "set_no", "count")


def _used_columns(rows: DataFrame, column_sets: IndexedColumnSets) -> list[str]:
    return [
        name
        for name in rows.columns
        if any(name in columns for columns in column_sets.values())
    ]


def _group_sets_by_shuffle_key(
    rows: DataFrame, column_sets: IndexedColumnSets, stats: TableStats
) -> tuple[dict[str, IndexedColumnSets], IndexedColumnSets]:
    """Return the column sets per shuffle key, and the rest, whose combined groups fit in one task."""
    row_count = stats.size
    if row_count * len(column_sets) <= GROUPS_PER_TASK:
        return {}, column_sets
    used_cols = _used_columns(rows, column_sets)
    # Count null as an additional distinct value.
    cardinalities = {name: stats.values[name] + 1 for name in used_cols}
    group_counts = {
        i: min(row_count, math.prod(map(cardinalities.get, columns)))
        for i, columns in column_sets.items()
    }
    sets_by_shuffle_key = {}
    remaining_sets = dict(column_sets)
    for column in sorted(used_cols, key=cardinalities.get, reverse=True):
        if sum(map(group_counts.get, remaining_sets)) <= GROUPS_PER_TASK:
            break
        if matching_indices := [
            i for i in remaining_sets if column in remaining_sets[i]
        ]:
            sets_by_shuffle_key[column] = {
                i: remaining_sets.pop(i) for i in matching_indices
            }
    return sets_by_shuffle_key, remaining_sets


def _count_set_values(rows: DataFrame, column_sets: IndexedColumnSets) -> DataFrame:
    """Count values per set. Unlike GROUPING SETS, keeps partitioning on a column all sets share."""

    def null_unless_in_set(name: str) -> Column:
        matching_indices = [i for i, columns in column_sets.items() if name in columns]
        if len(matching_indices) == len(column_sets):
            return col(name)
        return when(col("set_no").isin(matching_indices), col(name)).alias(name)

    used_cols = _used_columns(rows, column_sets)
    exploded_df = rows.select(
        *used_cols, explode(lit(list(column_sets))).alias("set_no")
    )
    return exploded_df.groupBy(*map(null_unless_in_set, used_cols), "set_no").count()


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: null and distinct counts, top value frequency, lengths, numeric range."""
    spark = next(iter(tables.values())).sparkSession
    table_metrics = run_in_parallel(spark, _compute_column_metrics, tables.values())
    metrics_df = union_with_label(dict(zip(tables, table_metrics, strict=True)))
    columns_df = create_literal_df(
        spark,
        [
            (name, position, field.name, isinstance(field.dataType, StringType))
            for name, df in tables.items()
            for position, field in enumerate(df.schema)
        ],
        "table_name string, set_no int, column_name string, is_text boolean",
    )
    count_cols = [
        "row_count",
        "null_rows",
        "distinct_values",
        "top_value_rows",
        "blank_rows",
    ]
    return (
        columns_df.join(metrics_df, ["table_name", "set_no"], "left")
        .fillna(0, count_cols)
        .withColumn("blank_rows", when(col("is_text"), col("blank_rows")))
        .drop("set_no", "is_text")
    )


def _compute_column_metrics(rows: DataFrame) -> DataFrame:
    """Compute per-column metrics from value counts.

    In each value count row, all other input columns are null, so coalesce selects the counted one.
    """
    string_cols = [f.name for f in rows.schema if isinstance(f.dataType, StringType)]
    numeric_cols = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, IntegralType | DecimalType)
    ]
    string_value = coalesce(*string_cols, lit(None).cast("string"))
    frequency = col("count")
    is_null = all_of(map(isnull, rows.columns))

    def aggregate_numeric(agg_func: Callable[[str], Column]) -> Column:
        return coalesce(
            *[agg_func(c).try_cast(NUMERIC_TYPE) for c in numeric_cols],
            lit(None).cast(NUMERIC_TYPE),
        )

    counts_df = value_counts(rows, [[name] for name in rows.columns])
    return counts_df.groupBy("set_no").agg(
        total(frequency).alias("row_count"),
        total(frequency, is_null).alias("null_rows"),
        count_if(~is_null).alias("distinct_values"),
        F.max(when(~is_null, frequency)).alias("top_value_rows"),
        total(frequency, is_blank(string_value)).alias("blank_rows"),
        F.min(length(string_value)).alias("min_length"),
        F.max(length(string_value)).alias("max_length"),
        aggregate_numeric(F.min).alias("min_number"),
        aggregate_numeric(F.max).alias("max_number"),
    )


def build_scorecard(
    rows: DataFrame, checks: Sequence[Check], dimensions: Mapping[str, str]
) -> DataFrame:
    """Count the rows failing each check for every combination of dimensions, including subtotals.

    `dimensions` maps a short name to a column. `grain` lists the dimensions a row is grouped by, or
    is "all", which distinguishes subtotal nulls from null values. Subtotals are rolled up from the
    finest-grain aggregates rather than from the input rows.
    """
    dimension_cols = list(dimensions.values())
    violation_cols = [check.name for check in checks]
    base_counts_df = (
        with_violation_flags(rows, checks)
        .groupBy(*dimension_cols)
        .agg(
            count("*").alias("rows_checked"),
            *[count_if(name).alias(name) for name in violation_cols],
            count_if(all_of(~col(name) for name in violation_cols)).alias("sound_rows"),
        )
    )
    count_cols = ["rows_checked", *violation_cols, "sound_rows"]
    grain_labels = [
        when(grouping(column) == 0, name) for name, column in dimensions.items()
    ]
    cube_df = base_counts_df.cube(*dimension_cols).agg(
        concat_ws("_", *grain_labels).alias("grain"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return cube_df.replace("", "all", "grain").select(
        "grain",
        *dimension_cols,
        *count_cols,
        (col("sound_rows") / col("rows_checked")).alias("pass_rate"),
    )
