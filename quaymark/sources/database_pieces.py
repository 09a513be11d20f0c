"""Split a database table into evenly sized read partitions using histograms computed in SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from quaymark.session import run_in_parallel
from quaymark.sources.base import KeyRange
from quaymark.sources.database_sql import key_range_sql, sql_literal, quote

PARTITIONABLE_TYPES = (IntegralType, DecimalType, DateType, TimestampNTZType)
INTEGER_BUCKETS = 1024
LISTED_BUCKETS = 64
MAX_REFINEMENTS = 32


class ReadPartition(NamedTuple):
    """Rows matching `where`, to be split into `wanted` partitions on the first of `columns`.

    `span` is that column's range within these rows, if known from a previous histogram.
    """

    where: str
    columns: Sequence[str]
    wanted: int
    span: KeyRange | None = None

    @property
    def is_final(self) -> bool:
        return self.wanted < 2 or not self.columns


@dataclass(frozen=True)
class PartitionPlanner:
    """Plans parallel reads of `table`, using `query` to run SQL against its database."""

    spark: SparkSession
    query: Callable[[str], DataFrame]
    table: str

    def plan(
        self,
        schema: StructType,
        split_column: str | None,
        where: str,
        num_partitions: int,
    ) -> list[str]:
        """Return about `num_partitions` disjoint predicates covering all rows that match `where`.

        Oversized partitions are split in parallel, using one histogram each.
        """
        candidates = [
            field.name
            for field in schema
            if isinstance(field.dataType, PARTITIONABLE_TYPES)
        ]
        partitions = [
            ReadPartition(
                where,
                sorted(candidates, key=lambda name: name != split_column),
                num_partitions,
            )
        ]
        for _ in range(MAX_REFINEMENTS):
            if not (
                oversized := [
                    partition for partition in partitions if not partition.is_final
                ]
            ):
                break
            partitions = [partition for partition in partitions if partition.is_final]
            for splits in run_in_parallel(self.spark, self._divide, oversized):
                partitions += splits
        return [partition.where for partition in partitions]

    def _divide(self, partition: ReadPartition) -> list[ReadPartition]:
        where, columns, num_partitions, column_range = partition
        column = quote(columns[0])
        buckets = self._histogram(column, where, column_range)
        target_rows = sum(bucket.rows for bucket in buckets) / num_partitions
        ranges = _merge_buckets([b for b in buckets if b.low is not None], target_rows)
        if not ranges:
            return [
                ReadPartition(where, columns[1:] if buckets else (), num_partitions)
            ]

        def count_splits(row_count: int) -> int:
            return min(round(row_count / target_rows), row_count)

        null_count = sum(bucket.rows for bucket in buckets if bucket.low is None)
        splits = [
            ReadPartition(
                f"({where}) AND {column} IS NULL", columns[1:], count_splits(null_count)
            )
        ]
        for index, key_range in enumerate(ranges):
            bounds = [
                (
                    f"{column} >= {sql_literal(key_range.low)}"
                    if index
                    else f"{column} IS NOT NULL"
                )
            ]
            for next_range in ranges[index + 1 : index + 2]:
                bounds.append(f"{column} < {sql_literal(next_range.low)}")
            predicate = " AND ".join([f"({where})", *bounds])
            if key_range.low < key_range.high:
                splits.append(
                    ReadPartition(
                        predicate, columns, count_splits(key_range.rows), key_range
                    )
                )
            else:
                splits.append(
                    ReadPartition(predicate, columns[1:], count_splits(key_range.rows))
                )
        return splits

    def _histogram(
        self, column: str, where: str, key_range: KeyRange | None
    ) -> list[KeyRange]:
        """Count rows per equal-width bucket of a column, with a separate bucket for nulls."""
        from_sql = f"FROM {self.table} WHERE {where}"
        key_range = (
            key_range
            or self._key_ranges(f"SELECT {key_range_sql(column)} {from_sql}")[0]
        )
        if key_range.low is None:
            return [key_range] if key_range.rows else []
        bucketed = f"SELECT {column} AS k, {_bucket_expression(column, key_range)} AS bucket {from_sql}"
        return self._key_ranges(
            f"SELECT {key_range_sql('k')} FROM ({bucketed}) b GROUP BY bucket"
        )

    def _key_ranges(self, sql: str) -> list[KeyRange]:
        return [
            KeyRange(int(count), low, high)
            for count, low, high in self.query(sql).collect()
        ]


def _bucket_expression(column: str, key_range: KeyRange) -> str:
    """Build the bucketing SQL. Only integer arithmetic is portable, so other types use CASE."""
    if isinstance(key_range.low, int):
        return f"{column} / {math.ceil((key_range.high - key_range.low + 1) / INTEGER_BUCKETS)}"
    step = (key_range.high - key_range.low) / LISTED_BUCKETS
    bounds = [key_range.low + step * index for index in range(1, LISTED_BUCKETS)]
    if isinstance(key_range.low, Decimal):
        bounds = [
            Decimal(f"{b:.{max(-key_range.low.as_tuple().exponent, 0)}f}")
            for b in bounds
        ]
    cases = [
        f"WHEN {column} < {sql_literal(bound)} THEN {index}"
        for index, bound in enumerate(sorted({*bounds, key_range.high}))
    ]
    return f"CASE WHEN {column} IS NULL THEN -1 {' '.join(cases)} ELSE {len(cases)} END"


def _merge_buckets(buckets: Sequence[KeyRange], target_rows: float) -> list[KeyRange]:
    """Merge adjacent buckets while their combined row count stays within `target_rows`."""
    ranges: list[KeyRange] = []
    for bucket in sorted(buckets, key=lambda bucket: bucket.low):
        if ranges and ranges[-1].rows + bucket.rows <= target_rows:
            ranges[-1] = KeyRange(
                ranges[-1].rows + bucket.rows, ranges[-1].low, bucket.high
            )
        else:
            ranges.append(bucket)
    return ranges
