"""Lag, lead and running totals over sequences that are too long for one task.

Spark processes each window partition in a single task. This module range-partitions the rows into
chunks, evaluates the window within each chunk, and uses one summary row per chunk to propagate
values across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from quaymark.operators.skew import find_hot_key_hashes
from quaymark.session import get_shuffle_partitions
from quaymark.sources.scratch import materialize

GLOBAL_KEY_COL = "_whole"
CHUNK_COL = "_chunk"


class WindowScan(NamedTuple):
    """A window function and the logic for propagating its result across chunk boundaries."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> WindowScan:
    """Build a scan for the previous row's value (null in the first row). `value` must be non-null."""
    return WindowScan(value, lambda v, window: F.lag(v).over(window), max_by, coalesce)


def lead(value: Column) -> WindowScan:
    """Build a scan for the next row's value (null in the last row). `value` must be non-null."""
    return WindowScan(value, lambda v, window: F.lead(v).over(window), min_by, coalesce)


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum non-null value over all preceding rows."""
    return WindowScan(
        value,
        lambda v, window: F.max(v).over(_preceding_rows_window(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the sum over all preceding rows (0 in the first row)."""
    return WindowScan(
        value,
        lambda v, window: coalesce(
            F.sum(v).over(_preceding_rows_window(window)), lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Rows that tie in the sort order must be identical."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        keep_ties: bool = False,
    ) -> Sequences:
        """Create one sequence per key, or a global one if `keys` is empty. Only hot keys are chunked.

        Tied rows may be deduplicated unless `keep_ties` is set, in which case they share a chunk.
        """
        if not keys:
            return cls(
                _assign_chunks(df.withColumn(GLOBAL_KEY_COL, lit(0)), order_by),
                (GLOBAL_KEY_COL,),
                tuple(order_by),
            )
        if hot_key_hashes := find_hot_key_hashes(df, keys):
            is_hot = xxhash64(*keys).isin(hot_key_hashes)
            hot_df = df.where(is_hot)
            chunked_df = _assign_chunks(
                hot_df if keep_ties else hot_df.distinct(), [*keys, *order_by]
            )
            df = df.where(~is_hot).unionByName(chunked_df, allowMissingColumns=True)
        return cls(df, tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(GLOBAL_KEY_COL, CHUNK_COL)

    def where(self, condition: Column) -> Sequences:
        """Filter rows by `condition`; subsequent scans see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: WindowScan) -> Sequences:
        """Add one column per scan."""
        is_chunked = CHUNK_COL in self.frame.columns
        partition_cols = [*self.keys, CHUNK_COL] if is_chunked else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        result_df = self.frame.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        if is_chunked:
            combined_cols = {
                name: scan.combine(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
            carryover_df = broadcast(self._carried(scans))
            result_df = result_df.join(
                carryover_df, struct(*partition_cols) == col("_piece"), "left"
            )
            result_df = result_df.withColumns(combined_cols).drop("_piece", "_carried")
        return replace(self, frame=result_df)

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute the values carried over to each chunk from the other chunks in its sequence.

        The result has at most one row per hot key plus one per shuffle partition, regardless of
        data size.
        """
        sort_key = struct(*self.order)
        chunk_summaries = (
            self.frame.where(isnotnull(CHUNK_COL))
            .groupBy(*self.keys, CHUNK_COL)
            .agg(
                *[
                    scan.summary(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        chunk_window = Window.partitionBy(*self.keys).orderBy(CHUNK_COL)
        carryover_cols = [
            scan.over(col(name), chunk_window).alias(name)
            for name, scan in scans.items()
        ]
        return chunk_summaries.select(
            struct(*self.keys, CHUNK_COL).alias("_piece"),
            struct(*carryover_cols).alias("_carried"),
        )


def _assign_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign chunk ids by range partition, and materialize because range boundaries are sampled."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return materialize(partitioned_df.withColumn(CHUNK_COL, spark_partition_id()))
