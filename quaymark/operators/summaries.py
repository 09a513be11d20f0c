"""Summary tables that are updated incrementally from each load's new rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quaymark.sources.base import filter_above_high_water_mark
from quaymark.sources.warehouse import WarehouseTable

Measure = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class IncrementalAggregate:
    """Grouped aggregates over a table with a monotonically increasing `key`.

    Each measure pairs an aggregate function that can merge its own partial results (sum, min or
    max) with an input expression. The summary also stores `max_<key>` as a high-water mark to
    track which rows have already been aggregated.
    """

    table: WarehouseTable
    group_by: Sequence[str]
    key: str
    measures: Mapping[str, Measure]

    def add(self, df: DataFrame) -> None:
        """Aggregate all rows on the first run, then merge only rows above the high-water mark."""
        max_key_column = f"max_{self.key}"
        measures = {**self.measures, max_key_column: (F.max, col(self.key))}
        input_exprs = [expr.alias(name) for name, (_, expr) in measures.items()]
        agg_exprs = [
            agg_func(name).alias(name) for name, (agg_func, _) in measures.items()
        ]

        if self.table.exists():
            df = filter_above_high_water_mark(
                df, self.key, self.table.mark(max_key_column).value
            )
            if df.isEmpty():
                return
            agg_input_df = df.select(*self.group_by, *input_exprs).unionByName(
                self.table.read()
            )
        else:
            agg_input_df = df.select(*self.group_by, *input_exprs)
        self.table.replace(agg_input_df.groupBy(*self.group_by).agg(*agg_exprs))
