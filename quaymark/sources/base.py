"""Table interfaces and helpers shared by all storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull
from pyspark.sql.types import StructType

from quaymark.functions.rows import typed_literal


class SchemaMismatch(ValueError):
    """Raised when a batch's schema does not match the target table's."""


class KeyRange(NamedTuple):
    """A row count with the minimum and maximum non-null key."""

    rows: int = 0
    low: Any = None
    high: Any = None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyRange:
        """Compute a DataFrame's key range in one scan of its key column."""
        return cls(*rows.agg(*_key_range_aggregates(key)).first())


class HighWaterMark(NamedTuple):
    """A table's high-water mark: its maximum non-null key, if any, and its row count."""

    value: Any = None
    rows: int = 0


def _key_range_aggregates(key: str | None) -> list[Column]:
    bounds = [F.min(key).alias("low"), F.max(key).alias("high")] if key else []
    return [count("*").alias("rows"), *bounds]


class ObservedRows:
    """Collects a DataFrame's row count and key range during a write, avoiding a second scan."""

    def __init__(self, rows: DataFrame, key: str | None) -> None:
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *_key_range_aggregates(key))

    def written(self) -> KeyRange:
        """Return the observed metrics. Call this only after `rows` has been written."""
        return KeyRange(**self._observation.get)


def filter_above_high_water_mark(
    rows: DataFrame, key: str, high_water_mark: Any
) -> DataFrame:
    """Keep rows whose key is strictly above `high_water_mark`, or non-null if the mark is None."""
    if high_water_mark is None:
        return rows.where(col(key).isNotNull())
    return rows.where(
        col(key) > typed_literal(high_water_mark, rows.schema[key].dataType)
    )


def filter_to_batch_range(
    rows: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Keep rows whose `column` is null or within the batch's range, enabling file skipping."""
    _, low, high = KeyRange.of(batch_df, column)
    bounds = [
        typed_literal(bound, rows.schema[column].dataType) for bound in (low, high)
    ]
    return rows.where(col(column).between(*bounds) | isnull(column))


def conform_to_schema(
    rows: DataFrame, schema: StructType, table_name: str, typed: bool = True
) -> DataFrame:
    """Reorder columns to match `schema`, raising on mismatched names or, if `typed`, types."""
    actual, expected = (
        {field.simpleString() if typed else field.name for field in fields}
        for fields in (rows.schema, schema)
    )
    if actual != expected:
        raise SchemaMismatch(
            f"batch for {table_name} lacks {sorted(expected - actual)} "
            f"and adds {sorted(actual - expected)}"
        )
    return rows.select(*schema.names)


class Table(ABC):
    """A named, readable table."""

    spark: SparkSession
    name: str

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. Raise if its storage is unreachable."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def sql_name(self) -> str:
        """Return the table reference to use in a Spark SQL FROM clause."""

    def read_above(self, key: str, high_water_mark: Any) -> DataFrame:
        """Read rows whose key exceeds `high_water_mark`, or is non-null if the mark is None."""
        return filter_above_high_water_mark(self.read(), key, high_water_mark)

    def row_count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def key_range(self, key: str) -> KeyRange:
        """Return the row count and the minimum and maximum key."""
        return KeyRange.of(self.read(), key)

    def mark(self, key: str) -> HighWaterMark:
        """Return the high-water mark. A missing table counts as empty; read errors propagate."""
        if not self.exists():
            return HighWaterMark()
        row_count, _, high = self.key_range(key)
        return HighWaterMark(high, row_count)


class Target(Table):
    """A table that supports appends. It must have only one writer at a time."""

    @abstractmethod
    def append(self, rows: DataFrame, key: str | None = None) -> KeyRange:
        """Append rows atomically, matching columns by name and creating the table if needed."""


class Store(ABC):
    """A storage backend that provides tables by name."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""

    def read(self, name: str) -> DataFrame:
        """Read all rows of the named table."""
        return self.table(name).read()

    def read_each(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables into DataFrames keyed by table name."""
        return {name: self.read(name) for name in names}
