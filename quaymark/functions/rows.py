"""Column expressions for whole rows and report records."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampNTZType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all the columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_violated(condition: str | Column) -> Column:
    """Return true where a validation condition evaluates to false or null."""
    is_valid = expr(condition) if isinstance(condition, str) else condition
    return ~is_valid.eqNullSafe(True)


def total(value: str | Column, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def true_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the flags that are true, in the given order."""
    return concat_ws(",", *[when(flag, name) for name, flag in flags.items()])


def fingerprint(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return two independent 64-bit hashes of a row.

    Spark's hash functions skip nulls, so null flags are hashed too; otherwise a value that moved
    to an adjacent column would produce the same hash.
    """
    hash_inputs = [*columns, *[isnull(name) for name in columns]]
    return xxhash64(lit(1), *hash_inputs), xxhash64(lit(2), *reversed(hash_inputs))


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of `position`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode records into one output row each. Values may be columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def typed_literal(value: Any, data_type: DataType) -> Column:
    """Convert a collected value to a literal of its column's type to allow predicate pushdown."""
    if isinstance(value, datetime) and isinstance(data_type, TimestampNTZType):
        # Spark would interpret a datetime as an instant in the local time zone.
        value = value.isoformat()
    elif isinstance(value, datetime):
        # Spark ignores `fold`, which disambiguates the repeated local hour when DST ends.
        value = value.astimezone(UTC)
    return lit(value).cast(data_type)
