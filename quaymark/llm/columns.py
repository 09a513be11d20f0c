"""Column expressions that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def word_count(text: str | Column) -> Column:
    """How many runs of characters other than ASCII white space a text has; 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once and hand it to `body`.

    An expression that an array function's lambda merely mentions is computed for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices_where(values: Column, holds: Callable[[Column], Column]) -> Column:
    """The indices of an array, from 0, that satisfy a condition on the index."""
    return F.filter(
        transform(values, lambda _, index: index), lambda index: holds(index)
    )


def array_sum(values: Column) -> Column:
    """The sum of an array of whole numbers; 0 if it is empty."""
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def array_cumsum(values: Column) -> Column:
    """The sum up to and including each element, in passes that each double the reach."""

    def widened(sums: Column, doublings: Column) -> Column:
        reach = call_function("shiftleft", lit(1), doublings)
        return transform(
            sums, lambda own, at: coalesce(own + get(sums, at - reach), own)
        )

    passes = log2(size(values) + 1).cast("int")
    return aggregate(sequence(lit(0), passes), values, widened)
