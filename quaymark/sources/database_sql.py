"""SQL fragments that are portable across SQL Server, PostgreSQL and Derby."""

from __future__ import annotations

from decimal import Decimal
from typing import Any

ALL_ROWS_PREDICATE = "1 = 1"
# COUNT(*) returns a 32-bit integer in SQL Server and Derby, so it can overflow.
ROW_COUNT = "COALESCE(SUM(CAST(1 AS BIGINT)), 0)"
ROW_TOTAL = f"{ROW_COUNT} AS row_total"


def quote(identifier: str) -> str:
    """Quote a SQL identifier, escaping embedded double quotes."""
    return '"' + identifier.replace('"', '""') + '"'


def sql_literal(value: Any) -> str:
    """Format a value as a SQL literal, quoting strings, dates and times but not numbers."""
    if isinstance(value, Decimal):
        return f"{value:f}"
    if isinstance(value, int | float):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def key_range_sql(column: str) -> str:
    """Return the select list for the row count and a column's minimum and maximum."""
    return f"{ROW_TOTAL}, MIN({column}) AS low_key, MAX({column}) AS high_key"
