"""Checks pushed down to the database, so that only counts or violating rows are transferred.

Row conditions are not translated, so they must be valid in the database's SQL dialect.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaymark.functions.frames import create_literal_df
from quaymark.operators.checks import (
    Check,
    ReferentialCheck,
    RowCheck,
    SkippedCheck,
    UniqueCheck,
    check_status,
)
from quaymark.session import run_in_parallel
from quaymark.sources.database import DatabaseTable
from quaymark.sources.database_sql import (
    ALL_ROWS_PREDICATE,
    ROW_COUNT,
    ROW_TOTAL,
    quote,
)

CHECK_RESULT_SCHEMA = "table_name string, check_name string, severity string, rows_checked long, failures long"
# Matches a string literal, quoted identifier, function name or (captured) unquoted identifier.
SQL_TOKEN_PATTERN = re.compile(r"""'[^']*'|"[^"]*"|\w+\(|(\w+)""")


@dataclass(frozen=True)
class DatabaseCheckSuite:
    """Tables from one database, including reference-only tables, and their checks."""

    tables: Mapping[str, DatabaseTable]
    checks: Mapping[str, Sequence[Check]]

    def report(self) -> DataFrame:
        """Return one row per table and check, like `CheckSuite.report`. Queries run in parallel."""
        spark = next(iter(self.tables.values())).spark
        table_checks = [
            (name, check) for name, checks in self.checks.items() for check in checks
        ]
        failure_counts = run_in_parallel(
            spark, lambda table_check: self._count_failures(*table_check), table_checks
        )
        row_counts = dict(
            zip(
                self.checks,
                run_in_parallel(spark, self._size, self.checks),
                strict=True,
            )
        )
        rows = [
            (name, check.name, check.severity, row_counts[name], failures)
            for (name, check), failures in zip(
                table_checks, failure_counts, strict=True
            )
        ]
        status = check_status(col("failures"), col("severity"))
        return create_literal_df(spark, rows, CHECK_RESULT_SCHEMA).withColumn(
            "status", status
        )

    def violations(self, table_name: str, check_name: str) -> DataFrame:
        """Return one check's violating rows or values. Full rows use a partitioned read."""
        table = self.tables[table_name]
        check = {check.name: check for check in self.checks[table_name]}[check_name]
        if isinstance(check, UniqueCheck):
            return table.database.query(_duplicate_values_sql(table, check))
        violation_predicate = self._offends(table, check)
        return table.scan(
            [f"({predicate}) AND {violation_predicate}" for predicate in table.pieces()]
        )

    def _size(self, table_name: str) -> int:
        table = self.tables[table_name]
        return _query_int(table, f"SELECT {ROW_TOTAL} FROM {table.identifier}")

    def _count_failures(self, table_name: str, check: Check) -> int | None:
        table = self.tables[table_name]
        match check:
            case UniqueCheck():
                from_clause = f"({_duplicate_values_sql(table, check)}) repeated"
                return _query_int(table, f"SELECT {ROW_TOTAL} FROM {from_clause}")
            case RowCheck():
                from_clause = f"{table.identifier} WHERE {self._offends(table, check)}"
                return _query_int(table, f"SELECT {ROW_TOTAL} FROM {from_clause}")
            case ReferentialCheck():
                reference_table = self.tables[check.known_table]
                return _query_int(
                    table, _unmatched_count_sql(table, reference_table, check)
                )
        return None if isinstance(check, SkippedCheck) else 0

    def _offends(self, table: DatabaseTable, check: Check) -> str:
        match check:
            case RowCheck():
                condition = _quote_columns(check.condition, table.scan().columns)
                return f"CASE WHEN {condition} THEN 0 ELSE 1 END = 1"
            case ReferentialCheck():
                reference_table = self.tables[check.known_table]
                columns = map(quote, check.columns)
                join_condition = " AND ".join(
                    f"known.{column} = {table.identifier}.{column}"
                    for column in columns
                )
                subquery = f"SELECT 1 FROM {reference_table.identifier} known WHERE {join_condition}"
                return f"{_checked_rows_predicate(check)} AND NOT EXISTS ({subquery})"
        return f"NOT ({ALL_ROWS_PREDICATE})"


def _query_int(table: DatabaseTable, sql: str) -> int:
    return int(table.database.query(sql).first()[0])


def _checked_rows_predicate(check: UniqueCheck | ReferentialCheck) -> str:
    not_null_predicates = [
        f"{quote(name)} IS NOT NULL" for name in check.columns if check.ignore_nulls
    ]
    return " AND ".join(not_null_predicates) or ALL_ROWS_PREDICATE


def _duplicate_values_sql(table: DatabaseTable, check: UniqueCheck) -> str:
    columns = ", ".join(map(quote, check.columns))
    return (
        f"SELECT {columns}, CAST({ROW_COUNT} AS BIGINT) AS {quote('row_count')} "
        f"FROM {table.identifier} WHERE {_checked_rows_predicate(check)} "
        f"GROUP BY {columns} HAVING {ROW_COUNT} > 1"
    )


def _unmatched_count_sql(
    table: DatabaseTable, reference_table: DatabaseTable, check: ReferentialCheck
) -> str:
    """Build SQL counting unmatched rows by grouping both tables' keys; fast without an index."""
    columns = ", ".join(map(quote, check.columns))
    not_null_predicate = " AND ".join(
        f"{quote(name)} IS NOT NULL" for name in check.columns
    )
    union_sql = (
        f"SELECT {columns}, 0 AS is_known FROM {table.identifier} WHERE {_checked_rows_predicate(check)} "
        f"UNION ALL SELECT {columns}, 1 AS is_known FROM {reference_table.identifier} WHERE {not_null_predicate}"
    )
    unmatched_sql = f"SELECT {ROW_TOTAL} FROM ({union_sql}) sides GROUP BY {columns} HAVING MAX(is_known) = 0"
    return f"SELECT COALESCE(SUM(row_total), 0) AS failures FROM ({unmatched_sql}) unmatched"


def _quote_columns(condition: str, columns: Sequence[str]) -> str:
    """Quote the column names in a condition to prevent the database from case-folding them."""
    quoted_names = {name.lower(): quote(name) for name in columns}
    return SQL_TOKEN_PATTERN.sub(
        lambda token: quoted_names.get((token[1] or "").lower(), token[0]), condition
    )
