"""Named data quality checks with severity levels, and reporting of their results.

A failed check produces a report row, not an exception; use `raise_on_failure` to raise one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, when

from quaymark.functions.frames import (
    prepend_literal_columns,
    union_with_label,
    union_all,
)
from quaymark.functions.rows import all_not_null, is_violated, explode_records, total
from quaymark.operators.skew import skew_join, with_size_stats, with_match_flag
from quaymark.operators.violations import (
    find_duplicate_values,
    find_rule_violations,
    find_unmatched_rows,
)

INFO, WARN, ERROR = "info", "warn", "error"
ROWS = "_rows"


class QualityError(RuntimeError):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class Check:
    """Base check that always passes; on its own it only reports the table's row count.

    Reports first aggregate a table to one row per `grouping` key, with its row count.
    Subclasses define how failures are counted from those groups.
    """

    name: str
    _: KW_ONLY
    severity: str = ERROR

    @property
    def grouping(self) -> tuple[str, ...]:
        return ()

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the violating rows or values, one per reported failure."""
        return df.where(lit(False))

    def flag_rows(
        self, df: DataFrame, flag_col: str, base: DataFrame | None = None
    ) -> DataFrame:
        """Add a boolean `flag_col` that is true for rows involved in a failure.

        `base` holds the same rows before other flags were joined on, so it is cheaper to rescan.
        """
        return df.withColumn(flag_col, lit(False))

    def tally(self, row_weight: Column) -> Column:
        """Return the failure count computable during grouping, weighting rows by `row_weight`."""
        return lit(0)

    def count_failures(
        self, groups_df: DataFrame, failure_col: str, unique: bool
    ) -> DataFrame:
        """Finalize the counts in `failure_col`; `unique` means each key has only one group."""
        return groups_df


ROW_COUNT = Check("row_count", severity=INFO)


@dataclass(frozen=True)
class SkippedCheck(Check):
    """A declared check that is skipped because a required column or condition is missing."""


@dataclass(frozen=True)
class RowCheck(Check):
    """Check that every row satisfies a Spark SQL condition; a null result is a violation."""

    condition: str

    def violations(self, df: DataFrame) -> DataFrame:
        return find_rule_violations(df, self.condition)

    def flag_rows(
        self, df: DataFrame, flag_col: str, base: DataFrame | None = None
    ) -> DataFrame:
        return df.withColumn(flag_col, is_violated(self.condition))

    def tally(self, row_weight: Column) -> Column:
        return total(row_weight, where=is_violated(self.condition))


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Check that rows are unique on `columns`. Each duplicated key counts as one failure."""

    columns: Sequence[str]
    ignore_nulls: bool = False

    @property
    def grouping(self) -> tuple[str, ...]:
        return tuple(self.columns)

    def violations(self, df: DataFrame) -> DataFrame:
        return find_duplicate_values(df, self.columns, self.ignore_nulls)

    def flag_rows(
        self, df: DataFrame, flag_col: str, base: DataFrame | None = None
    ) -> DataFrame:
        base = df if base is None else base
        duplicates_df = with_size_stats(
            self.violations(base).select(*self.columns, lit(True).alias(flag_col))
        )
        flagged_df = skew_join(
            df, duplicates_df, self.columns, "left", not self.ignore_nulls, base
        )
        return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())

    def count_failures(
        self, groups_df: DataFrame, failure_col: str, unique: bool
    ) -> DataFrame:
        is_checked = all_not_null(self.columns if self.ignore_nulls else ())
        return groups_df.withColumn(
            failure_col, (is_checked & (col(ROWS) > 1)).cast("int")
        )


@dataclass(frozen=True)
class ReferentialCheck(Check):
    """Check that each row's `columns` exist in `known`, whose columns are matched by position.

    `known_table` names the source table of `known`, if that table has the same `columns`.
    """

    columns: Sequence[str]
    known: DataFrame
    ignore_nulls: bool = True
    known_table: str | None = None

    @property
    def grouping(self) -> tuple[str, ...]:
        return tuple(self.columns)

    def violations(self, df: DataFrame) -> DataFrame:
        return find_unmatched_rows(df, self.columns, self.known, self.ignore_nulls)

    def flag_rows(
        self, df: DataFrame, flag_col: str, base: DataFrame | None = None
    ) -> DataFrame:
        flagged_df = with_match_flag(
            df, self.columns, self.known, flag_col, keys_from=base
        )
        return flagged_df.withColumn(flag_col, self._fails(flag_col))

    def count_failures(
        self, groups_df: DataFrame, failure_col: str, unique: bool
    ) -> DataFrame:
        flagged_df = with_match_flag(
            groups_df.drop(failure_col), self.columns, self.known, failure_col, unique
        )
        return flagged_df.withColumn(
            failure_col, when(self._fails(failure_col), col(ROWS))
        )

    def _fails(self, match_col: str) -> Column:
        return all_not_null(self.columns if self.ignore_nulls else ()) & ~col(match_col)


def report(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return severity, rows_checked, failures and status for each check and `by` group.

    Checks on the same columns share one aggregation, and row-level checks run in the first one.
    Reference tables are joined only after the rows have been aggregated to distinct keys. The
    optional `weight` column gives the number of identical rows that each row represents.
    """
    groupings = [check.grouping for check in checks if check.grouping]
    checks_by_grouping: dict[tuple[str, ...], list[Check]] = {}
    for check in checks:
        checks_by_grouping.setdefault(
            check.grouping or next(iter(groupings), ()), []
        ).append(check)
    row_weight = col(weight) if weight else lit(1)
    counts_df = union_all(
        _aggregate_checks(df, grouping, group_checks, by, row_weight)
        for grouping, group_checks in checks_by_grouping.items()
    )
    return counts_df.withColumn(
        "status", check_status(col("failures"), col("severity"))
    )


def _aggregate_checks(
    df: DataFrame,
    grouping: Sequence[str],
    checks: Sequence[Check],
    by: Sequence[str],
    row_weight: Column,
) -> DataFrame:
    checks_by_alias = {
        f"_failures_{index}": check for index, check in enumerate(checks)
    }
    groups_df = df.groupBy(*dict.fromkeys([*by, *grouping])).agg(
        total(row_weight).alias(ROWS),
        *[
            check.tally(row_weight).alias(alias)
            for alias, check in checks_by_alias.items()
        ],
    )
    for alias, check in checks_by_alias.items():
        groups_df = check.count_failures(groups_df, alias, unique=not by)
    totals_df = groups_df.groupBy(*by).agg(
        *[total(alias).alias(alias) for alias in (ROWS, *checks_by_alias)]
    )
    report_rows = explode_records(
        {
            "check_name": check.name,
            "severity": check.severity,
            "rows_checked": col(ROWS),
            "failures": (
                lit(None).cast("bigint")
                if isinstance(check, SkippedCheck)
                else col(alias)
            ),
        }
        for alias, check in checks_by_alias.items()
    )
    return totals_df.select(*by, report_rows)


def check_status(failures: Column, severity: Column) -> Column:
    """Return skipped for a null count, pass for zero or info, else warn or fail by severity."""
    return (
        when(failures.isNull(), "skipped")
        .when((failures == 0) | (severity == INFO), "pass")
        .when(severity == WARN, "warn")
        .otherwise("fail")
    )


@dataclass(frozen=True)
class CheckSuite:
    """Tables and their checks, keyed by table name."""

    tables: Mapping[str, DataFrame]
    checks: Mapping[str, Sequence[Check]]

    def report(self) -> DataFrame:
        """Return one result row per table and check."""
        checks_by_table = {
            name: checks for name, checks in self.checks.items() if checks
        }
        return union_with_label(
            {
                name: report(self.tables[name], checks)
                for name, checks in checks_by_table.items()
            }
        )

    def violations(self, table_name: str, check_name: str) -> DataFrame:
        """Return the violating rows or values for one table and check."""
        checks_by_name = {check.name: check for check in self.checks[table_name]}
        return checks_by_name[check_name].violations(self.tables[table_name])


def raise_on_failure(report_df: DataFrame) -> None:
    """Raise `QualityError` if the report (one row per table and check) has a fail status."""
    name_cols = [name for name in report_df.columns if name.endswith("_name")]
    failed_df = report_df.where(col("status") == "fail").select(
        concat_ws(".", *name_cols)
    )
    if failed_checks := sorted(row[0] for row in failed_df.distinct().collect()):
        raise QualityError(f"failed: {', '.join(failed_checks)}")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count` and a `passed` flag that is true if it is non-empty."""
    counts_df = union_with_label(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )
    return counts_df.withColumn("passed", col("row_count") > 0)


def require_non_empty(tables: Mapping[str, DataFrame]) -> None:
    """Raise `QualityError` listing any empty tables. Reads at most one row per table."""
    if empty_tables := [name for name, df in tables.items() if df.isEmpty()]:
        raise QualityError(f"no rows in: {', '.join(empty_tables)}")


def expected_value(check_name: str, query_df: DataFrame, expected: Any) -> DataFrame:
    """Compare a scalar query's result with its expected value.

    An empty result is treated as null, which never passes. More than one row is an error.
    """
    expected_lit = (
        lit(expected).cast("bigint") if type(expected) is int else lit(expected)
    )
    observed_df = query_df.sparkSession.range(1, numPartitions=1).select(
        query_df.scalar().alias("observed"), expected_lit.alias("expected")
    )
    result_df = observed_df.withColumn(
        "passed", ~is_violated(col("observed") == col("expected"))
    )
    return prepend_literal_columns(result_df, check_name=check_name)
