"""Build executable checks from a table's check settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from quaymark.operators.checks import (
    ERROR,
    WARN,
    Check,
    ReferentialCheck,
    RowCheck,
    SkippedCheck,
    UniqueCheck,
)
from quaymark.plans.settings import CheckSettings, SettingsError


def build_declared_checks(
    settings: CheckSettings, read_table: Callable[[str], DataFrame]
) -> list[Check]:
    """Build all declared checks, marking those missing a column, table or condition as skipped.

    `read_table` loads the reference table for an integrity check. Unless overridden in the
    settings, severity is WARN for uniqueness checks and ERROR for all others.
    """
    checks: list[Check] = []
    for kind in settings.types:
        severity = settings.severities.get(
            kind, WARN if kind == "uniqueness" else ERROR
        )
        if kind == "characteristics" and settings.condition:
            checks.append(RowCheck(kind, settings.condition, severity=severity))
        elif kind in ("uniqueness", "consistency") and settings.columns:
            ignore_nulls = kind == "consistency"
            checks.append(
                UniqueCheck(kind, settings.columns, ignore_nulls, severity=severity)
            )
        elif kind == "integrity" and (
            references := list(_cross_table_references(settings))
        ):
            for table, columns in references:
                name = kind if len(references) == 1 else f"{kind}_{table}"
                reference_df = read_table(table).select(*columns)
                checks.append(
                    ReferentialCheck(
                        name,
                        columns,
                        reference_df,
                        known_table=table,
                        severity=severity,
                    )
                )
        else:
            checks.append(SkippedCheck(kind, severity=severity))
    return checks


def _cross_table_references(
    settings: CheckSettings,
) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield each reference table with its join keys.

    When multiple tables and multiple reference columns are listed, they are paired by position.
    """
    tables = settings.other_tables
    reference_columns = settings.other_columns
    if len(tables) > 1 and len(reference_columns) > 1:
        if len(tables) != len(reference_columns):
            raise SettingsError(
                f"cannot pair tables {tables} with columns {reference_columns}"
            )
        yield from (
            (table, (c,)) for table, c in zip(tables, reference_columns, strict=True)
        )
    elif columns := reference_columns or settings.columns:
        yield from ((table, columns) for table in tables)
