"""Data quality gates that control what is loaded, per row or per incremental batch."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quaymark.functions.rows import all_of, true_flag_names, total
from quaymark.operators.checks import ERROR, WARN, Check, QualityError, report
from quaymark.operators.skew import ensure_min_partitions
from quaymark.session import run_in_parallel
from quaymark.sources.base import Table
from quaymark.sources.json_lines import LOADED, decode_lines
from quaymark.sources.scratch import cached, temporary_copy
from quaymark.sources.warehouse import WarehouseTable


class PublishResult(NamedTuple):
    """The validation and publish outcome of an incremental batch."""

    staged_rows: int
    warn_failures: int
    error_failures: int
    status: str
    published: bool
    rows_after: int


PUBLISH_RESULT_SCHEMA = (
    "staged_rows bigint, warn_failures bigint, error_failures bigint, status string, "
    "published boolean, rows_after bigint"
)


def with_violation_flags(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add one boolean column per check, named after it, that is true for violating rows."""
    flagged_df = df
    for check in checks:
        if check.name in flagged_df.columns:
            raise ValueError(
                f"check {check.name} would overwrite the column of that name"
            )
        flagged_df = check.flag_rows(flagged_df, check.name, base=df)
    return flagged_df


def filter_valid_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that pass all checks."""
    is_valid = all_of(~col(check.name) for check in checks)
    return with_violation_flags(df, checks).where(is_valid).select(*df.columns)


def load_valid_rows(
    df: DataFrame,
    checks: Sequence[Check],
    target: WarehouseTable,
    quarantine: WarehouseTable,
) -> None:
    """Overwrite `target` with the valid rows, and `quarantine` with the rest and their `reasons`.

    The rows are validated once and then split, so each ends up in exactly one of the two tables.
    """
    reasons = true_flag_names({check.name: col(check.name) for check in checks})
    flagged_df = with_violation_flags(df, checks).select(
        *df.columns, reasons.alias("reasons")
    )
    is_valid = col("reasons") == ""
    with temporary_copy(flagged_df) as materialized_df:
        outputs = {
            target: materialized_df.where(is_valid).drop("reasons"),
            quarantine: materialized_df.where(~is_valid).hint("rebalance"),
        }
        run_in_parallel(
            df.sparkSession, lambda table: table.replace(outputs[table]), outputs
        )


def load_json_lines(
    lines_df: DataFrame,
    text_col: str,
    schema: StructType,
    target: WarehouseTable,
    quarantine: WarehouseTable,
) -> None:
    """Load the records matching `schema`; quarantine other lines with their text and `outcome`."""
    with cached(
        decode_lines(ensure_min_partitions(lines_df), text_col, schema)
    ) as decoded_df:
        is_valid = col("outcome") == LOADED
        quarantine.replace(
            decoded_df.where(~is_valid).drop(*schema.names).hint("rebalance")
        )
        target.replace(decoded_df.where(is_valid).drop(text_col, "outcome"))


def publish_if_valid(
    source: Table,
    target: WarehouseTable,
    key_col: str,
    checks: Sequence[Check],
    strict: bool = False,
) -> PublishResult:
    """Stage rows with a key above the watermark, validate them, and publish if there are no errors.

    The checks read the staged files, so exactly the validated data is published. With `strict`,
    a rejected batch also raises `QualityError`.
    """
    watermark = target.mark(key_col)
    with target.stage(source.read_above(key_col, watermark.value)) as staged_load:
        failures_by_severity = [
            total("failures", col("severity") == level) for level in (WARN, ERROR)
        ]
        warnings, errors = (
            report(staged_load.rows, checks).agg(*failures_by_severity).first()
        )
        staged_count = staged_load.written.rows
        if errors and strict:
            raise QualityError(
                f"{errors} failures hold back the increment for {target.name}"
            )
        if errors:
            return PublishResult(
                staged_count, warnings, errors, "fail", False, watermark.rows
            )
        target.publish(staged_load)
        status = "warn" if warnings else "pass"
        return PublishResult(
            staged_count, warnings, errors, status, True, watermark.rows + staged_count
        )
