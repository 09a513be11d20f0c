"""Ingestion run settings, read from YAML. The README describes every key."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from pathlib import Path
from typing import Any

import yaml

from quaymark.sources.database import DEFAULT_BATCH_SIZE, DEFAULT_CONNECTIONS

CHECK_TYPES = ("uniqueness", "integrity", "consistency", "characteristics")

# Allowed settings keys at the check, table and run levels.
CHECK_KEYS = (
    "check_type",
    "columns",
    "cross_chk_table",
    "cross_chk_column",
    "check_condition",
    "severity",
)
TABLE_KEYS = (
    "primary_key",
    "unique_key_id",
    "strategy",
    "update_query_type",
    "changing_column_datatype",
    "too_long_size_column",
    "table_name_with_cotation",
    "update_column",
    *CHECK_KEYS,
)
RUN_KEYS = (
    "extract_strategy",
    "schedule",
    "target_schema",
    "source_schema",
    "table_name",
    "retries",
    "retry_delay_seconds",
    "connections",
    "batch_size",
    "check_in",
)


class SettingsError(ValueError):
    """Raised when the settings are invalid."""


class Strategy(StrEnum):
    """Load strategy for a landing table."""

    NEW_KEYS = "id_strategy"
    LIVE = "live"
    FULL_REFRESH = "full_refresh"
    UPSERT = "upsert"
    MISSING_KEYS = "missing_keys"
    SYNC = "sync"


def parse_names(setting: Any) -> tuple[str, ...]:
    """Parse a setting given as a list, a single string or an empty map into a tuple of names."""
    if not setting:
        return ()
    names = [setting] if isinstance(setting, str) else setting
    if not isinstance(names, list) or not all(isinstance(name, str) for name in names):
        raise SettingsError(f"expected a name or a list of names, not {setting!r}")
    return tuple(names)


def validate_allowed(
    values: Collection[str], allowed: Collection[str], context: str
) -> None:
    """Reject unknown values, since a typo would otherwise silently disable a setting."""
    if unknown := sorted(set(values) - set(allowed)):
        raise SettingsError(
            f"{context}: unknown {unknown}; choose from {list(allowed)}"
        )


@dataclass(frozen=True)
class CheckSettings:
    """Data quality check settings for one table."""

    types: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()
    other_tables: tuple[str, ...] = ()
    other_columns: tuple[str, ...] = ()
    condition: str | None = None
    severities: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_mapping(cls, table: str, config: Mapping[str, Any]) -> CheckSettings:
        types = parse_names(config.get("check_type"))
        severities = {
            kind: level.lower()
            for kind, level in (config.get("severity") or {}).items()
        }
        validate_allowed([*types, *severities], CHECK_TYPES, f"checks of {table}")
        validate_allowed(
            severities.values(), ("info", "warn", "error"), f"severities of {table}"
        )
        conditions = parse_names(config.get("check_condition"))
        return cls(
            types=types,
            columns=parse_names(config.get("columns")),
            other_tables=parse_names(config.get("cross_chk_table")),
            other_columns=parse_names(config.get("cross_chk_column")),
            condition=" AND ".join(f"({condition})" for condition in conditions)
            or None,
            severities=severities,
        )


@dataclass(frozen=True)
class TableSettings:
    """Load and check settings for one source table."""

    name: str
    strategy: Strategy
    order_column: str
    primary_key: tuple[str, ...]
    update_column: str
    casts: Mapping[str, str] = field(default_factory=dict)
    length_limits: Mapping[str, int] = field(default_factory=dict)
    quoted: bool = False
    checks: CheckSettings = field(default_factory=CheckSettings)

    def __post_init__(self) -> None:
        watermark_columns = {
            Strategy.NEW_KEYS: self.order_column,
            Strategy.LIVE: self.order_column,
            Strategy.UPSERT: self.update_column,
        }
        if watermark_columns.get(self.strategy) in {*self.casts, *self.length_limits}:
            raise SettingsError(
                f"{self.name}: the column that holds the mark cannot be converted"
            )

    @property
    def landing_name(self) -> str:
        return "raw_" + re.sub(r"\W+", "_", self.name, flags=re.ASCII).lower()

    @classmethod
    def from_mapping(
        cls, name: str, config: Mapping[str, Any], strategy: str
    ) -> TableSettings:
        """Parse a table's settings.

        The primary key and order column default to each other, and the update column defaults to
        the order column.
        """
        validate_allowed(config, TABLE_KEYS, f"table {name}")
        strategy = config.get("strategy", strategy).lower()
        validate_allowed(
            [strategy], [member.value for member in Strategy], f"strategy of {name}"
        )
        order_columns = parse_names(config.get("unique_key_id"))
        primary_key = parse_names(config.get("primary_key")) or order_columns
        if not primary_key:
            raise SettingsError(f"table {name} needs primary_key or unique_key_id")
        order_columns = order_columns or primary_key
        return cls(
            name=name,
            strategy=Strategy(strategy),
            order_column=order_columns[0],
            primary_key=primary_key,
            update_column=(parse_names(config.get("update_column")) or order_columns)[
                0
            ],
            casts=config.get("changing_column_datatype") or {},
            length_limits=config.get("too_long_size_column") or {},
            quoted=bool(config.get("table_name_with_cotation")),
            checks=CheckSettings.from_mapping(name, config),
        )


@dataclass(frozen=True)
class RunSettings:
    """Settings for one named run. `schedule` is only passed through to an external scheduler."""

    name: str
    target_schema: str
    tables: Mapping[str, TableSettings]
    source_schema: str | None = None
    schedule: str | None = None
    retries: int = 0
    retry_delay_seconds: float = 0
    connections: int = DEFAULT_CONNECTIONS
    batch_size: int = DEFAULT_BATCH_SIZE
    check_in: str = "landing"

    def __post_init__(self) -> None:
        validate_allowed(
            [self.check_in], ("landing", "source"), f"check_in of {self.name}"
        )
        if min(self.connections, self.batch_size) < 1:
            raise SettingsError(
                f"{self.name}: connections and batch_size must be at least 1"
            )

    @property
    def quoted_tables(self) -> frozenset[str]:
        return frozenset(name for name, table in self.tables.items() if table.quoted)

    @classmethod
    def from_mapping(cls, name: str, config: Mapping[str, Any]) -> RunSettings:
        """Parse a run's settings. A table's `strategy` overrides the run's `extract_strategy`."""
        validate_allowed(config, RUN_KEYS, f"run {name}")
        if not config.get("target_schema") or not config.get("table_name"):
            raise SettingsError(f"run {name} needs target_schema and table_name")
        strategy = config.get("extract_strategy", Strategy.NEW_KEYS)
        return cls(
            name=name,
            target_schema=config["target_schema"],
            tables={
                table: TableSettings.from_mapping(table, table_config or {}, strategy)
                for table, table_config in config["table_name"].items()
            },
            source_schema=config.get("source_schema"),
            schedule=config.get("schedule"),
            retries=config.get("retries", 0),
            retry_delay_seconds=config.get("retry_delay_seconds", 0),
            connections=config.get("connections", DEFAULT_CONNECTIONS),
            batch_size=config.get("batch_size", DEFAULT_BATCH_SIZE),
            check_in=config.get("check_in", "landing"),
        )


def read_runs(path: str | Path) -> dict[str, RunSettings]:
    """Read all runs from a settings file, keyed by name. Supports multi-document YAML."""
    return {
        name: RunSettings.from_mapping(name, config)
        for document in yaml.safe_load_all(Path(path).read_text(encoding="utf-8"))
        for name, config in (document or {}).items()
    }


def read_document(path: str | Path) -> dict[str, Any]:
    """Read a single-document YAML file."""
    return yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}


def read_section(path: str | Path, section: str) -> list[dict[str, Any]]:
    """Return the list under a top-level key of a YAML file."""
    document = read_document(path)
    if section not in document:
        raise SettingsError(f"{path} has no {section} section")
    return document[section]
