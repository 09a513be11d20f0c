"""Resolve source and landing tables by logical name and build their declared checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from quaymark.operators.checks import CheckSuite
from quaymark.operators.database_checks import DatabaseCheckSuite
from quaymark.plans.declared_checks import build_declared_checks
from quaymark.plans.settings import (
    CHECK_KEYS,
    CheckSettings,
    SettingsError,
    read_section,
    validate_allowed,
)
from quaymark.sources.base import Store, Table
from quaymark.sources.database import Database


class SqlTemplate(Template):
    """Spark SQL template with `${source.table}` or `${model}` table placeholders."""

    pattern = (
        r"\$\{(?P<braced>[\w.]+)\}|(?P<escaped>(?!))|(?P<named>(?!))|(?P<invalid>(?!))"
    )

    def resolve(self, resolver: Callable[[str], str]) -> str:
        return self.substitute(
            {name: resolver(name) for name in self.get_identifiers()}
        )


@dataclass(frozen=True)
class TableDeclaration:
    """A declared table's physical name and check settings."""

    identifier: str
    checks: CheckSettings


@dataclass(frozen=True)
class Sources:
    """Registry of declared tables and their backing stores, keyed by source name."""

    declared: Mapping[str, Mapping[str, TableDeclaration]]
    stores: Mapping[str, Store]

    @classmethod
    def from_file(cls, path: str | Path, **stores: Store) -> Sources:
        declared: dict[str, dict[str, TableDeclaration]] = {}
        for source in read_section(path, "sources"):
            for config in source["tables"]:
                name = config["name"]
                validate_allowed(
                    config, ("name", "identifier", *CHECK_KEYS), f"table {name}"
                )
                declared.setdefault(source["name"], {})[name] = TableDeclaration(
                    config.get("identifier", name),
                    CheckSettings.from_mapping(name, config),
                )
        return cls(declared, stores)

    def table(self, logical_name: str) -> Table:
        """Return the table for a logical name of the form `<source>.<table>`."""
        source, _, name = logical_name.partition(".")
        if name not in self.declared.get(source, ()):
            raise SettingsError(f"{logical_name} is not a declared table")
        if source not in self.stores:
            raise SettingsError(f"no store was given for source {source}")
        return self.stores[source].table(self.declared[source][name].identifier)

    def query(self, sql: str) -> DataFrame:
        """Run Spark SQL over declared tables, referenced as `${source.table}`."""
        spark = next(iter(self.stores.values())).spark
        return spark.sql(
            SqlTemplate(sql).resolve(lambda name: self.table(name).sql_name())
        )

    def suite(
        self, source: str, in_spark: bool = False
    ) -> CheckSuite | DatabaseCheckSuite:
        """Build a suite of all checks declared for a source.

        Checks on a database source are pushed down to the database unless `in_spark` is set.
        """
        push_down = isinstance(self.stores.get(source), Database) and not in_spark

        @cache
        def read_table(name: str) -> DataFrame:
            table = self.table(f"{source}.{name}")
            return table.scan() if push_down else table.read()

        checks = {
            name: build_declared_checks(declaration.checks, read_table)
            for name, declaration in self.declared[source].items()
            if declaration.checks.types
        }
        if push_down:
            tables = {
                name: self.table(f"{source}.{name}") for name in self.declared[source]
            }
            return DatabaseCheckSuite(tables, checks)
        return CheckSuite({name: read_table(name) for name in checks}, checks)
