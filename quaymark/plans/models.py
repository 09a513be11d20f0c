"""Models: named SELECT statements that are published as views or tables, and their column tests."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from quaymark.functions.frames import prepend_literal_columns, union_all
from quaymark.operators.checks import ERROR, Check, RowCheck, UniqueCheck, report
from quaymark.operators.skew import REPEATS_PER_BLOCK
from quaymark.plans.settings import (
    SettingsError,
    parse_names,
    read_document,
    validate_allowed,
)
from quaymark.plans.sources import SqlTemplate, Sources
from quaymark.session import get_shuffle_partitions
from quaymark.sources.scratch import materialize
from quaymark.sources.warehouse import Warehouse

PLACEMENT_KEYS = ("materialized", "namespace", "namespace_variable")
MODEL_KEYS = (
    "name",
    "description",
    "sql",
    "group",
    "repeat_by",
    "columns",
    *PLACEMENT_KEYS,
)
COLUMN_KEYS = ("name", "description", "tests", "severity")
MIN_BLOCK_SIZE = 100


@dataclass(frozen=True)
class Model:
    """A SQL model definition. `tests` maps column names to their checks.

    If `repeat_by` is set, the SQL returns each row once and that column holds its repeat count.
    A many-to-many join written this way can be tested without generating every pair.
    """

    name: str
    sql: SqlTemplate
    materialized: str = "view"
    repeat_by: str | None = None
    tests: Mapping[str, Sequence[Check]] = field(default_factory=dict)
    namespace: str | None = None

    @property
    def upstream(self) -> list[str]:
        """The names of the models this model depends on."""
        return [name for name in self.sql.get_identifiers() if "." not in name]

    @classmethod
    def from_mapping(
        cls,
        config: Mapping[str, Any],
        defaults: Sequence[Mapping[str, Any]] = (),
        environment: Mapping[str, str] = os.environ,
    ) -> Model:
        """Create a model from its config and defaults.

        Later `defaults` override earlier ones, and `config` overrides them all. At each level, the
        environment variable named by `namespace_variable`, if set, overrides `namespace`.
        """
        name = config["name"]
        materialized = "view"
        namespace = None
        validate_allowed(config, MODEL_KEYS, f"model {name}")
        for level in (*defaults, config):
            materialized = level.get("materialized", materialized)
            env_namespace = environment.get(level.get("namespace_variable", ""))
            namespace = env_namespace or level.get("namespace", namespace)
        validate_allowed(
            [materialized], ("view", "table"), f"materialization of {name}"
        )
        tests = {
            column["name"]: _build_column_tests(name, column)
            for column in config.get("columns", ())
        }
        sql = SqlTemplate(config["sql"])
        return cls(name, sql, materialized, config.get("repeat_by"), tests, namespace)


def parse_models(
    settings: Mapping[str, Any], environment: Mapping[str, str] = os.environ
) -> list[Model]:
    """Parse the `models` in a settings document, applying global and group-level defaults."""
    validate_allowed(settings, ("defaults", "groups", "models"), "models file")
    defaults = settings.get("defaults") or {}
    groups = {
        name: config or {} for name, config in (settings.get("groups") or {}).items()
    }
    for name, config in [("all models", defaults), *groups.items()]:
        validate_allowed(config, PLACEMENT_KEYS, f"defaults of {name}")
    if not (configs := settings.get("models")):
        raise SettingsError("the models file lists no models")
    validate_allowed(
        [config["group"] for config in configs if "group" in config],
        groups,
        "model groups",
    )
    return [
        Model.from_mapping(
            config, [defaults, groups.get(config.get("group"), {})], environment
        )
        for config in configs
    ]


def _build_column_tests(model_name: str, config: Mapping[str, Any]) -> list[Check]:
    column = config["name"]
    severity = config.get("severity", ERROR).lower()
    available_tests = {
        "unique": UniqueCheck("unique", [column], ignore_nulls=True, severity=severity),
        "not_null": RowCheck("not_null", f"`{column}` IS NOT NULL", severity=severity),
    }
    requested_tests = parse_names(config.get("tests"))
    validate_allowed(config, COLUMN_KEYS, f"column {model_name}.{column}")
    validate_allowed(
        requested_tests, available_tests, f"tests of {model_name}.{column}"
    )
    return [available_tests[test] for test in requested_tests]


class Models:
    """Models over declared sources, published to the default warehouse or their own namespace."""

    def __init__(
        self, models: Sequence[Model], sources: Sources, warehouse: Warehouse
    ) -> None:
        self._models = {model.name: model for model in models}
        self._sources = sources
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._views: dict[str, str] = {}

    @classmethod
    def from_file(
        cls, path: str | Path, sources: Sources, warehouse: Warehouse
    ) -> Models:
        return cls(parse_models(read_document(path)), sources, warehouse)

    def build(self, *names: str) -> None:
        """Build or rebuild the named models (all by default), upstream dependencies first."""
        graph: dict[str, list[str]] = {}
        pending = list(names or self._models)
        while pending:
            model = self._model(pending.pop())
            graph[model.name] = model.upstream
            pending += [name for name in model.upstream if name not in graph]
        for name in TopologicalSorter(graph).static_order():
            model = self._models[name]
            if model.materialized == "table":
                self._home(model).table(name).replace(
                    self._spark.sql(self._select(model))
                )
            else:
                self._publish_view(model)

    def read(self, name: str) -> DataFrame:
        """Read a built model from the catalog."""
        return self._spark.table(self._sql_name(name))

    def describe(self, *names: str) -> DataFrame:
        """Return each built model's current catalog namespace, materialization and row count."""

        def describe_model(name: str) -> DataFrame:
            qualified_name = self._views.get(name) or self._home(
                self._model(name)
            ).qualified(name)
            metadata = self._spark.catalog.getTable(qualified_name)
            return prepend_literal_columns(
                self._spark.table(qualified_name).agg(count("*").alias("row_count")),
                model_name=name,
                namespace_name=(metadata.database or "").removesuffix(
                    self._warehouse.suffix
                ),
                materialization=(
                    "view" if metadata.tableType in ("VIEW", "TEMPORARY") else "table"
                ),
            )

        return materialize(union_all(map(describe_model, names or self._models)))

    def test(self, *names: str) -> DataFrame:
        """Return one report row per declared test for the named models (all by default)."""
        return union_all(
            prepend_literal_columns(
                report(self._tested_rows(model), tests, weight=model.repeat_by),
                model_name=model.name,
                materialization=model.materialized,
                column_name=column,
            ).withColumnRenamed("check_name", "test_name")
            for model in map(self._model, names or self._models)
            for column, tests in model.tests.items()
            if tests
        )

    def _model(self, name: str) -> Model:
        if name not in self._models:
            raise SettingsError(f"{name} is not a model")
        return self._models[name]

    def _home(self, model: Model) -> Warehouse:
        return (
            self._warehouse.sibling(model.namespace)
            if model.namespace
            else self._warehouse
        )

    def _tested_rows(self, model: Model) -> DataFrame:
        if not model.repeat_by:
            return self.read(model.name)
        if model.materialized == "table":
            return self.read(model.name).withColumn(model.repeat_by, lit(1))
        return self._spark.sql(model.sql.resolve(self._sql_name))

    def _select(self, model: Model) -> str:
        sql = model.sql.resolve(self._sql_name)
        count_column = model.repeat_by
        if not count_column:
            return sql
        # Split each row's repeat count into blocks and repartition before exploding them, so that
        # the expansion is distributed across all tasks.
        num_tasks = get_shuffle_partitions(self._spark)
        block_size = f"greatest(least({count_column} DIV {8 * num_tasks}, {REPEATS_PER_BLOCK}), {MIN_BLOCK_SIZE})"
        blocks_sql = (
            f"SELECT /*+ REPARTITION({num_tasks}) */ * FROM ({sql}) "
            f"LATERAL VIEW explode(sequence({count_column}, 0, -{block_size})) blocks AS _left"
        )
        return (
            f"SELECT * EXCEPT ({count_column}, _left, _repeat) FROM ({blocks_sql}) "
            f"LATERAL VIEW explode(array_repeat(true, int(least(_left, {block_size})))) rows AS _repeat"
        )

    def _sql_name(self, name: str) -> str:
        if "." in name:
            return self._sources.table(name).sql_name()
        model = self._model(name)
        if model.materialized == "table":
            return self._home(model).table(name).sql_name()
        # Without a metastore, the catalog does not persist views across sessions.
        return self._views.get(name) or self._publish_view(model)

    def _publish_view(self, model: Model) -> str:
        self._views[model.name] = self._home(model).publish_view(
            model.name, self._select(model)
        )
        return self._views[model.name]
