"""Tests for settings files, scheduled runs, models and the CLI."""

import uuid
from graphlib import CycleError
from itertools import product

import pytest
import yaml
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from quaymark import cli
from quaymark.operators.checks import report
from quaymark.plans.declared_checks import build_declared_checks
from quaymark.plans.models import Model, Models, parse_models
from quaymark.plans.settings import (
    CheckSettings,
    RunSettings,
    SettingsError,
    Strategy,
    parse_names,
    read_runs,
)
from quaymark.plans.sources import Sources
from quaymark.rental import project
from quaymark.rental.ingestion.jobs import run_metrics_export
from quaymark.rental.modeling.jobs import matched_actor_model
from tests import awkward_tables
from tests.support import as_multiset, frame


def make_run_settings(tables_yaml: str, **overrides) -> RunSettings:
    config = {
        "target_schema": "landing",
        "table_name": yaml.safe_load(tables_yaml),
        **overrides,
    }
    return RunSettings.from_mapping("test", config)


@pytest.mark.parametrize(
    ("setting", "names"),
    [({}, ()), (None, ()), ("id", ("id",)), (["a", "b"], ("a", "b"))],
)
def test_parse_names_accepts_list_string_or_empty_value(setting, names):
    assert parse_names(setting) == names


def test_reads_runs_from_multi_document_yaml_with_table_overrides(tmp_path):
    order_lines_config = {
        "primary_key": "number",
        "unique_key_id": ["serial"],
        "strategy": "ID_STRATEGY",
        "update_query_type": "NORMAL",
        "changing_column_datatype": {},
        "table_name_with_cotation": True,
    }
    tables = {"Order Lines": order_lines_config, "shops": {"primary_key": "id"}}
    run_config = {
        "extract_strategy": "full_refresh",
        "target_schema": "sales",
        "table_name": tables,
    }
    (tmp_path / "runs.yml").write_text(
        yaml.safe_dump_all([{"first": run_config}, {"second": run_config}])
    )
    runs = read_runs(tmp_path / "runs.yml")
    order_lines = runs["second"].tables["Order Lines"]
    shops = runs["first"].tables["shops"]
    assert (order_lines.strategy, shops.strategy) == (
        Strategy.NEW_KEYS,
        Strategy.FULL_REFRESH,
    )
    assert (order_lines.order_column, order_lines.landing_name) == (
        "serial",
        "raw_order_lines",
    )
    assert runs["first"].quoted_tables == {"Order Lines"}


@pytest.mark.parametrize(
    "table",
    [
        "{primary_key: id, check_typ: uniqueness}",
        "{primary_key: id, check_type: unique}",
        "{primary_key: id, strategy: sometimes}",
        "{primary_key: id, severity: {uniqueness: fatal}}",
        "{columns: id}",
        "{primary_key: id, changing_column_datatype: {id: int}}",
    ],
)
def test_invalid_settings_are_rejected(table):
    with pytest.raises(SettingsError):
        make_run_settings(f"things: {table}")


def test_integrity_checks_support_multiple_reference_tables(spark, awkward_dir):
    config = {
        "check_type": "integrity",
        "cross_chk_table": ["actor", "film"],
        "cross_chk_column": ["actor_id", "film_id"],
        "severity": {"integrity": "WARN"},
    }
    read_table = project.open_tables(spark, awkward_dir).read
    checks = build_declared_checks(
        CheckSettings.from_mapping("film_actor", config), read_table
    )
    assert [(check.name, check.grouping, check.severity) for check in checks] == [
        ("integrity_actor", ("actor_id",), "warn"),
        ("integrity_film", ("film_id",), "warn"),
    ]


def test_exported_metrics_cover_every_task(spark, awkward, awkward_dir):
    metrics_df = run_metrics_export(spark, awkward_dir)
    tables = ["raw_actor", "raw_category", "raw_film"]
    expected_tasks = product(tables, ["copy", "check"], [1], ["succeeded"])
    assert as_multiset(
        metrics_df.select("table_name", "task", "attempts", "outcome")
    ) == as_multiset(expected_tasks)
    for row in metrics_df.where("table_name = 'raw_category'").collect():
        assert row.row_count == len(awkward["category"])
        assert row.rows_per_second == pytest.approx(
            row.row_count / row.duration_seconds
        )


def test_model_inherits_group_materialization_and_namespace_changes(spark, warehouse):
    def build_and_describe(materialized, environment):
        group = {
            "materialized": materialized,
            "namespace": "marts",
            "namespace_variable": "MARTS",
        }
        model_configs = [
            {"name": "base", "group": "marts", "sql": "SELECT * FROM range(3)"},
            {
                "name": "own",
                "group": "marts",
                "materialized": "view",
                "sql": "TABLE ${base}",
            },
            {"name": "loose", "sql": "SELECT * FROM ${own} WHERE id > 0"},
        ]
        settings = {"defaults": {"materialized": "table"}, "groups": {"marts": group}}
        parsed_models = parse_models(settings | {"models": model_configs}, environment)
        models = Models(parsed_models, Sources({}, {}), warehouse)
        models.build()
        return as_multiset(models.describe())

    for materialization, namespace in [
        ("view", ""),
        ("table", ""),
        ("view", ""),
        ("table", "elsewhere"),
    ]:
        expected_namespace = namespace or "marts"
        assert build_and_describe(materialization, {"MARTS": namespace}) == as_multiset(
            [
                ("base", expected_namespace, materialization, 3),
                ("own", expected_namespace, "view", 3),
                ("loose", "scratch", "table", 2),
            ]
        )


def test_model_does_not_overwrite_tables_or_views_it_does_not_own(
    spark, warehouse, tmp_path
):
    table = warehouse.qualified("their_table")
    view = warehouse.qualified("their_view")
    spark.range(2).write.saveAsTable(table, path=str(tmp_path / "theirs"))
    spark.sql(f"CREATE VIEW {view} AS SELECT * FROM {table}")
    with pytest.raises(AnalysisException):
        warehouse.publish_view("their_table", "SELECT 1 AS id")
    with pytest.raises(ValueError, match="another's view"):
        warehouse.table("their_view").replace(spark.range(1))
    assert spark.table(view).count() == 2


def test_join_output_for_hot_source_key_is_spread_across_partitions(spark, tmp_path):
    def make_actor_rows(keys):
        return [(key, "Jo", "Doe", None) for key in keys]

    source_keys = [0] * 5000 + [*range(10_000)]
    landed_keys = [0, 0, *range(99)]
    tables = {
        "actor": make_actor_rows(source_keys),
        "raw_actor": make_actor_rows(landed_keys),
    }
    matched_df = matched_actor_model(spark, awkward_tables.write(tmp_path, tables))
    partition_sizes = as_multiset(matched_df.select(spark_partition_id())).values()
    assert (
        sum(partition_sizes) == 3 * 5001 + 98
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_models_build_in_dependency_order_and_are_replaced_on_rebuild(
    spark, warehouse, awkward_dir
):
    sources = project.load_sources(project.open_tables(spark, awkward_dir))

    def make_models(base_sql):
        model_configs = [
            {"name": "priced", "sql": "SELECT concat('$', n) AS price FROM ${base}"},
            {"name": "base", "materialized": "table", "sql": base_sql},
        ]
        return Models(list(map(Model.from_mapping, model_configs)), sources, warehouse)

    for price in (1, 2):
        make_models(f"SELECT {price} AS n").build()
        assert as_multiset(spark.table(warehouse.qualified("priced"))) == as_multiset(
            [f"${price}"]
        )
    assert spark.catalog.getTable(warehouse.qualified("priced")).tableType == "VIEW"
    with pytest.raises(CycleError):
        make_models("SELECT * FROM ${priced}").build()
    with pytest.raises(SettingsError, match="not a declared table"):
        make_models("SELECT * FROM ${source_db.absent}").build()


def test_cli_end_to_end(spark, awkward, awkward_dir, tmp_path, capsys):
    schema = f"landing_{uuid.uuid4().hex}"
    runs_file = tmp_path / "runs.yml"
    runs_file.write_text(
        project.RUNS_FILE.read_text().replace("schema: landing", f"schema: {schema}")
    )
    store_args = ["--source", awkward_dir, "--warehouse", str(tmp_path)]
    model_args = [
        str(project.SOURCES_FILE),
        str(project.MODELS_FILE),
        "--target-schema",
        schema,
    ]

    assert (
        cli.main(
            ["ingest", str(runs_file), "--run", "hourly", "--copy-only", *store_args]
        )
        == 0
    )
    assert (
        cli.main(["ingest", str(runs_file), "--run", "hourly", "--strict", *store_args])
        == 1
    )
    assert "raw_film.characteristics" in capsys.readouterr().err
    assert spark.table(f"{schema}.raw_actor").count() == len(awkward["actor"])

    violation_args = [
        "--violations",
        "raw_category",
        "characteristics",
        "--output",
        f"{tmp_path}/rows",
    ]
    assert (
        cli.main(
            ["ingest", str(runs_file), "--run", "hourly", *violation_args, *store_args]
        )
        == 0
    )
    assert as_multiset(spark.read.parquet(f"{tmp_path}/rows")) == as_multiset(
        row for row in awkward["category"] if row[1] is None
    )
    table_args = ["raw_actor", "--key", "actor_id", "--namespace", schema]
    assert cli.main(["compact", *table_args, "--warehouse", str(tmp_path)]) == 0

    assert cli.main(["build-models", *model_args, *store_args]) == 0
    assert (
        cli.main(
            [
                "test-models",
                *model_args,
                *store_args,
                "--output",
                str(tmp_path / "tested"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "tested")).count() == 8

    assert (
        cli.main(
            ["check", model_args[0], *store_args, "--violations", "actor", "uniqueness"]
        )
        == 0
    )
    assert cli.main(["job", "check_unique_pair", "--data", awkward_dir]) == 0
    assert cli.main(["jobs"]) == 0
    assert "stream_upsert" in capsys.readouterr().out
