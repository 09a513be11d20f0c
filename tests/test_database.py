"""Tests for JDBC reads and writes against embedded Derby databases."""

import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from quaymark import cli
from quaymark.operators.loads import copy_new_rows
from quaymark.rental.project import (
    MODELS_FILE,
    RUNS_FILE,
    SOURCE_TABLES,
    SOURCES_FILE,
    load_sources,
    open_tables,
)
from quaymark.sources.base import SchemaMismatch
from quaymark.sources.database import Database, DatabaseTable
from quaymark.sources.scratch import materialize
from tests.support import as_multiset, frame, get_physical_plan


@pytest.fixture
def new_database(spark):
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return lambda **settings: Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", **settings
    )


@pytest.fixture
def sent(monkeypatch):
    """Record the SQL passed to `Database.query`."""
    queries, original_query = [], Database.query

    def spy_query(database, sql):
        queries.append(sql)
        return original_query(database, sql)

    monkeypatch.setattr(Database, "query", spy_query)
    return queries


def make_id_df(spark, values):
    return frame(spark, "id bigint", values)


def test_copy_between_databases_preserves_values(spark, new_database):
    schema = "id bigint, note string, price decimal(6,2), at timestamp_ntz"
    rows = [
        (1, "trailing  ", Decimal("-0.01"), datetime(2024, 3, 10, 2, 30, 0, 123456)),
        (2, "", None, None),
        (2, None, Decimal("9999.99"), datetime(1970, 1, 1)),
        (2**40, "é🎬'\"\n" * 8000, None, None),
    ]
    source = new_database().table("notes")
    target = new_database(schema="landing").table("notes")
    for batch in (rows[:1], rows[1:], []):
        source.append(frame(spark, schema, batch))
        assert copy_new_rows(source, target, "id").written.rows == len(batch)
    assert as_multiset(target.read()) == as_multiset(rows)
    assert as_multiset(target.read_above("at", datetime(1970, 1, 1))) == as_multiset(
        rows[:1]
    )


@pytest.mark.parametrize("connections", [1, 4, 9])
def test_partitioned_read_returns_each_row_exactly_once(
    spark, new_database, connections
):
    keys = [None, None, -(2**63), -1, 0, 0, 1, *range(50), 2**63 - 1]
    table = new_database(connections=connections).table("keys")
    table.append(make_id_df(spark, keys))
    assert as_multiset(table.read("id")) == as_multiset(keys)


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_partitioned_by_secondary_column(spark, new_database, hot_key):
    rows = [(hot_key if n % 3 == 0 else n**3, n) for n in range(3000)]
    table = new_database().table("links")
    table.append(frame(spark, "id bigint, other bigint", rows))
    partitioned_df = table.read("id")
    assert as_multiset(partitioned_df) == as_multiset(rows)
    assert (
        max(as_multiset(partitioned_df.select(spark_partition_id())).values())
        <= 1.5 * len(rows) / 8
    )


def test_repeated_task_commit_does_not_duplicate_rows(spark, new_database, monkeypatch):
    table = new_database().table("keys")
    original_create = DatabaseTable._create
    staging_tables = []

    def create_with_duplicate(self, df):
        original_create(self, df)
        if self.name != table.name and not staging_tables:
            staging_tables.append(self.name)
            self.database.execute(f"INSERT INTO {self.identifier} VALUES (2)")

    monkeypatch.setattr(DatabaseTable, "_create", create_with_duplicate)
    table.append(make_id_df(spark, [1, 2]))
    assert as_multiset(table.read()) == as_multiset([1, 2])
    assert not table.database.has_table(staging_tables[0])


def test_append_writes_nothing_on_failure_or_schema_mismatch(spark, new_database):
    table = new_database().table("keys")
    table.append(make_id_df(spark, [-1]))
    failing_expr = when(col("id") == 3, raise_error("lost")).otherwise(col("id"))
    with pytest.raises(Exception, match="lost"):
        table.append(spark.range(0, 40, 1, 1).select(failing_expr.alias("id")))
    with pytest.raises(SchemaMismatch):
        table.append(frame(spark, "other bigint", [1]))
    assert as_multiset(table.read()) == as_multiset([-1])


def test_append_allows_upcast_to_wider_target_type(spark, new_database):
    table = new_database().table("keys")
    table.append(make_id_df(spark, [2**40]))
    table.append(frame(spark, "id int", [1]))
    assert as_multiset(table.read()) == as_multiset([1, 2**40])


def test_unreachable_database_raises_instead_of_appearing_empty(spark, new_database):
    with pytest.raises(Py4JJavaError):
        Database(spark, "jdbc:derby:memory:absent").table("keys").mark("id")


def test_loads_settings_from_environment_without_exposing_password(spark, new_database):
    # Dummy credentials for this test.
    credentials = {
        "SOURCE_DATABASE_USER": "app",
        "SOURCE_DATABASE_PASSWORD": "made-up-secret",
    }
    endpoint = {"SOURCE_DATABASE_HOST": "db.example", "SOURCE_DATABASE_NAME": "rental"}
    database = Database.from_environment(spark, "SOURCE", credentials | endpoint)
    assert database.url == "jdbc:sqlserver://db.example;databaseName=rental"
    with pytest.raises(ValueError, match="TARGET_DATABASE_URL"):
        Database.from_environment(spark, "TARGET", credentials | endpoint)

    table = replace(database, url=new_database().url).table("keys")
    table.append(make_id_df(spark, [1]))
    assert "made-up-secret" not in repr(database) + get_physical_plan(table.read())


@pytest.mark.parametrize(
    ("kind", "key_of"),
    [
        ("decimal(12,2)", lambda n: Decimal(n**3) / 100),
        ("date", lambda n: date(2024, 1, 1) + timedelta(days=n // 100)),
        (
            "timestamp_ntz",
            lambda n: datetime(2024, 1, 1) + timedelta(microseconds=n**4),
        ),
    ],
)
def test_partitioned_read_supports_decimal_date_and_timestamp_keys(
    spark, new_database, sent, kind, key_of
):
    keys = [None, *map(key_of, range(800))]
    table = new_database().table("keys")
    table.append(frame(spark, f"id {kind}", keys))
    partitioned_df = table.read("id")
    assert as_multiset(partitioned_df) == as_multiset(keys)
    assert (
        max(as_multiset(partitioned_df.select(spark_partition_id())).values())
        <= len(keys) / 4
    )

    sent.clear()
    assert as_multiset(table.read_above("id", key_of(399))) == as_multiset(keys[401:])
    assert sent and all(str(key_of(399)) in sql for sql in sent)


def test_pushed_down_checks_match_spark_results(spark, new_database, awkward_dir, sent):
    tables = open_tables(spark, awkward_dir)
    database = new_database(schema="rental")
    for name in SOURCE_TABLES:
        database.table(name).append(tables.read(name))
    db_suite, spark_suite = (
        load_sources(store).suite("source_db") for store in (database, tables)
    )

    sent.clear()
    report_df = db_suite.report()
    assert "JDBC" not in get_physical_plan(report_df) and all(
        " row_total" in sql for sql in sent
    )
    assert report_df.dtypes == spark_suite.report().dtypes and as_multiset(
        report_df
    ) == as_multiset(spark_suite.report())
    for check in ("uniqueness", "integrity", "characteristics"):
        assert as_multiset(db_suite.violations("actor", check)) == as_multiset(
            spark_suite.violations("actor", check)
        )


def test_cli_ingests_between_databases_and_tests_models(
    spark, new_database, awkward_dir, tmp_path, monkeypatch
):
    tables = open_tables(spark, awkward_dir)
    source = new_database()
    for name in ("actor", "category", "film", "film_actor", "film_language"):
        source.table(name).append(tables.read(name))
    target = new_database(schema="landing")
    monkeypatch.setenv("SOURCE_DATABASE_URL", source.url)
    monkeypatch.setenv("TARGET_DATABASE_URL", target.url)
    storage_args = [
        "--source",
        "database",
        "--land-in",
        "database",
        "--warehouse",
        str(tmp_path),
    ]

    assert cli.main(["ingest", str(RUNS_FILE), "--run", "hourly", *storage_args]) == 0
    assert as_multiset(target.read("raw_film")) == as_multiset(tables.read("film"))
    model_args = [str(SOURCES_FILE), str(MODELS_FILE), "--select", "matched_actors"]
    assert cli.main(["test-models", *model_args, *storage_args, "--strict"]) == 1
