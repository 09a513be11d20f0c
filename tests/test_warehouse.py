from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, raise_error, when

from quaymark.sources.base import KeyRange, HighWaterMark, SchemaMismatch
from quaymark.sources.files import OwnedFolder
from quaymark.sources.scratch import materialize, get_shared_folder, temporary_copy
from quaymark.sources.warehouse import ConcurrentWrite, Warehouse, WarehouseTable
from tests.support import as_multiset, frame


def make_id_df(spark, *values):
    return frame(spark, "id bigint", values)


def test_append_matches_columns_by_name_and_returns_key_range(spark, warehouse):
    table = warehouse.table("people")
    table.append(frame(spark, "id int, first string, last string", [(1, "a", "b")]))
    batch_df = frame(
        spark, "last string, first string, id int", [("d", "c", 7), ("f", "e", None)]
    )
    assert table.append(batch_df, key="id") == KeyRange(2, 7, 7)
    assert as_multiset(table.read()) == as_multiset(
        [(1, "a", "b"), (7, "c", "d"), (None, "e", "f")]
    )


@pytest.mark.parametrize(
    "schema", ["id int", "other bigint", "id bigint, extra string"]
)
def test_append_with_schema_mismatch_writes_nothing(spark, warehouse, schema):
    table = warehouse.table("keys")
    table.append(make_id_df(spark, 1))
    with pytest.raises(SchemaMismatch):
        table.append(frame(spark, schema, []))
    assert as_multiset(table.read()) == as_multiset([1])


def test_append_is_idempotent_per_load_id_even_after_replace(spark, warehouse):
    table = warehouse.table("keys")
    table.append(make_id_df(spark, 1), load_id="first")
    table.append(make_id_df(spark, 1), load_id="first")
    table.replace(table.read())
    table.append(make_id_df(spark, 1), load_id="first")
    assert as_multiset(table.read()) == as_multiset([1])


@pytest.mark.parametrize("newest", [[9], [2], [None]])
def test_high_water_mark_is_max_key_across_loads(spark, warehouse, newest):
    table = warehouse.table("keys")
    assert table.mark("id") == HighWaterMark(None, 0)
    table.append(make_id_df(spark, 1, 5))
    table.append(make_id_df(spark, *newest))
    assert table.mark("id") == HighWaterMark(max(5, newest[0] or 0), 3)


def test_high_water_mark_scans_only_last_two_loads_when_keys_increase(
    spark, warehouse, monkeypatch
):
    for hour in range(5):
        table = WarehouseTable(warehouse, "keys")
        table.mark("id")
        table.append(make_id_df(spark, hour, None), load_id=str(hour))
    scanned_paths = []
    original_scan = WarehouseTable._scan

    def spy_scan(table, version, paths):
        scanned_paths.extend(paths)
        return original_scan(table, version, paths)

    monkeypatch.setattr(WarehouseTable, "_scan", spy_scan)
    assert WarehouseTable(warehouse, "keys").mark("id") == HighWaterMark(4, 10)
    assert scanned_paths == ["v000001/load-4", "v000001/load-3"]


def test_high_water_mark_is_correct_after_late_keys_other_writers_and_merges(
    spark, warehouse
):
    table = warehouse.table("keys")
    other_writer = WarehouseTable(warehouse, "keys")

    def make_batch(*keys):
        return make_id_df(spark, *keys).withColumn("negated", -col("id"))

    def replace_max_key_file():
        table.replace_files(
            [table.read_with_files().orderBy(desc("id")).first()[-1]], make_batch(0)
        )

    steps = [
        *[
            (lambda key=key: table.append(make_batch(key)), "id")
            for key in (None, 9, 2, None)
        ],
        (
            lambda: (
                other_writer.append(make_batch(20, 1)),
                table.append(make_batch(10)),
            ),
            "id",
        ),
        (lambda: table.append(make_batch(30)), "id"),
        (lambda: table.append(make_batch(31)), "negated"),
        (replace_max_key_file, "id"),
        *[(lambda key=key: table.append(make_batch(key)), "id") for key in (40, 41)],
        (lambda: table.replace(make_batch()), "id"),
    ]
    for write, key in steps:
        write()
        row_count, _, max_key = table.key_range(key)
        assert table.mark(key) == HighWaterMark(max_key, row_count)


def test_staged_rows_are_invisible_until_published(spark, warehouse):
    table = warehouse.table("keys")
    table.append(make_id_df(spark, 1))
    with table.stage(make_id_df(spark, 2)) as load:
        assert as_multiset(load.rows) == as_multiset([2])
        assert as_multiset(spark.table(table.sql_name())) == as_multiset([1])
    assert as_multiset(table.read()) == as_multiset([1])


def test_publish_fails_after_concurrent_write(spark, warehouse):
    table = warehouse.table("keys")
    with table.stage(make_id_df(spark, 1)) as load:
        WarehouseTable(warehouse, "keys").append(make_id_df(spark, 1))
        with pytest.raises(ConcurrentWrite):
            table.publish(load)
    assert as_multiset(table.read()) == as_multiset([1])


@pytest.mark.parametrize("write", [WarehouseTable.append, WarehouseTable.replace])
def test_failed_write_task_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("keys")
    table.append(make_id_df(spark, -1))
    failing_col = when(col("id") == 3, raise_error("lost")).otherwise(col("id"))
    with pytest.raises(PySparkException):
        write(table, spark.range(0, 40, 1, 4).select(failing_col.alias("id")))
    assert as_multiset(table.read()) == as_multiset([-1])


def test_views_reflect_writes_and_existing_readers_keep_snapshot(spark, warehouse):
    table = warehouse.table("keys")
    view = warehouse.qualified("seen")
    table.append(make_id_df(spark, 1))
    spark.sql(f"CREATE VIEW {view} AS SELECT id FROM {table.sql_name()}")
    snapshot_df = table.read()
    assert as_multiset(spark.table(view)) == as_multiset([1])
    table.append(make_id_df(spark, 2))
    assert as_multiset(spark.table(view)) == as_multiset([1, 2])
    table.replace(table.read().where("id > 1"))
    assert as_multiset(spark.table(view)) == as_multiset([2])
    table.replace(frame(spark, "id bigint, note string", [(3, "wider")]))
    assert as_multiset(spark.table(view)) == as_multiset([3])
    assert as_multiset(snapshot_df) == as_multiset([1])
    assert len(table.superseded_paths()) == 2


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "forgotten").table("keys").append(
        make_id_df(spark, 1)
    )
    spark.sql("DROP TABLE forgotten.keys")
    table = Warehouse(spark, str(tmp_path), "forgotten").table("keys")
    table.append(make_id_df(spark, 2))
    assert as_multiset(spark.table("forgotten.keys")) == as_multiset([1, 2])


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse):
    spark.sql(
        f"CREATE TABLE {warehouse.qualified('taken')} USING parquet AS SELECT 'kept' AS note"
    )
    with pytest.raises(ValueError, match="managed table"):
        warehouse.table("taken").replace(make_id_df(spark, 1))
    assert as_multiset(spark.table(warehouse.qualified("taken"))) == as_multiset(
        ["kept"]
    )


@pytest.mark.parametrize("name", ["../escape", "a b", "_hidden", ""])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="must be a letter"):
        warehouse.table(name)


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(OSError, match="new folder"):
        OwnedFolder(spark, str(tmp_path))


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())
    with temporary_copy(spark.range(3)) as df:
        files = [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
