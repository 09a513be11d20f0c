import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, timestamp_seconds, when

from quaymark.operators import gates, increments, loads, repairs
from quaymark.operators.checks import (
    WARN,
    ReferentialCheck,
    QualityError,
    RowCheck,
    UniqueCheck,
)
from quaymark.rental.project import open_tables
from quaymark.sources.warehouse import Warehouse
from tests.support import (
    DataFrameTable,
    as_multiset,
    frame,
    get_physical_plan,
    sample_data_dir,
)

VERSIONED_SCHEMA = "id bigint, name string, version int"


def make_id_df(spark, values):
    return frame(spark, "id bigint", values)


@pytest.mark.parametrize(
    ("before", "source", "after"),
    [
        pytest.param(None, [1, None, 2], [1, None, 2], id="first load"),
        pytest.param(None, [], [], id="empty source"),
        pytest.param([], [None, 1], [None, 1], id="empty target"),
        pytest.param([1, 3], [1, 2, 3, 4, 4], [1, 3, 4, 4], id="late key is missed"),
        pytest.param([1, 2], [2, 2, 3], [1, 2, 3], id="tie and delete are missed"),
        pytest.param([0], [0, 1], [0, 1], id="mark of zero"),
        pytest.param([-5], [-6, -5, -4], [-5, -4], id="negative mark"),
        pytest.param([None, 1], [None, 1, 2], [None, 1, 2], id="null key"),
        pytest.param([None], [None, 1], [None, 1], id="only null keys"),
    ],
)
def test_incremental_load_by_increasing_key(spark, warehouse, before, source, after):
    target = warehouse.table("landed")
    if before is not None:
        target.append(make_id_df(spark, before))
    loads.copy_new_rows(DataFrameTable(make_id_df(spark, source)), target, "id")
    assert (
        loads.copy_new_rows(
            DataFrameTable(make_id_df(spark, source)), target, "id"
        ).written.rows
        == 0
    )
    assert as_multiset(target.read()) == as_multiset(after)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), max_size=20),
    st.sets(st.integers(0, 20), max_size=3),
)
def test_incremental_loads_match_full_load_for_any_batching(spark, keys, batch_ends):
    target = Warehouse.scratch(spark).table("landed")
    for batch_end in [*sorted(batch_ends), len(keys)]:
        loads.copy_new_rows(
            DataFrameTable(make_id_df(spark, sorted(keys)[:batch_end])), target, "id"
        )
    assert as_multiset(target.read()) == as_multiset(keys)


@pytest.mark.parametrize(
    ("kind", "older", "newer"),
    [
        ("string", "o'clock", "p"),
        ("date", date(2024, 1, 1), date(2024, 1, 2)),
        ("decimal(6,2)", Decimal("1.10"), Decimal("1.11")),
        (
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
    ],
)
def test_watermark_supports_any_orderable_type(
    spark, warehouse, set_conf, kind, older, newer
):
    set_conf("spark.sql.session.timeZone", "America/New_York")
    target = warehouse.table("landed")
    target.append(frame(spark, f"id {kind}", [older]))
    loads.copy_new_rows(
        DataFrameTable(frame(spark, f"id {kind}", [older, newer])), target, "id"
    )
    assert as_multiset(target.read()) == as_multiset([older, newer])


def test_watermark_in_ambiguous_dst_hour_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    # The last value is the second occurrence of 01:30 in New York on 3 November 2024 (end of DST).
    epoch_seconds = [1730611800 + minutes * 60 for minutes in (0, 45, 60)]
    source = DataFrameTable(
        make_id_df(spark, epoch_seconds).select(timestamp_seconds("id").alias("id"))
    )
    target = warehouse.table("landed")
    try:
        with monkeypatch.context() as patch:
            patch.setenv("TZ", "America/New_York")
            time.tzset()
            rows_written = [
                loads.copy_new_rows(source, target, "id").written.rows for _ in range(2)
            ]
    finally:
        time.tzset()
    assert rows_written == [3, 0]


def test_watermark_filter_is_pushed_down_without_shuffle(spark):
    inventory = open_tables(spark, sample_data_dir("sf0.001")).table("inventory")
    plan = get_physical_plan(inventory.read_above("inventory_id", 42))
    assert "GreaterThan(inventory_id,42)" in plan
    assert "Exchange" not in plan


def test_unreadable_watermark_raises_instead_of_reloading(spark, warehouse):
    target = warehouse.table("landed")
    target.append(make_id_df(spark, [1]))
    for file in target.read().inputFiles():
        # Simulate a corrupt data file.
        Path(file.removeprefix("file://")).write_text("not a Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError)):
        loads.copy_new_rows(DataFrameTable(make_id_df(spark, [1, 2])), target, "id")


def test_retry_after_failure_on_lowest_keys_leaves_no_gap(spark, warehouse):
    source = DataFrameTable(spark.range(0, 40, 1, 4))
    target = warehouse.table("landed")
    target.append(make_id_df(spark, [0]))
    failing_expr = when(col("id") == 5, raise_error("lost")).otherwise(col("id"))
    with pytest.raises(PySparkException):
        loads.copy_new_rows(
            source, target, "id", lambda df: df.withColumn("id", failing_expr)
        )
    loads.copy_new_rows(source, target, "id")
    assert as_multiset(target.read()) == as_multiset(range(40))


def test_upsert_replaces_changed_rows_and_is_idempotent(spark, warehouse):
    target = warehouse.table("landed")
    target.append(
        frame(
            spark,
            VERSIONED_SCHEMA,
            [(1, "a", 1), (1, "a", 1), (2, "b", 2), (None, "n", 1)],
        )
    )
    changes = [
        (1, "x", 3),
        (1, "y", 3),
        (1, None, 3),
        (2, "old", 2),
        (3, "c", 4),
        (None, "m", 9),
    ]
    files_per_run = []
    for _ in range(2):
        loads.upsert_changed_rows(
            DataFrameTable(frame(spark, VERSIONED_SCHEMA, changes)),
            target,
            ["id"],
            "version",
        )
        files_per_run.append(set(target.read().inputFiles()))
    assert as_multiset(target.read()) == as_multiset(
        [(1, "y", 3), (2, "b", 2), (3, "c", 4), (None, "n", 1)]
    )
    assert files_per_run[0] == files_per_run[1]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merges_rewrite_only_affected_files(
    spark, warehouse, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    target = warehouse.table("landed")
    source_df = spark.range(0, 400, 1, 4).withColumn("version", lit(0))
    target.append(source_df)
    snapshot_df = target.read()
    original_files = set(target.read().inputFiles())

    def with_version(key, version):
        return source_df.withColumn(
            "version", expr(f"if(id = {key}, {version}, version)")
        )

    def verify_and_count_original_files():
        assert (
            as_multiset(target.read())
            == as_multiset(spark.table(target.sql_name()))
            == as_multiset(source_df)
        )
        return len(original_files & set(target.read().inputFiles()))

    source_df = with_version(150, 1)
    loads.upsert_changed_rows(DataFrameTable(source_df), target, ["id"], "version")
    assert (
        verify_and_count_original_files() == 3 and len(target.superseded_paths()) == 1
    )
    source_df = with_version(151, 2)
    loads.upsert_changed_rows(DataFrameTable(source_df), target, ["id"], "version")
    assert verify_and_count_original_files() == 3
    source_df = with_version(5, 3).where("id <> 6")
    assert repairs.reload_ranges(source_df, target, "id", 10).count() == 1
    assert verify_and_count_original_files() == 2

    source_df = source_df.union(frame(spark, "id bigint, version int", [(400, 0)]))
    assert (
        loads.copy_new_rows(DataFrameTable(source_df), target, "id").written.rows == 1
    )
    assert verify_and_count_original_files() == 2 and snapshot_df.count() == 400
    repairs.compact(target, "id")
    assert (
        verify_and_count_original_files() == 0 and len(target.superseded_paths()) == 4
    )


def test_missing_keys_with_nulls_are_appended_once(spark, warehouse):
    target = warehouse.table("landed")
    target.append(frame(spark, VERSIONED_SCHEMA, [(1, None, 1)]))
    source_rows = [(1, None, 5), (None, None, None), (None, None, 2), (2, "b", None)]
    for _ in range(2):
        source = DataFrameTable(frame(spark, VERSIONED_SCHEMA, source_rows))
        loads.append_missing_keys(source, target, ["id", "name"], "version")
    assert as_multiset(target.read()) == as_multiset(
        [(1, None, 1), (None, None, 2), (2, "b", None)]
    )


def test_sync_soft_deletes_missing_keys_and_detects_reinserts(spark, warehouse):
    target = warehouse.table("landed")

    def sync(rows):
        loads.synchronize(
            DataFrameTable(frame(spark, VERSIONED_SCHEMA, rows)),
            target,
            ["id"],
            "version",
        )
        return as_multiset(target.read().drop("version"))

    sync([(1, "a", 5), (2, "b", 1)])
    assert sync([(1, "older", 1)]) == as_multiset(
        [(1, "older", False, "updated"), (2, "b", True, "deleted")]
    )
    assert sync([(1, "older", 1)]) == as_multiset(
        [(1, "older", False, "unchanged"), (2, "b", True, "deleted")]
    )
    assert sync([(2, "b", 1)]) == as_multiset(
        [(1, "older", True, "deleted"), (2, "b", False, "inserted")]
    )


def test_backfill_and_deduplicate_are_idempotent(spark, warehouse):
    target = warehouse.table("landed")
    target.append(
        frame(spark, VERSIONED_SCHEMA, [(3, "c", 1), (3, "d", 2), (None, "n", 1)])
    )
    source_df = frame(
        spark,
        VERSIONED_SCHEMA,
        [(1, "a", 1), (4, "e", 1), (None, "n", 1), (None, "n", 1)],
    )
    backfilled_rows = as_multiset(repairs.backfill(source_df, target, "id"))
    assert backfilled_rows == as_multiset(
        [(1, "a", 1, "below_mark"), (None, "n", 1, "null_key")]
    )
    assert repairs.backfill(source_df, target, "id").isEmpty()
    assert as_multiset(
        repairs.deduplicate(target, "id", "version").select("merged_rows")
    ) == as_multiset([1, 2, 2])
    assert as_multiset(
        repairs.deduplicate(target, "id", "version").select("merged_rows")
    ) == as_multiset([1, 1, 1])
    assert as_multiset(target.read()) == as_multiset(
        [(1, "a", 1), (3, "d", 2), (None, "n", 1)]
    )


def test_upsert_of_new_keys_only_appends(spark, warehouse):
    target = warehouse.table("landed")
    for rows in ([(1, "a", 1)], [(1, "a", 1), (2, "b", 2)]):
        source = DataFrameTable(frame(spark, VERSIONED_SCHEMA, rows))
        loads.upsert_changed_rows(source, target, ["id"], "version")
    assert as_multiset(target.read()) == as_multiset(rows)
    assert target.superseded_paths() == []


def test_compaction_preserves_rows_in_fewer_sorted_files(spark, warehouse):
    target = warehouse.table("landed")
    for keys in ([3, None], [1, 3], [2]):
        target.append(make_id_df(spark, keys))
    repairs.compact(target, "id")
    assert len(target.read().inputFiles()) == 1
    assert [row.id for row in target.read().collect()] == [None, 1, 2, 3, 3]


def test_compaction_splits_hot_key_across_files(spark, warehouse):
    target = warehouse.table("landed")
    skewed_df = spark.range(0, 9000, 1, 3).select(
        expr("if(id % 2 = 0, 7, id)").alias("id")
    )
    target.append(skewed_df)
    repairs.compact(target, "id", rows_per_file=1000)
    file_row_counts = as_multiset(target.read_with_files().select("_file")).values()
    assert len(file_row_counts) == 9 and max(file_row_counts) < 2000
    assert as_multiset(target.read()) == as_multiset(skewed_df)


def test_validated_load_joins_only_once(spark, warehouse, written_plans):
    check = ReferentialCheck("unknown", ["id"], make_id_df(spark, [1]))
    gates.load_valid_rows(
        make_id_df(spark, [1, 2]), [check], *map(warehouse.table, ("sound", "held"))
    )
    assert sum("Join" in plan for plan in written_plans) == 1


def test_increment_is_published_on_warnings_and_blocked_on_errors(spark, warehouse):
    target = warehouse.table("landed")
    checks = [UniqueCheck("once", ["id"], severity=WARN), RowCheck("small", "id < 10")]

    def try_publish(keys, strict=False):
        return gates.publish_if_valid(
            DataFrameTable(make_id_df(spark, keys)), target, "id", checks, strict
        )

    assert try_publish([1]) == (1, 0, 0, "pass", True, 1)
    assert try_publish([1, 2, 2], strict=True) == (2, 1, 0, "warn", True, 3)
    assert try_publish([3, 10]) == (2, 0, 1, "fail", False, 3)
    with pytest.raises(QualityError, match="landed"):
        try_publish([3, 10], strict=True)
    assert as_multiset(target.read()) == as_multiset([1, 2, 2])


def test_validated_load_is_idempotent_for_landing_and_quarantine(spark, warehouse):
    landing = warehouse.table("sound")
    quarantine = warehouse.table("held")
    for _ in range(2):
        gates.load_valid_rows(
            make_id_df(spark, [1, None]),
            [RowCheck("keyed", "id > 0")],
            landing,
            quarantine,
        )
    assert as_multiset(landing.read()) == as_multiset([1])
    assert as_multiset(quarantine.read()) == as_multiset([(None, "keyed")])


def test_check_name_cannot_collide_with_column_name(spark):
    with pytest.raises(ValueError, match="overwrite"):
        gates.with_violation_flags(make_id_df(spark, [1]), [RowCheck("id", "id > 0")])


def test_pagination_does_not_skip_or_duplicate_rows(spark):
    df = make_id_df(spark, [3, 1, None, 3, 2])
    paged_rows = [
        row
        for offset in (0, 2, 4, 6)
        for row in increments.get_page(df, "id", offset, 2).collect()
    ]
    assert list(map(tuple, paged_rows)) == [(1, None), (2, 1), (3, 2), (4, 3), (5, 3)]
