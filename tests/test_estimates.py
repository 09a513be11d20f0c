"""Check that approximate results match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

from quaymark.operators.sketches import compute_balanced_ranges
from quaymark.rental.monitoring import jobs as monitoring
from quaymark.rental.profiling import jobs as profiling
from quaymark.rental.reconciliation.jobs import approx_missing_keys
from tests import awkward_tables
from tests.support import (
    as_multiset,
    connect_duckdb,
    get_physical_plan,
    sample_data_dir,
)


def values(data_dir, table, expression):
    rows = connect_duckdb(data_dir).sql(f"SELECT {expression} FROM {table}").fetchall()
    return [value for (value,) in rows if value is not None]


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_values(spark, any_dir):
    rows = profiling.approx_distinct_profile(spark, any_dir).collect()
    assert len(rows) == 22
    for table, column, non_null_rows, estimate in rows:
        column_values = values(any_dir, table, column)
        assert non_null_rows == len(column_values) >= estimate
        assert is_near(estimate, len(set(column_values)))


def test_percentiles(spark, any_dir):
    rows = profiling.approx_quantile_profile(spark, any_dir).collect()
    assert len(rows) == 30
    for measure, percentile, count, estimate in rows:
        column = measure.removesuffix("_length")
        sorted_values = sorted(
            values(
                any_dir, "film", measure if column == measure else f"length({column})"
            )
        )
        assert count == len(sorted_values)
        assert estimate in sorted_values if sorted_values else estimate is None
        if sorted_values:
            target_rank = count * percentile / 100
            tolerance = 0.001 * count + 1
            assert bisect_left(sorted_values, estimate) + 1 <= target_rank + tolerance
            assert bisect_right(sorted_values, estimate) >= target_rank - tolerance


def test_balanced_ranges(spark, any_dir):
    keys = sorted(values(any_dir, "inventory", "inventory_id"))
    ranges = sorted(profiling.balanced_key_ranges(spark, any_dir).collect())
    tolerance = 0.005 * len(keys) + 2 * max(Counter(keys).values(), default=0)
    assert [key_range.range_no for key_range in ranges] == list(
        range(1, len(ranges) + 1)
    )
    offset = 0
    for _, low, high, row_count in ranges:
        assert (bisect_left(keys, low), bisect_right(keys, high)) == (
            offset,
            offset + row_count,
        )
        assert abs(row_count - len(keys) / 32) <= tolerance
        offset += row_count
    assert offset == len(keys) and len(ranges) <= 32


def test_balanced_ranges_distinguish_keys_beyond_double_precision(spark):
    ranges = compute_balanced_ranges(spark.range(2**62, 2**62 + 400), "id", 4)
    assert as_multiset(ranges.select("row_count")) == as_multiset([100] * 4)


def test_heavy_keys(spark, any_dir):
    rows = profiling.heavy_keys(spark, any_dir).collect()
    for table, columns in profiling.HEAVY_KEY_COLUMNS.items():
        for column in columns:
            key_counts = Counter(values(any_dir, table, column))
            total = key_counts.total()
            reported = {
                row.key_value: row for row in rows if row[:2] == (table, column)
            }
            assert {
                key for key, count in key_counts.items() if count >= 0.01 * total
            } <= set(reported)
            for key, row in reported.items():
                assert row.non_null_rows == total and key_counts[key] >= 0.005 * total
                assert abs(row.estimated_rows - key_counts[key]) <= 0.005 * total


def test_sampled_failure_rates(spark, any_dir):
    failure_predicates = {
        "missing_store": "store_id IS NULL",
        "missing_price": "coalesce(price_paid, '') = ''",
        "unknown_film": (
            "film_id IS NOT NULL AND (film_id IN (SELECT film_id FROM film)) IS NOT TRUE"
        ),
    }
    rows = monitoring.sampled_rule_check(spark, any_dir, seed=7).collect()
    assert len(rows) == 3 and len({row.sample_rows for row in rows}) == 1
    for rule, total, sample_size, failures, estimate in rows:
        flags = values(any_dir, "inventory", failure_predicates[rule])
        assert (
            total == len(flags)
            and abs(sample_size - total / 10) <= 1.5 * math.sqrt(total) + 1
        )
        assert estimate == (failures / sample_size if sample_size else None)
        if sample_size:
            rate = sum(flags) / total
            assert abs(estimate - rate) <= 5 / sample_size + 5 * math.sqrt(
                rate * (1 - rate) / sample_size
            )


def test_unseeded_check_resamples_on_each_run(spark):
    runs = [
        monitoring.sampled_rule_check(spark, sample_data_dir("sf0.01"))
        for _ in range(3)
    ]
    assert len({frozenset(as_multiset(run)) for run in runs}) > 1


def test_approx_missing_keys_filters_before_aggregating(spark, awkward_dir):
    plan = get_physical_plan(approx_missing_keys(spark, awkward_dir))
    assert "Aggregate" not in plan[plan.index("Join") : plan.index("\n\n")]


def test_incremental_sketch_run_reads_only_new_files(
    spark, awkward, warehouse, tmp_path
):
    valid_rows = [row for row in awkward["inventory"] if None not in (row[1], row[-1])]
    (table_dir := tmp_path / "inventory.parquet").mkdir()
    for batch_id, rows in enumerate([valid_rows[:50], valid_rows[50:]]):
        awkward_tables.write_table(table_dir / f"{batch_id}.parquet", "inventory", rows)
        daily_stats = monitoring.running_distinct_films(
            spark, str(tmp_path), warehouse
        ).collect()
        # Deliberately corrupt the processed file so that any run that rereads it fails.
        (table_dir / f"{batch_id}.parquet").write_text("not a Parquet file")
    assert sum(day.row_count for day in daily_stats) == len(valid_rows)


def test_missing_keys(spark, any_dir, warehouse):
    source_counts = Counter(values(any_dir, "inventory", "inventory_id"))
    target_keys = values(any_dir, "raw_inventory", "inventory_id")
    missing = {(key, source_counts[key]) for key in source_counts.keys() - target_keys}
    reported = set(map(tuple, approx_missing_keys(spark, any_dir, warehouse).collect()))
    assert reported <= missing
    assert len(missing - reported) <= 0.02 * len(missing) + 5
    assert warehouse.read("landed_inventory_keys").count() <= len(target_keys) / 32 + 1


def test_running_distinct_films(spark, any_dir):
    pairs = (
        connect_duckdb(any_dir)
        .sql("SELECT last_update::DATE, film_id FROM inventory")
        .fetchall()
    )
    writes = [pair for pair in pairs if None not in pair]
    rows = monitoring.running_distinct_films(spark, any_dir).collect()
    assert {row.write_day: row.row_count for row in rows} == Counter(
        day for day, _ in writes
    )
    for day, _, *estimates in rows:
        for estimate, lookback_days in zip(estimates, (0, 6, 100_000), strict=True):
            window_start = day - timedelta(lookback_days)
            assert is_near(
                estimate,
                len(
                    {
                        film_id
                        for write_day, film_id in writes
                        if window_start <= write_day <= day
                    }
                ),
            )
