"""Hand-computed boundary cases for anomaly detection, drift, discovery and feed history."""

import math
from datetime import datetime, timedelta

import pytest

from quaymark.operators import discovery, trends
from tests.support import as_multiset, frame

FEED_SCHEMA = (
    "change_id bigint, change_type string, id bigint, state string, last_update timestamp_ntz, "
    "extracted_at timestamp_ntz"
)


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_volume_at_threshold_is_normal(spark):
    # Daily counts of 8, 10 and 12 have mean 10 and standard deviation 2, giving limits of 4 and 16.
    def make_writes_df(day4_count):
        timestamps = [
            day(offset)
            for offset, count in enumerate([8, 10, 12, day4_count, 1])
            for _ in range(count)
        ]
        return frame(spark, "at timestamp_ntz", timestamps)

    tables = {
        str(day4_count): make_writes_df(day4_count) for day4_count in (0, 3, 4, 16, 17)
    }
    result_df = trends.detect_volume_anomalies(tables, "at", baseline_days=3)
    assert as_multiset(
        result_df.where("write_day = '2024-01-04'").drop("table_name", "write_day")
    ) == as_multiset(
        (count, 10, 2, verdict)
        for count, verdict in {
            0: "drop",
            3: "drop",
            4: "normal",
            16: "normal",
            17: "spike",
        }.items()
    )
    assert result_df.where("verdict = 'warming_up'").count() == 3 * len(tables)


def test_null_rate_at_threshold_is_not_anomalous(spark):
    # With a baseline null rate of 1/2, the limit for 16 rows is 1/2 + 3 * sqrt(1/4 / 16) = 14/16.
    rows = [(None, None, day(0)), (1, 1, day(0)), (None, None, day(16))]
    rows += [(1 if n < 2 else None, 1 if n < 1 else None, day(1)) for n in range(16)]
    schema = "on_limit int, above int, at timestamp_ntz"
    result_df = trends.detect_null_rate_anomalies(frame(spark, schema, rows), "at")
    assert as_multiset(
        result_df.dropna().select("column_name", "upper_limit", "is_anomaly")
    ) == as_multiset([("on_limit", 0.875, False), ("above", 0.875, True)])


def test_drift_equals_smoothed_population_stability_index(spark):
    # After smoothing, "a" and null have proportions 3/4 and 1/4 in old_df, and 1/2 each in new_df.
    old_df = frame(spark, "moved string, still int", [("a", 1), ("a", 2)])
    new_df = frame(spark, "moved string, still int", [("a", 1), (None, 2)])
    drift_by_column = {
        row[0]: row[1:]
        for row in trends.compute_distribution_drift(
            old_df, new_df, old_df.columns
        ).collect()
    }
    assert drift_by_column["moved"] == pytest.approx((2, 2, 2, 1, math.log(3) / 4))
    assert drift_by_column["still"] == (2, 2, 2, 0, 0)


def test_single_null_or_duplicate_disqualifies_candidate_key(spark):
    df = frame(spark, "a int, b int, c int", [(1, 1, 1), (1, 2, 2), (2, 1, None)])
    candidates_df = discovery.rate_candidate_keys({"things": df})
    distinct_counts = {"a": 2, "b": 2, "c": 2, "a,b": 3, "a,c": 2, "b,c": 2}
    assert as_multiset(
        candidates_df.select("candidate", "distinct_values", "is_key", "key_rank")
    ) == as_multiset(
        (name, count, count == 3, 4 - count) for name, count in distinct_counts.items()
    )


def test_containment_counts_distinct_non_null_values(spark):
    tables = {
        "child": frame(spark, "ref int", [1, 1, 9, None]),
        "parent": frame(spark, "id int", [1, 2, 3, 4, None]),
    }
    child = discovery.ColumnRef("child", "ref")
    parent = discovery.ColumnRef("parent", "id")
    assert as_multiset(
        discovery.measure_containment(tables, [child], [parent])
    ) == as_multiset([("child", "ref", "parent", 2, 4, 1, 0.5, 0.25)])
