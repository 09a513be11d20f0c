"""Tests for data quality checks, using inputs that distinguish similar checks."""

import pytest

from quaymark.operators import violations
from quaymark.operators.checks import (
    INFO,
    ROW_COUNT,
    WARN,
    ReferentialCheck,
    QualityError,
    RowCheck,
    SkippedCheck,
    UniqueCheck,
    expected_value,
    raise_on_failure,
    report,
)
from quaymark.rental.project import load_sources, open_tables
from quaymark.rental.quality.jobs import check_not_empty, film_catalog_suite
from tests.support import as_multiset, frame, get_physical_plan, sample_data_dir


def make_id_df(spark, *values):
    return frame(spark, "id bigint", values)


def test_null_handling_per_check_type(spark):
    df = make_id_df(spark, 1, 1, 2, 9, None, None)
    reference_df = make_id_df(spark, 1, 1, 2, None)
    checks = {
        ROW_COUNT: (0, "pass"),
        UniqueCheck("nulls_repeat", ("id",), severity=WARN): (2, "warn"),
        UniqueCheck("values_repeat", ("id",), ignore_nulls=True): (1, "fail"),
        ReferentialCheck("orphans", ("id",), reference_df): (1, "fail"),
        ReferentialCheck("uncovered", ("id",), reference_df, ignore_nulls=False): (
            3,
            "fail",
        ),
        RowCheck("small", "id < 5", severity=INFO): (3, "pass"),
        RowCheck("positive", "id > 0 OR id IS NULL"): (0, "pass"),
        SkippedCheck("incomplete"): (None, "skipped"),
    }
    report_df = report(df, list(checks)).select(
        "check_name", "rows_checked", "failures", "status"
    )
    assert as_multiset(report_df) == as_multiset(
        (check.name, 6, *outcome) for check, outcome in checks.items()
    )
    for check, (failures, _) in checks.items():
        assert check.violations(df).count() == (failures or 0)


@pytest.mark.parametrize(
    ("known", "expected"), [((), [1, 2, None]), ((1, None), []), ((1, 1), [2])]
)
def test_not_in_follows_three_valued_logic(spark, known, expected):
    result_df = violations.filter_not_in(
        make_id_df(spark, 1, 2, None), "id", make_id_df(spark, *known)
    )
    assert as_multiset(result_df) == as_multiset(expected)


def test_reported_failure_counts_match_violation_rows(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    for suite in (load_sources(tables).suite("source_db"), film_catalog_suite(tables)):
        for row in suite.report().collect():
            violations_df = suite.violations(row.table_name, row.check_name)
            assert violations_df.count() == (row.failures or 0)


def test_checks_on_same_key_share_one_pruned_scan(spark):
    films_df = open_tables(spark, sample_data_dir("sf0.001")).read("film")
    checks = [
        ROW_COUNT,
        UniqueCheck("once", ["film_id"]),
        RowCheck("dated", "release_year > 1900"),
    ]
    plan = get_physical_plan(report(films_df, checks))
    assert plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<film_id:bigint,release_year:int>" in plan


def test_quality_gate_raises_only_for_error_severity(spark):
    df = make_id_df(spark, 1, 1)
    raise_on_failure(report(df, [UniqueCheck("once", ["id"], severity=WARN)]))
    with pytest.raises(QualityError, match="once"):
        raise_on_failure(report(df, [UniqueCheck("once", ["id"])]))


def test_not_empty_check_error_lists_empty_tables(spark, awkward_dir, empty_dir):
    check_not_empty(spark, awkward_dir, gate=True)
    with pytest.raises(QualityError, match="film_language"):
        check_not_empty(spark, empty_dir, gate=True)


def test_scalar_check_requires_exactly_one_row(spark):
    assert as_multiset(expected_value("one", make_id_df(spark, 1), 1)) == as_multiset(
        [("one", 1, 1, True)]
    )
    assert as_multiset(expected_value("none", make_id_df(spark), 1)) == as_multiset(
        [("none", None, 1, False)]
    )
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        expected_value("two", make_id_df(spark, 1, 1), 1).collect()
