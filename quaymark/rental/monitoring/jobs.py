"""Jobs that monitor the rental tables over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc
from pyspark.sql.types import StructType

from quaymark.functions.frames import union_with_label
from quaymark.operators import loads, sketches, trends
from quaymark.operators.checks import (
    WARN,
    Check,
    ReferentialCheck,
    RowCheck,
    UniqueCheck,
    report,
)
from quaymark.operators.increments import get_rows_above_watermark
from quaymark.operators.profiles import build_scorecard
from quaymark.operators.reconcile import check_freshness
from quaymark.operators.skew import ensure_min_partitions
from quaymark.plans.declared_checks import build_declared_checks
from quaymark.plans.history import CheckHistory
from quaymark.rental.project import (
    FILM_EXPORT_SCHEMA,
    KEYS,
    LANDED_TABLES,
    UPDATED_AT,
    open_tables,
    open_warehouse,
    load_run_settings,
)
from quaymark.sources.base import Store
from quaymark.sources.json_lines import observed_fields
from quaymark.sources.warehouse import Warehouse
from quaymark.streaming.monitors import append_daily_sketches

SCHEDULE_SECONDS = 3600
DRIFT_COLUMNS = {
    "film": ["rating", "language_id", "rental_rate"],
    "inventory": ["copy_state", "store_id"],
}
MISSING_PRICE = RowCheck("missing_price", "price_paid <> ''")


def check_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_run_id: int = 1,
) -> DataFrame:
    """Record and compare check results for the film landing table across three runs.

    Checks run on the initial state, after an incremental load and after a full refresh.
    """
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(tables, warehouse, "raw_film")
    source = tables.table("film")
    landing = warehouse.table("raw_film")
    history = CheckHistory(warehouse, "film_reload_history")
    checks = [
        UniqueCheck("uniqueness", ["film_id"], severity=WARN),
        *build_declared_checks(
            load_run_settings("hourly").tables["film"].checks, tables.read
        ),
    ]

    history.record(first_run_id, landing.name, report(landing.read(), checks))
    loads.copy_new_rows(source, landing, "film_id")
    history.record(first_run_id + 1, landing.name, report(landing.read(), checks))
    landing.replace(source.read())
    history.record(first_run_id + 2, landing.name, report(landing.read(), checks))
    return history.trend().select(
        "run_id", "check_name", "rows_checked", "failures", "failure_change", "status"
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each landing table lags behind its source, in time and in pending rows."""
    table = open_tables(spark, data_dir).table

    def compute_lag(name: str) -> DataFrame:
        source = table(name)
        landing = table(f"raw_{name}")
        return check_freshness(
            source, landing, KEYS[name], UPDATED_AT, SCHEDULE_SECONDS
        )

    return union_with_label({name: compute_lag(name) for name in LANDED_TABLES})


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inventory check failures by store and month to trace the origin of invalid rows."""
    tables = open_tables(spark, data_dir)
    inventory = tables.read("inventory").withColumn(
        "month_start", trunc(to_date(UPDATED_AT), "month")
    )
    checks = [
        RowCheck("missing_key", "inventory_id IS NOT NULL"),
        _film_foreign_key_check(tables),
        MISSING_PRICE,
    ]
    return build_scorecard(
        inventory, checks, {"store": "store_id", "month": "month_start"}
    )


def sampled_rule_check(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Estimate inventory check failure rates from a random sample."""
    tables = open_tables(spark, data_dir)
    checks = [
        RowCheck("missing_store", "store_id IS NOT NULL"),
        MISSING_PRICE,
        _film_foreign_key_check(tables),
    ]
    rates = sketches.estimate_failure_rates(
        tables.read("inventory"), checks, fraction, seed
    )
    return rates.withColumnRenamed("check_name", "rule_name")


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a table's write volume deviates sharply from the previous two weeks."""
    tables = open_tables(spark, data_dir).read_each("film", "film_actor", "inventory")
    return trends.detect_volume_anomalies(tables, UPDATED_AT)


def null_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an inventory column has an unusually high null rate."""
    return trends.detect_null_rate_anomalies(
        open_tables(spark, data_dir).read("inventory"), UPDATED_AT
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between loaded rows and pending source rows."""
    table = open_tables(spark, data_dir).table

    def compute_drift(name: str) -> DataFrame:
        landing = table(f"raw_{name}")
        pending_df = get_rows_above_watermark(table(name), landing, KEYS[name])
        return trends.compute_distribution_drift(
            landing.read(), pending_df, DRIFT_COLUMNS[name]
        )

    return union_with_label({name: compute_drift(name) for name in DRIFT_COLUMNS})


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types observed in the film exports with the declared schema."""
    lines = ensure_min_partitions(open_tables(spark, data_dir).read("film_export"))
    return observed_fields(
        lines, "line_text", "exported_at", StructType.fromDDL(FILM_EXPORT_SCHEMA)
    )


def running_distinct_films(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily, weekly and cumulative counts of distinct films with inventory writes.

    Estimates come from stored sketches. Reruns against the same warehouse process only newly
    arrived inventory files.
    """
    tables = open_tables(spark, data_dir)
    daily_sketches = open_warehouse(tables, warehouse).table("daily_film_sketches")
    append_daily_sketches(
        tables.stream("inventory"), daily_sketches, "film_id", UPDATED_AT
    )
    counts = sketches.estimate_running_distinct(daily_sketches.read()).drop(
        "column_name"
    )
    return counts.toDF(
        "write_day", "row_count", "day_films", "week_films", "total_films"
    )


def _film_foreign_key_check(tables: Store) -> Check:
    return ReferentialCheck(
        "unknown_film", ["film_id"], tables.read("film").select("film_id")
    )
