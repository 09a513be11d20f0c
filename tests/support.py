"""Shared test helpers for accessing sample tables and comparing job results with DuckDB."""

from __future__ import annotations

import math
import os
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from quaymark.functions.frames import create_literal_df
from quaymark.operators import skew
from quaymark.session import build_session
from quaymark.sources.base import Table
from quaymark.sources.files import OwnedFolder

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as sf0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def start_session(warehouse_dir: Path) -> SparkSession:
    """Start a local SparkSession that writes its output under `warehouse_dir`."""
    settings = {
        "spark.driver.memory": "4g",
        # The tables are too small to justify the overhead of the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: disable auto broadcast joins and treat repeated keys as hot."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        mock.patch.multiple(skew, SAMPLE_FRACTION=1.0, HOT_KEY_ROWS=3),
    ):
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output whenever a job starts.

    Fails unless Spark retried at least one stage during the block.
    """
    spark_env = spark._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    scheduler = spark._jsc.sc().dagScheduler()
    stop_event = threading.Event()
    first_job_id = scheduler.numTotalJobs()

    def drop_shuffle_outputs() -> None:
        last_job_count = first_job_id
        while not stop_event.wait(0.001):
            if (job_count := scheduler.numTotalJobs()) > last_job_count:
                # Give the job time to launch tasks that depend on the shuffle output.
                stop_event.wait(0.002 * (job_count % 5))
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                last_job_count = job_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()

    status = spark.sparkContext.statusTracker()
    jobs = filter(
        None, map(status.getJobInfo, range(first_job_id, scheduler.numTotalJobs()))
    )
    stages = filter(
        None,
        (status.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId for stage in stages), "no stage was run again"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def frame(spark: SparkSession, schema: str, rows: Iterable[Any]) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    return create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def as_multiset(rows: DataFrame | Iterable[Any]) -> Counter:
    """Return rows as a multiset, unwrapping the values of a single-column DataFrame."""
    if isinstance(rows, DataFrame):
        return Counter(
            row[0] if len(row) == 1 else tuple(row) for row in rows.collect()
        )
    return Counter(rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types, strict=True))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(
    actual: Sequence[Sequence[Any]], expected: Sequence[Sequence[Any]]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""

    def mask_floats(row: Sequence[Any]) -> tuple:
        return tuple(0.0 if isinstance(value, float) else value for value in row)

    actual_counts = as_multiset(map(mask_floats, actual))
    expected_counts = as_multiset(map(mask_floats, expected))
    extra = list((actual_counts - expected_counts).items())[:3]
    missing = list((expected_counts - actual_counts).items())[:3]
    assert not (extra or missing), f"surplus {extra}, missing {missing}"

    sorted_rows = (
        sorted(rows, key=lambda row: repr(mask_floats(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def watching_writes(watch: Callable[[str], None]) -> Iterator[None]:
    """Call `watch` with the plan of each DataFrame written to a warehouse or scratch storage."""
    original_write = OwnedFolder.write

    def spy_write(folder: OwnedFolder, rows: DataFrame, name: str) -> DataFrame:
        watch(get_physical_plan(rows))
        return original_write(folder, rows, name)

    with mock.patch.object(OwnedFolder, "write", spy_write):
        yield


class DataFrameTable(Table):
    """A source table stub backed by a DataFrame."""

    def __init__(self, rows: DataFrame) -> None:
        self.spark = rows.sparkSession
        self.name = "source"
        self._rows = rows

    def exists(self) -> bool:
        return True

    def read(self) -> DataFrame:
        return self._rows

    def sql_name(self) -> str:
        raise NotImplementedError
