"""Write streams to warehouse tables without losing or duplicating rows on restart."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from quaymark.functions.frames import create_literal_df
from quaymark.operators.loads import replace_by_key
from quaymark.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from quaymark.sources.scratch import temporary_copy
from quaymark.sources.warehouse import WarehouseTable

# State grows with the number of keys, so store it on disk in RocksDB, not on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


def run_available_now(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    checkpoint_location: str,
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch to `batch_handler` with a load ID, blocking until done.

    After an interruption, the last batch is replayed with the same load ID. The ID includes the
    streaming query ID, so a query started from a new checkpoint is not mistaken for a replay.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
    )
    partition_settings = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
    with _start_lock, _with_default_settings(
        spark, STATE_SETTINGS | partition_settings
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregated_df: DataFrame,
    table: WarehouseTable,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert a streaming aggregation into `table` by `keys`, optionally filtered by `keep`.

    Each micro-batch holds the latest aggregates for its updated keys. These overwrite the stored
    rows, so replays are idempotent. Keys that no longer satisfy `keep` are deleted from the table.
    """

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with temporary_copy(batch_df) as updates_df:
            filtered_df = updates_df if keep is None else updates_df.where(keep)
            replace_by_key(table, filtered_df, keys, touched=updates_df)

    run_available_now(aggregated_df, upsert_batch, table.progress_folder, "update")
    create_if_missing(table, aggregated_df)


def create_if_missing(table: WarehouseTable, template_df: DataFrame) -> None:
    """Create an empty table if none exists, so reads succeed before any data has arrived."""
    if not table.exists():
        table.replace(create_literal_df(table.spark, [], template_df.schema))


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
