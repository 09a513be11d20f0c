"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quaymark.session import is_local
from quaymark.sources.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if checkpoint_dir:
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quaymark-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = OwnedFolder(
        spark, f"{get_shared_folder(spark)}/quaymark-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame, folder: OwnedFolder | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for choosing a join strategy.
    """
    return (folder or create_scratch_folder(rows.sparkSession)).write(rows, "rows")


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it after the block, so long jobs do not leak storage."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield materialize(rows, folder)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
