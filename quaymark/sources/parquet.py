"""A read-only folder of Parquet tables, such as a database export."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quaymark.sources.base import Store, Table
from quaymark.sources.files import HadoopPath

# By default, a file stream silently skips files over a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"
MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class ParquetTable(Table):
    """A table stored in the file or folder `<folder>/<name>.parquet`, with an optional schema."""

    spark: SparkSession
    folder: str
    name: str
    schema: str | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}.parquet"

    def exists(self) -> bool:
        return HadoopPath(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self.path)

    def sql_name(self) -> str:
        return f"parquet.`{HadoopPath(self.spark, self.path).uri}`"

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream; `max_batch_bytes` limits the micro-batch size."""
        if not self.schema:
            raise ValueError(f"declare a schema for {self.name} to read it as a stream")
        if not HadoopPath(self.spark, self.folder).exists():
            raise FileNotFoundError(f"no folder {self.folder} to watch for {self.name}")
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=max_batch_bytes
        )
        # A file stream rejects a plain path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{self.name}.parquet}}")


class ParquetFolder(Store):
    """A folder of Parquet tables. Declaring a schema pins column types and skips inference."""

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self._path = str(path).rstrip("/")
        self._schemas = schemas or {}

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, self._path, name, self._schemas.get(name))

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a file stream."""
        return self.table(name).stream()
