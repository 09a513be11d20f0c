"""File and folder operations on any Hadoop file system available to the Spark session."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration, as Spark's own paths are."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(jvm_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def entry_count(self) -> int:
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def newest_name(self, prefix: str) -> str:
        """Return the name of the most recently modified entry that starts with `prefix`."""
        entries = self._system.globStatus((self / f"{prefix}*")._path)
        return (
            max(entries, key=lambda entry: entry.getModificationTime())
            .getPath()
            .getName()
        )

    def read_lines(self) -> list[str]:
        """Return the lines of a small text file, or an empty list if it is missing."""
        if not self.exists():
            return []
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode().splitlines()

    def write_lines(self, lines: Iterable[str]) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write("\n".join(lines).encode())

    def rename(self, target: HadoopPath) -> None:
        """Move this folder to `target`, failing if `target` already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not publish {self.uri} as {target.uri}")


class OwnedFolder(HadoopPath):
    """A folder created by this process. Only owned folders may be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists() or not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.uri} as a new folder")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as Parquet to a new subfolder and return a DataFrame that reads it back."""
        path = f"{self.uri}/{name}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
