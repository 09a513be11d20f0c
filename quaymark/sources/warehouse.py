"""The landing zone: Parquet tables in one catalog namespace, with staged, atomic writes.

Spark tasks finish in any order, so a plain append that fails partway can write a high key without
the lower ones, and the next incremental load would skip the gap. Every write therefore goes to a
hidden staging folder and is published with a single rename:

    <warehouse>/<table>/v000001/load-<id>/part-*.parquet

An append adds a load to the latest version; an overwrite adds a version and points the catalog
at it. A version that replaces only some files lists the rest in its `_kept` manifest without moving
them. Published data is never deleted, so concurrent readers are unaffected. The file system must
support atomic folder renames, which streaming checkpoints also require.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index
from pyspark.sql.types import StructType

from quaymark.functions.frames import combine_single_rows
from quaymark.sources.base import (
    KeyRange,
    HighWaterMark,
    ObservedRows,
    Store,
    Target,
    filter_above_high_water_mark,
    conform_to_schema,
)
from quaymark.sources.files import HadoopPath, OwnedFolder
from quaymark.sources.scratch import create_scratch_folder

VERSION_FOLDER = re.compile(r"v(\d+)")
SAFE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)
LOAD_PREFIX = "load-"
RETAINED_MANIFEST = "_kept"
EARLIER_MARKER = "_earlier"
FILE_COLUMN = "_file"
OWNERSHIP_MARKER = "Published by quaymark"


def _version_name(version: int) -> str:
    return f"v{version:06d}"


def _load_folder_name(load_id: str) -> str:
    """Return a load's folder name, escaping special path characters as `~` plus their hex code."""
    return LOAD_PREFIX + quote(load_id, safe="").replace("~", "%7E").replace("%", "~")


def _validate_name(name: str) -> str:
    """Return `name` after checking that it is safe as a folder name and a catalog identifier."""
    if not SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name


def _register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register an external table at `path`, in one catalog operation unless its schema changes."""
    if spark.catalog.tableExists(name):
        entry = spark.catalog.getTable(name)
        if entry.description != OWNERSHIP_MARKER or entry.tableType == "MANAGED":
            raise ValueError(
                f"{name} is taken by another's view, external table or managed table"
            )
        if entry.tableType == "VIEW":
            spark.sql(f"DROP VIEW {name}")
        elif spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION :path", args={"path": path})
            return
        else:
            # Dropping an external table removes the catalog entry but keeps the data files.
            spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(
        name, path, "parquet", schema, OWNERSHIP_MARKER, recursiveFileLookup="true"
    )


class ConcurrentWrite(RuntimeError):
    """Raised when a load cannot be published because another writer modified the table."""


@dataclass(frozen=True)
class StagedLoad:
    """A load that is fully written but not yet visible to readers.

    A load without an explicit ID may have been derived from the table, so it records the table's
    `expected` state for an optimistic concurrency check.
    """

    rows: DataFrame
    written: KeyRange
    folder: OwnedFolder
    load_name: str
    expected: tuple[int, int] | None


class _TableStats(NamedTuple):
    """Statistics from `mark` for one table state: the row count and a load with the maximum key."""

    version: int
    entries: int
    key: str
    rows: int
    top_load: str


class WarehouseTable(Target):
    """A warehouse table. Its folder is the source of truth; the catalog entry is synced to it."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.spark = warehouse.spark
        self.name = name
        self._qualified_name = warehouse.qualified(name)
        self._folder = warehouse.folder / name
        self._schemas: dict[int, StructType] = {}
        self._registered_version = 0
        self._census: _TableStats | None = None
        self._publishing = threading.RLock()

    @property
    def progress_folder(self) -> str:
        """The checkpoint location of the stream that writes to this table."""
        return f"{self._folder.uri}/_progress"

    def exists(self) -> bool:
        return self._version() > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the published rows, unaffected by later writes."""
        version = self._written_version()
        return self._scan(version, self._contents(version))

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's relative file path in a `_file` column."""
        return self.read().withColumn(
            FILE_COLUMN, substring_index("_metadata.file_path", "/", -3)
        )

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given files, identified by their `_file` values from `read_with_files`."""
        return self._scan(self._written_version(), files)

    def read_load(self, load_id: str) -> DataFrame:
        """Return the rows appended under `load_id`, or an empty DataFrame if there are none."""
        version = self._version_with(load_id)
        if not version:
            return self.read().limit(0)
        return self._scan(
            version, [f"{_version_name(version)}/{_load_folder_name(load_id)}"]
        )

    def sql_name(self) -> str:
        self._register(self._written_version())
        return self._qualified_name

    def mark(self, key: str) -> HighWaterMark:
        """Return the high-water mark of `key`, normally scanning only two of the table's loads.

        A load published after this call records the previous row count and which load held the
        maximum key. Without those statistics, all Parquet footers are read. Either way, only keys
        above the latest load's maximum matter, so predicate pushdown skips files that have none.
        """
        version, entry_count = self._state()
        if not version:
            return HighWaterMark()
        latest_load = f"{_version_name(version)}/{self._version_folder(version).newest_name(LOAD_PREFIX)}"
        row_count, _, latest_max = KeyRange.of(self._scan(version, [latest_load]), key)

        def find_higher_max(paths: Collection[str]) -> DataFrame:
            return filter_above_high_water_mark(
                self._scan(version, paths), key, latest_max
            ).agg(F.max(key).alias("higher"))

        prior_stats = self._noted_before(latest_load)
        if prior_stats and prior_stats[:3] == (version, entry_count - 1, key):
            prior_max_load = prior_stats.top_load
            row_count = prior_stats.rows + row_count
            (higher_max,) = find_higher_max([prior_max_load]).first()
        elif entry_count > 1:
            prior_max_load = None
            count_df = self.read().agg(count("*").alias("rows"))
            higher_max, row_count = combine_single_rows(
                find_higher_max(self._contents(version)), count_df
            ).first()
        else:
            prior_max_load = higher_max = None
        max_key, max_load = (
            (latest_max, latest_load)
            if higher_max is None
            else (higher_max, prior_max_load)
        )
        self._census = (
            _TableStats(version, entry_count, key, row_count, max_load)
            if max_load
            else None
        )
        return HighWaterMark(max_key, row_count)

    def superseded_paths(self) -> list[str]:
        """List paths used only by old versions, for retention cleanup once their readers finish."""
        old_versions = map(_version_name, self._versions()[:-1])
        unreferenced = self._without(
            list(old_versions), self._contents(self._version())
        )
        return [f"{self._folder.uri}/{path}" for path in unreferenced]

    def withdraw(self) -> None:
        """Drop this table's catalog entry if quaymark registered it. Data files are kept."""
        name = self._qualified_name
        catalog = self.spark.catalog
        with self._publishing:
            self._registered_version = 0
            entry = catalog.getTable(name) if catalog.tableExists(name) else None
            if entry and (entry.tableType, entry.description) == (
                "EXTERNAL",
                OWNERSHIP_MARKER,
            ):
                self.spark.sql(f"DROP TABLE {name}")

    def append(
        self, df: DataFrame, key: str | None = None, load_id: str | None = None
    ) -> KeyRange:
        """Append rows. An already published `load_id` is skipped, so replays are idempotent."""
        if load_id is not None and self._version_with(load_id):
            return KeyRange()
        with self.stage(df, key, load_id) as load:
            self.publish(load)
            return load.written

    def replace(self, df: DataFrame, key: str | None = None) -> KeyRange:
        """Overwrite the table with `df`, which may be derived from its current contents."""
        with self._write(df, key, None) as load:
            self._publish_version(load)
            return load.written

    def replace_files(self, files: Collection[str], df: DataFrame) -> KeyRange:
        """Replace the given files with `df`, without reading or moving any other files."""
        version = self._written_version()
        with self._write(
            conform_to_schema(df, self._schema(version), self.name), None, None
        ) as load:
            (load.folder / RETAINED_MANIFEST).write_lines(
                self._without(self._contents(version), files)
            )
            self._publish_version(load)
            return load.written

    @contextmanager
    def stage(
        self, df: DataFrame, key: str | None = None, load_id: str | None = None
    ) -> Iterator[StagedLoad]:
        """Stage rows for validation. They are discarded unless `publish` is called in the block."""
        if version := self._version():
            df = conform_to_schema(df, self._schema(version), self._qualified_name)
        with self._write(df, key, load_id) as load:
            yield load

    def publish(self, load: StagedLoad) -> None:
        """Atomically make a staged load visible to readers."""
        with self._publishing:
            version = self._version()
            if not version:
                self._publish_version(load)
                return
            if load.written.rows:
                self._require_unchanged(load)
                if (stats := self._census) and stats[:2] == self._state():
                    (load.folder / load.load_name / EARLIER_MARKER).write_lines(
                        [json.dumps(stats)]
                    )
                destination = self._version_folder(version) / load.load_name
                (load.folder / load.load_name).rename(destination)
            self._register(version)

    @contextmanager
    def _write(
        self, df: DataFrame, key: str | None, load_id: str | None
    ) -> Iterator[StagedLoad]:
        attempt_id = uuid.uuid4().hex
        load_name = _load_folder_name(attempt_id if load_id is None else load_id)
        expected_state = self._state() if load_id is None else None
        folder = OwnedFolder(self.spark, f"{self._folder.uri}/_staged-{attempt_id}")
        try:
            observed = ObservedRows(df, key)
            staged_df = folder.write(observed.rows, load_name)
            yield StagedLoad(
                staged_df, observed.written(), folder, load_name, expected_state
            )
        finally:
            folder.remove()

    def _publish_version(self, load: StagedLoad) -> None:
        with self._publishing:
            self._require_unchanged(load)
            version = self._version() + 1
            load.folder.rename(self._version_folder(version))
            self._schemas[version] = load.rows.schema
            self._register(version)

    def _state(self) -> tuple[int, int]:
        """Return the current version and the number of entries in its folder."""
        version = self._version()
        return version, self._version_folder(version).entry_count()

    def _noted_before(self, load_path: str) -> _TableStats | None:
        lines = (self._folder / load_path / EARLIER_MARKER).read_lines()
        return _TableStats(*json.loads(lines[0])) if lines else None

    def _require_unchanged(self, load: StagedLoad) -> None:
        """Raise on a concurrent write. This check is best-effort and does not replace a lock."""
        if load.expected not in (None, self._state()):
            raise ConcurrentWrite(
                f"{self._qualified_name} was written by another run meanwhile"
            )

    def _register(self, version: int) -> None:
        """Point the catalog at a version, so that SQL queries and views see the published data."""
        with self._publishing:
            if version == self._registered_version:
                self.spark.catalog.refreshTable(self._qualified_name)
            else:
                version_dir, *retained = self._contents(version)
                pattern = (
                    "{" + ",".join([version_dir, *retained]) + "}"
                    if retained
                    else version_dir
                )
                path = f"{self._folder.uri}/{pattern}"
                _register_external_table(
                    self.spark, self._qualified_name, path, self._schema(version)
                )
                self._registered_version = version

    def _contents(self, version: int) -> list[str]:
        """List a version's folder and paths retained from old versions, relative to the table."""
        return [
            _version_name(version),
            *(self._version_folder(version) / RETAINED_MANIFEST).read_lines(),
        ]

    def _without(self, paths: list[str], excluded: Collection[str]) -> list[str]:
        """Return the fewest paths that cover the data under `paths` but not under `excluded`."""
        excluded = set(excluded)
        ancestors = {
            path.rsplit("/", levels)[0] for path in excluded for levels in (1, 2)
        }
        remaining, pending = [], list(paths)
        while pending:
            path = pending.pop()
            if path in excluded:
                continue
            if path in ancestors:
                names = (self._folder / path).names()
                pending += [
                    f"{path}/{name}"
                    for name in names
                    if not name.startswith(("_", "."))
                ]
            else:
                remaining.append(path)
        return sorted(remaining)

    def _scan(self, version: int, paths: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(version)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[f"{self._folder.uri}/{path}" for path in paths])

    def _schema(self, version: int) -> StructType:
        if version not in self._schemas:
            path = self._version_folder(version).uri
            self._schemas[version] = self.spark.read.parquet(
                path, recursiveFileLookup=True
            ).schema
        return self._schemas[version]

    def _versions(self) -> list[int]:
        matches = map(VERSION_FOLDER.fullmatch, self._folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def _version(self) -> int:
        return max(self._versions(), default=0)

    def _version_with(self, load_id: str) -> int:
        """Return the latest version that contains `load_id`, or 0 if none does."""
        for version in reversed(self._versions()):
            if (self._version_folder(version) / _load_folder_name(load_id)).exists():
                return version
        return 0

    def _written_version(self) -> int:
        if version := self._version():
            return version
        raise FileNotFoundError(f"table {self._qualified_name} has not been written")

    def _version_folder(self, version: int) -> HadoopPath:
        return self._folder / _version_name(version)


class Warehouse(Store):
    """A catalog namespace backed by a folder. The namespace is created if it does not exist.

    `suffix` is appended to this namespace and its siblings in the catalog to isolate runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str, suffix: str = ""
    ) -> None:
        self.spark = spark
        self.namespace = _validate_name(namespace + suffix)
        self.suffix = suffix
        self.folder = HadoopPath(spark, f"{root}/{self.namespace}")
        self._root = root
        self._tables: dict[str, WarehouseTable] = {}
        self._siblings = {namespace: self}
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION :folder",
            args={"folder": self.folder.uri},
        )

    @classmethod
    def scratch(cls, spark: SparkSession, namespace: str = "scratch") -> Warehouse:
        """Create an empty warehouse on shared storage that lasts until the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark).uri,
            namespace,
            f"_{uuid.uuid4().hex[:12]}",
        )

    def sibling(self, namespace: str) -> Warehouse:
        """Return the warehouse for another namespace under the same root."""
        if namespace not in self._siblings:
            self._siblings[namespace] = Warehouse(
                self.spark, self._root, namespace, self.suffix
            )
        return self._siblings[namespace]

    def publish_view(self, name: str, query: str) -> str:
        """Create or replace a view, unregistering any warehouse table with the same name.

        Returns the view's SQL name. A view over a database table is temporary and session-scoped.
        """
        if self.table(name).exists():
            # Analyze the query first so that an invalid one fails before the table is unregistered.
            self.spark.sql(query)
            self.table(name).withdraw()
        view = self.qualified(name)
        try:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT '{OWNERSHIP_MARKER}' AS {query}"
            )
        except AnalysisException as error:
            if error.getCondition() != "INVALID_TEMP_OBJ_REFERENCE":
                raise
            view = view.replace(".", "__")
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
        return view

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{_validate_name(name)}"

    def table(self, name: str) -> WarehouseTable:
        return self._tables.get(name) or self._tables.setdefault(
            name, WarehouseTable(self, name)
        )
