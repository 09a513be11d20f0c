"""JDBC sources and targets for relational databases.

Generated SQL is limited to the subset supported by SQL Server, PostgreSQL and Derby.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from quaymark.sources.base import (
    KeyRange,
    ObservedRows,
    Store,
    Target,
    filter_above_high_water_mark,
    conform_to_schema,
)
from quaymark.sources.database_pieces import PartitionPlanner
from quaymark.sources.database_sql import (
    ALL_ROWS_PREDICATE,
    ROW_TOTAL,
    key_range_sql,
    sql_literal,
    quote,
)

# JDBC URL templates per role, used when the environment gives only a host and a database name.
DEFAULT_URLS = {
    "SOURCE": "jdbc:sqlserver://{host};databaseName={name}",
    "TARGET": "jdbc:postgresql://{host}/{name}",
}
DEFAULT_CONNECTIONS = 8
DEFAULT_BATCH_SIZE = 100
STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database(Store):
    """A database schema. The URL and password are omitted from the repr to keep them out of logs.

    `connections` caps concurrent write tasks and controls how reads are partitioned.
    `batch_size` is the JDBC fetch size for reads and batch size for writes.
    `quoted_tables` lists the tables whose names must be quoted.
    """

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str | None = None
    connections: int = DEFAULT_CONNECTIONS
    quoted_tables: frozenset[str] = frozenset()
    batch_size: int = DEFAULT_BATCH_SIZE

    @classmethod
    def from_environment(
        cls,
        spark: SparkSession,
        role: str,
        environment: Mapping[str, str] = os.environ,
        **settings: Any,
    ) -> Database:
        """Configure the SOURCE or TARGET database from environment variables.

        Reads <role>_DATABASE_URL, or else <role>_DATABASE_HOST and <role>_DATABASE_NAME, and
        the optional <role>_DATABASE_USER and <role>_DATABASE_PASSWORD.
        """
        prefix = f"{role}_DATABASE"
        url, host, name, user, password = (
            environment.get(f"{prefix}_{suffix}")
            for suffix in ("URL", "HOST", "NAME", "USER", "PASSWORD")
        )
        if not url and not (host and name):
            raise ValueError(f"set {prefix}_URL, or {prefix}_HOST and {prefix}_NAME")
        url = url or DEFAULT_URLS[role].format(host=host, name=name)
        return cls(spark, url, user, password, **settings)

    def table(self, name: str) -> DatabaseTable:
        return DatabaseTable(self, name)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database, so that only its result is transferred."""
        subquery = f"({sql.strip().rstrip(';')}) answer"
        return self.spark.read.jdbc(self.url, subquery, properties=self.properties())

    def execute(self, statement: str) -> None:
        """Execute a statement in its own transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            jdbc_statement.executeUpdate(statement)

    def properties(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        return {
            **self._login(),
            "fetchsize": str(self.batch_size),
            "batchsize": str(self.batch_size),
            "preferTimestampNTZ": "true",
        }

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""
        if self.schema is None:
            return
        with self._connect() as connection:
            metadata = connection.getMetaData()
            schema_exists = _listing_contains(
                metadata.getSchemas(),
                TABLE_SCHEM=_normalize_identifier(metadata, self.schema),
            )
        if not schema_exists:
            self.execute(f"CREATE SCHEMA {self.schema}")

    def has_table(self, name: str) -> bool:
        """Look up the table in the catalog, so an outage is not mistaken for a missing table."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            schema = (
                _normalize_identifier(metadata, self.schema)
                if self.schema
                else connection.getSchema()
            )
            stored_name = (
                name
                if name in self.quoted_tables
                else _normalize_identifier(metadata, name)
            )
            tables = metadata.getTables(None, schema, stored_name, None)
            return _listing_contains(tables, TABLE_SCHEM=schema, TABLE_NAME=stored_name)

    def _login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        credentials = java.util.Properties()
        for name, value in self._login().items():
            credentials.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, credentials))


def _normalize_identifier(metadata: Any, identifier: str) -> str:
    """Convert an unquoted identifier to the case the database stores it in."""
    if metadata.storesUpperCaseIdentifiers():
        return identifier.upper()
    return identifier.lower() if metadata.storesLowerCaseIdentifiers() else identifier


def _listing_contains(result_set: Any, **expected: str) -> bool:
    """Check a metadata result set for a matching row, as JDBC patterns treat "_" as a wildcard."""
    with closing(result_set):
        while result_set.next():
            if all(
                result_set.getString(column).lower() == name.lower()
                for column, name in expected.items()
            ):
                return True
    return False


class DatabaseTable(Target):
    """A database table that is read in balanced partitions and appended to atomically."""

    def __init__(self, database: Database, name: str) -> None:
        self.spark = database.spark
        self.name = name
        self.database = database
        identifier = quote(name) if name in database.quoted_tables else name
        self.identifier = (
            f"{database.schema}.{identifier}" if database.schema else identifier
        )

    def exists(self) -> bool:
        return self.database.has_table(self.name)

    def sql_name(self) -> str:
        """Return the name of a new temporary view, as a catalog table would store the password."""
        view = f"database_{uuid.uuid4().hex}"
        self.read().createTempView(view)
        return view

    def row_count(self) -> int:
        sql = f"SELECT {ROW_TOTAL} FROM {self.identifier}"
        return int(self.database.query(sql).first()[0]) if self.exists() else 0

    def key_range(self, key: str) -> KeyRange:
        result_df = self.database.query(
            f"SELECT {key_range_sql(quote(key))} FROM {self.identifier}"
        )
        row_count, low, high = result_df.first()
        return KeyRange(int(row_count), low, high)

    def read(
        self, partition_column: str | None = None, where: str = ALL_ROWS_PREDICATE
    ) -> DataFrame:
        """Read the rows matching `where` in parallel."""
        return self.scan(self.pieces(partition_column, where))

    def pieces(
        self, partition_column: str | None = None, where: str = ALL_ROWS_PREDICATE
    ) -> list[str]:
        """Return predicates that partition the rows matching `where` across the connections.

        Partitions are ranges of `partition_column`. A skewed value that exceeds the target size is
        split further on the table's other integer, decimal, date and timestamp columns.
        """
        planner = PartitionPlanner(self.spark, self.database.query, self.identifier)
        return planner.plan(
            self._schema(), partition_column, where, self.database.connections
        )

    def read_above(self, key: str, high_water_mark: Any) -> DataFrame:
        """Read rows above `high_water_mark`, pushing the filter into planning and read queries."""
        lower_bound = high_water_mark
        if high_water_mark is not None and isinstance(
            self._schema()[key].dataType, TimestampType
        ):
            # The database may parse the literal in any time zone, so Spark applies the exact bound.
            lower_bound = high_water_mark - timedelta(days=2)
        condition = (
            "IS NOT NULL"
            if high_water_mark is None
            else f"> {sql_literal(lower_bound)}"
        )
        return filter_above_high_water_mark(
            self.read(key, f"{quote(key)} {condition}"), key, high_water_mark
        )

    def scan(self, predicates: list[str] | None = None) -> DataFrame:
        """Read one partition per predicate, or do an unpartitioned read if `predicates` is None."""
        url = self.database.url
        properties = self.database.properties()
        return self.spark.read.jdbc(
            url, self.identifier, predicates=predicates, properties=properties
        )

    def append(self, rows: DataFrame, key: str | None = None) -> KeyRange:
        """Write to a staging table in parallel, then insert into the target in one transaction."""
        self.database.create_schema()
        if self.exists():
            # Type names differ between databases, so leave type validation to the target.
            rows = conform_to_schema(rows, self._schema(), self.identifier, typed=False)
        else:
            self._create(rows.limit(0))
        columns = ", ".join(map(quote, rows.columns))
        with self._staged(rows, key) as (staging_table, written_range):
            self.database.execute(
                f"INSERT INTO {self.identifier} ({columns}) "
                f"SELECT {columns} FROM {staging_table.identifier}"
            )
            return written_range

    @contextmanager
    def _staged(
        self, rows: DataFrame, key: str | None
    ) -> Iterator[tuple[DatabaseTable, KeyRange]]:
        """Yield a staging table containing each input row exactly once, and its key range.

        A task that commits and then loses its executor is retried and writes duplicates. Spark
        counts each task once, so a higher database row count reveals this and staging is retried.
        """
        for _ in range(STAGING_ATTEMPTS):
            staging_table = self.database.table(f"staged_{uuid.uuid4().hex}")
            try:
                observed = ObservedRows(rows.coalesce(self.database.connections), key)
                staging_table._create(observed.rows)
                if staging_table.row_count() == observed.written().rows:
                    yield staging_table, observed.written()
                    return
            finally:
                if staging_table.exists():
                    self.database.execute(f"DROP TABLE {staging_table.identifier}")
        raise RuntimeError(
            f"rows for {self.identifier} were doubled in every staging attempt"
        )

    def _create(self, rows: DataFrame) -> None:
        rows.write.jdbc(
            self.database.url, self.identifier, properties=self.database.properties()
        )

    def _schema(self) -> StructType:
        return self.scan().schema
