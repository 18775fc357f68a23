"""Parallel reads and writes of relational database tables over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from contextlib import closing
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from newsdesk.operators.constraints import (
    ConstraintViolation,
    split_known_keys,
    materialize_and_validate,
)
from newsdesk.schemas import TableSpec
from newsdesk.session import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.newsdesk.jdbcUrl"

# Spark-to-database type mappings, keyed by the dialect in the JDBC URL.
COLUMN_TYPES = {
    "postgresql": {
        "bigint": "BIGINT",
        "int": "INT",
        "string": "TEXT",
        "timestamp": "TIMESTAMPTZ",
    },
    "derby": {
        "bigint": "BIGINT",
        "int": "INT",
        "string": "CLOB",
        "timestamp": "TIMESTAMP",
    },
}
# Derby cannot index CLOBs, so string key columns use its maximum-length VARCHAR.
KEY_TYPES = {"CLOB": "VARCHAR(32672)"}
JDBC_BATCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3

# SQLSTATE class for integrity constraint violations.
_CONSTRAINT_SQLSTATE_CLASS = "23"


class WriteFailed(RuntimeError):
    """Raised when a batch write fails, leaving none of its rows in the database."""


class Database:
    """A database accessed by JDBC URL. The driver JAR must be on the application's classpath."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``URL_SETTING``, falling back to an embedded one."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database. It opens no port, so it requires local mode."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def table_names(self) -> list[str]:
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            return [
                result_set.getString("TABLE_NAME") for _ in iter(result_set.next, False)
            ]

    def create_table(self, spec: TableSpec) -> None:
        """Create a table with its primary key and NOT NULL constraints if it does not exist."""
        if spec.name not in self.table_names():
            self._execute(create_table_statement(spec, self.url.split(":")[1]))

    def append(self, df: DataFrame, spec: TableSpec) -> int:
        """Insert rows atomically, matching columns by name, and return the inserted row count.

        Connections commit independently, so rows go to a staging table and are then copied in one
        statement. Raises :class:`ConstraintViolation` for a violated constraint and
        :class:`WriteFailed` for any other failure. In both cases the target table is unchanged and
        the staging table is dropped.
        """
        validated_df, n_rows = materialize_and_validate(df, spec)
        if not n_rows:
            return 0
        staging_spec = spec.named(f"staging_{uuid.uuid4().hex}")
        columns = ", ".join(f'"{name}"' for name in spec.columns)
        self.create_table(staging_spec)
        try:
            self._fill(validated_df, staging_spec)
            select_sql = f'SELECT {columns} FROM "{staging_spec.name}"'
            return self._execute(f'INSERT INTO "{spec.name}" ({columns}) {select_sql}')
        finally:
            self._execute(f'DROP TABLE "{staging_spec.name}"')

    def append_new(self, df: DataFrame, spec: TableSpec) -> int:
        """Like :meth:`append`, but skip rows whose key already exists in the table."""
        _, new_df = split_known_keys(df, self.read(spec), spec.key)
        return self.append(new_df, spec)

    def count(self, spec: TableSpec) -> int:
        return self._number(f'SELECT COUNT(*) FROM "{spec.name}"')

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, in evenly sized partitions if its first key column is an integer."""
        table, key = f'"{spec.name}"', f'"{spec.key[0]}"'
        bounds = (
            self._key_quantiles(spec)
            if spec.columns[spec.key[0]] in ("bigint", "int")
            else []
        )
        predicates = [
            *(f"{key} < {first} OR {key} IS NULL" for first in bounds[:1]),
            *(f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)),
            *(f"{key} >= {last}" for last in bounds[-1:]),
        ]
        return (
            self._reader()
            .jdbc(self.url, table, predicates=predicates or None)
            .select(*spec.columns)
        )

    def _key_quantiles(self, spec: TableSpec) -> list[int]:
        """Return partition boundaries that split a table evenly, even when its keys are skewed.

        Each query resumes from the previous boundary, so the database scans the index only once.
        """
        key, bounds = f'"{spec.key[0]}"', []
        rows_per_partition = -(-self.count(spec) // self.connections)
        for _ in range(self.connections - 1):
            condition = f"> {bounds[-1]}" if bounds else "IS NOT NULL"
            bound = self._number(
                f'SELECT {key} FROM "{spec.name}" WHERE {key} {condition} ORDER BY {key}'
                f" OFFSET {rows_per_partition - bool(bounds)} ROWS FETCH FIRST 1 ROW ONLY"
            )
            if bound is None:
                break
            bounds.append(bound)
        return bounds

    def _number(self, query: str) -> int | None:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return result_set.getLong(1) if result_set.next() else None

    def _fill(self, df: DataFrame, staging_spec: TableSpec) -> None:
        """Load the staging table, retrying failed writes with only the missing rows.

        A task that Spark reruns after it has committed fails with a primary key violation.
        """
        pending_df = df
        for attempt in range(1, MAX_WRITE_ATTEMPTS + 1):
            try:
                return self._insert(pending_df, staging_spec)
            except (Py4JJavaError, PySparkException) as error:
                if attempt == MAX_WRITE_ATTEMPTS:
                    raise WriteFailed(
                        f"all {attempt} attempts to send the rows failed"
                    ) from error
                log.warning("attempt %d to fill %s failed", attempt, staging_spec.name)
            _, pending_df = split_known_keys(
                df, self.read(staging_spec), staging_spec.key
            )

    def _execute(self, statement: str) -> int:
        """Execute a statement in its own transaction."""
        with self._connect() as connection:
            try:
                return connection.createStatement().executeLargeUpdate(statement)
            except Py4JJavaError as error:
                cause = error.java_exception
                is_violation = (cause.getSQLState() or "").startswith(
                    _CONSTRAINT_SQLSTATE_CLASS
                )
                error_class = ConstraintViolation if is_violation else WriteFailed
                raise error_class(cause.getMessage()) from error

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _insert(self, df: DataFrame, spec: TableSpec) -> None:
        key = spec.key
        partitioned_df = df.repartitionByRange(
            self.connections, *key
        ).sortWithinPartitions(*key)
        writer = partitioned_df.write.option("batchsize", JDBC_BATCH_SIZE)
        writer.jdbc(
            self.url, f'"{spec.name}"', mode="append", properties=self.properties
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            fetchsize=JDBC_BATCH_SIZE,
            # Derby cannot compare CLOBs, so disable predicate pushdown and filter in Spark.
            pushDownPredicate=not self.url.startswith("jdbc:derby:"),
            **self.properties,
        )


def create_table_statement(spec: TableSpec, dialect: str) -> str:
    def build_column_ddl(name: str) -> str:
        sql_type = COLUMN_TYPES[dialect][spec.columns[name]]
        if name in spec.key:
            sql_type = KEY_TYPES.get(sql_type, sql_type)
        return f'"{name}" {sql_type}{" NOT NULL" if name in spec.required else ""}'

    columns = ", ".join(map(build_column_ddl, spec.columns))
    primary_key = ", ".join(f'"{name}"' for name in spec.key)
    return f'CREATE TABLE "{spec.name}" ({columns}, PRIMARY KEY ({primary_key}))'
