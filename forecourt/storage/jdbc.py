"""JDBC-backed serving table for PostgreSQL, or Derby for local use.

Spark commits each partition of a JDBC write independently, so a failed job would leave a partial
write. To avoid this, executors write to a staging table, which is then applied to the target in a
single database transaction.

Dates are transferred as strings or numbers, because Java's date type would shift the ten days
missing from its calendar at the Gregorian cutover in October 1582.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_date, monotonically_increasing_id
from pyspark.sql.types import DateType, StringType, StructField, StructType

from forecourt.schema import SERVING_COLUMNS, SERVING_SCHEMA, SERVING_TEXT_LIMITS
from forecourt.storage.scratch import materialize

_MULTI_ROW_INSERTS = {"reWriteBatchedInserts": "true"}

_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", re.ASCII)

# SQLSTATE codes for an undefined table (PostgreSQL, Derby) and an undefined schema (Derby).
_UNDEFINED_TABLE_SQLSTATES = ("42P01", "42X05", "42Y07")

_DERBY_MAX_VARCHAR = "VARCHAR(32672)"
_DATE_TEXT_TYPE = "VARCHAR(10)"


@dataclass(frozen=True)
class _StagingTable:
    """A populated staging table. Contains duplicates if a task was retried after committing."""

    name: str
    n_rows: int
    has_repeats: bool


class _Connection:
    """A JDBC connection in the driver JVM, used only to run statements, never to transfer rows."""

    def __init__(self, java_connection):
        self._java = java_connection
        self._statement = java_connection.createStatement()

    def execute(self, sql: str) -> int:
        return self._statement.executeLargeUpdate(sql)

    def number(self, sql: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        result_set = self._statement.executeQuery(sql)
        try:
            result_set.next()
            return result_set.getLong(1)
        finally:
            result_set.close()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._java.setAutoCommit(False)
        try:
            yield
            self._java.commit()
        except BaseException:
            self._java.rollback()
            raise
        finally:
            self._java.setAutoCommit(True)


@dataclass(frozen=True)
class JdbcServingTable:
    """A ``ServingTable`` accessed over JDBC. Pass the user and password in ``properties``."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    max_connections: int = 8

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.table):
            raise ValueError(f"Not a plain table name: {self.table!r}")

    def ensure(self, initial_df: DataFrame | None = None) -> None:
        with self._connect() as conn, ExitStack() as stack:
            if self._exists(conn):
                return
            start_id = 1
            if initial_df is not None:
                initial_df = initial_df.select("id", *SERVING_COLUMNS)
                staging = stack.enter_context(self._staging(conn, initial_df))
                start_id += initial_df.agg(F.max("id")).first()[0] or 0
            column_defs = [
                f'"{column.name}" {self._target_type(column)}'
                for column in StructType.fromDDL(SERVING_SCHEMA)[1:]
            ]
            id_def = (
                f'"id" BIGINT GENERATED BY DEFAULT AS IDENTITY (START WITH {start_id})'
            )
            with conn.transaction():
                conn.execute(
                    f"CREATE TABLE {self.table} ({id_def} PRIMARY KEY, {', '.join(column_defs)})"
                )
                if initial_df is not None:
                    self._insert(conn, staging, ("id", *SERVING_COLUMNS))

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        with self._connect() as conn:
            min_id = conn.number(f'SELECT MIN("id") FROM {self.table}')
            max_id = conn.number(f'SELECT MAX("id") FROM {self.table}')
        date_parts = ("year", "month", "day")
        template = (
            '{}("data_coleta")'
            if self._is_derby
            else 'EXTRACT({} FROM "data_coleta")::INT'
        )
        date_parts_sql = ", ".join(
            f'{template.format(part)} AS "{part}"' for part in date_parts
        )
        df = self.spark.read.jdbc(
            self.url,
            f"(SELECT t.*, {date_parts_sql} FROM {self.table} t) r",
            column="id",
            lowerBound=min_id,
            upperBound=max_id + self.max_connections,
            numPartitions=self.max_connections,
            properties={**self.properties, "fetchsize": str(self.batch_size)},
        )
        if years is not None:
            df = df.filter(col("year").isin(*years))
        df = df.withColumn("data_coleta", make_date(*date_parts)).drop(*date_parts)
        return df.select([col(name).alias(name, metadata={}) for name in df.columns])

    def append(self, df: DataFrame) -> int:
        with (
            self._connect() as conn,
            self._staging(conn, _with_staging_id(df)) as staging,
            conn.transaction(),
        ):
            return self._insert(conn, staging, SERVING_COLUMNS)

    def merge(self, new_rows: DataFrame, corrected: DataFrame) -> tuple[int, int]:
        with (
            self._connect() as conn,
            self._staging(conn, _with_staging_id(new_rows)) as inserts,
            self._staging(
                conn, corrected.select("id", "valor_venda"), indexed=True
            ) as updates,
            conn.transaction(),
        ):
            n_updated = conn.execute(
                f'UPDATE {self.table} t SET "valor_venda" = '
                f'(SELECT MAX(s."valor_venda") FROM {updates.name} s WHERE s."id" = t."id") '
                f'WHERE t."id" IN (SELECT "id" FROM {updates.name})'
            )
            return self._insert(conn, inserts, SERVING_COLUMNS), n_updated

    def retain(self, df: DataFrame) -> int:
        ids_to_delete_df = self.read().select("id").join(df, "id", "left_anti")
        with (
            self._connect() as conn,
            self._staging(conn, ids_to_delete_df, indexed=True) as deletes,
        ):
            return conn.execute(
                f'DELETE FROM {self.table} WHERE "id" IN (SELECT "id" FROM {deletes.name})'
            )

    @contextmanager
    def _connect(self) -> Iterator[_Connection]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        java_connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield _Connection(java_connection)
        finally:
            java_connection.close()

    def _exists(self, conn: _Connection) -> bool:
        try:
            conn.number(f"SELECT COUNT(*) FROM {self.table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _UNDEFINED_TABLE_SQLSTATES:
                return False
            raise
        return True

    @contextmanager
    def _staging(
        self, conn: _Connection, df: DataFrame, indexed: bool = False
    ) -> Iterator[_StagingTable]:
        """Write ``df`` to a staging table that is dropped on exit. ``id`` must be unique."""
        date_casts = {
            name: col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "date"
        }
        # Materialize first so that a retried task writes the same rows with the same ids.
        materialized = materialize(df.withColumns(date_casts), "staging")
        schema_prefix = _TABLE_NAME_PATTERN.fullmatch(self.table)[1] or ""
        name = f"{schema_prefix}staging_{uuid4().hex}"
        column_defs = [
            f'"{column.name}" {self._staging_type(column)}' for column in df.schema
        ]
        # On PostgreSQL, skip the write-ahead log for this short-lived table and use multi-row inserts.
        modifier, jdbc_options = (
            ("UNLOGGED", _MULTI_ROW_INSERTS) if self._is_postgresql else ("", {})
        )
        conn.execute(f"CREATE {modifier} TABLE {name} ({', '.join(column_defs)})")
        try:
            materialized.frame.write.options(
                batchsize=self.batch_size, numPartitions=self.max_connections
            ).jdbc(self.url, name, "append", {**jdbc_options, **self.properties})
            if indexed:
                conn.execute(f'CREATE INDEX ids_{uuid4().hex} ON {name} ("id")')
            n_staged = conn.number(f"SELECT COUNT(*) FROM {name}")
            yield _StagingTable(
                name, materialized.n_rows, has_repeats=n_staged > materialized.n_rows
            )
        finally:
            conn.execute(f"DROP TABLE {name}")

    def _insert(
        self, conn: _Connection, staging: _StagingTable, columns: tuple[str, ...]
    ) -> int:
        schema = StructType.fromDDL(SERVING_SCHEMA)
        select_list = ", ".join(
            self._staged_value(column, staging.has_repeats) for column in schema
        )
        distinct = "DISTINCT " if staging.has_repeats else ""
        column_list = ", ".join(f'"{name}"' for name in columns)
        n_inserted = conn.execute(
            f"INSERT INTO {self.table} ({column_list}) "
            f"SELECT {column_list} FROM (SELECT {distinct}{select_list} FROM {staging.name}) s"
        )
        if n_inserted != staging.n_rows:
            raise RuntimeError(
                f"{staging.n_rows} rows were sent but {n_inserted} arrived"
            )
        return n_inserted

    @property
    def _is_postgresql(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _target_type(self, column: StructField) -> str:
        if column.name in SERVING_TEXT_LIMITS:
            # Derby measures string length in UTF-16 code units, and a character may need two.
            return f"VARCHAR({SERVING_TEXT_LIMITS[column.name] * (2 if self._is_derby else 1)})"
        return "DATE" if column.dataType == DateType() else self._staging_type(column)

    def _staging_type(self, column: StructField) -> str:
        if column.dataType == StringType():
            # On Derby, Spark binds null strings as CLOB, which only a CLOB column accepts.
            return "CLOB" if self._is_derby else "TEXT"
        return (
            _DATE_TEXT_TYPE
            if column.dataType == DateType()
            else column.dataType.simpleString()
        )

    def _staged_value(self, column: StructField, used_in_distinct: bool) -> str:
        quoted_name = f'"{column.name}"'
        if column.dataType == DateType():
            return f"DATE({quoted_name}) AS {quoted_name}"
        is_clob = self._is_derby and column.dataType == StringType()
        if is_clob and (used_in_distinct or column.name in SERVING_TEXT_LIMITS):
            return f"CAST({quoted_name} AS {_DERBY_MAX_VARCHAR}) AS {quoted_name}"
        return quoted_name


def _with_staging_id(df: DataFrame) -> DataFrame:
    """Add a temporary id to distinguish source duplicates from those caused by task retries."""
    return df.select(monotonically_increasing_id().alias("id"), *SERVING_COLUMNS)
