"""JDBC database access: partitioned reads, atomic loads and consistent snapshots.

Data moves directly between executors and the database. The driver's connection only issues
statements. Table names are interpolated into SQL unescaped, so they must come from trusted config.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise
from types import UnionType

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType

SETTINGS_PREFIX = "spark.tallyhouse.database."
DERBY_MAX_PRECISION = 31
LOAD_ATTEMPTS = 3
# JDBC type codes for LONGVARCHAR, LONGNVARCHAR, CLOB and NCLOB, which need a cast to be compared.
_LONG_TEXT_TYPES = (-1, -16, 2005, 2011)


class RowCountMismatch(RuntimeError):
    """Raised when the loaded row count differs from the source row count."""


class Transaction:
    """Executes SQL statements within a single JDBC transaction."""

    def __init__(self, connection: JavaObject):
        self._connection = connection

    def execute(self, sql: str) -> None:
        """Execute a SQL statement."""
        self._connection.createStatement().execute(sql)

    def create_like(self, table: str, source_table: str) -> None:
        """Create an empty table with the same columns as ``source_table``."""
        self.execute(
            f"CREATE TABLE {table} AS SELECT * FROM {source_table} WITH NO DATA"
        )

    def lock(self, tables: Sequence[str]) -> None:
        """Acquire shared locks on the tables, blocking other writers until the transaction ends."""
        for table in tables:
            self.execute(f"LOCK TABLE {table} IN SHARE MODE")

    def first_row(self, sql: str) -> list[str | None]:
        """Return the query's first row as strings, or an empty list if there are no rows."""
        result_set = self._connection.createStatement().executeQuery(sql)
        column_count = (
            result_set.getMetaData().getColumnCount() if result_set.next() else 0
        )
        row = [result_set.getString(index + 1) for index in range(column_count)]
        result_set.close()
        return row

    def comparable(self, table: str, column: str) -> str:
        """Return a sortable SQL expression for a text column, casting only long text types."""
        statement = self._connection.prepareStatement(f"SELECT {column} FROM {table}")
        is_long_text = statement.getMetaData().getColumnType(1) in _LONG_TEXT_TYPES
        return f"CAST({column} AS VARCHAR(255))" if is_long_text else column

    def has_table(self, table: str) -> bool:
        """Return whether a table exists, given its unquoted, optionally schema-qualified name."""
        metadata = self._connection.getMetaData()
        identifier = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        schema, _, name = identifier.rpartition(".")
        matches = metadata.getTables(
            None, schema or self._connection.getSchema(), name, None
        )
        # getTables treats underscores as wildcards, so check the results for an exact match.
        while matches.next():
            if matches.getString("TABLE_NAME") == name:
                return True
        return False


@dataclass(frozen=True)
class Database:
    """A JDBC client that applies ``options`` (e.g. ``user``, ``password``) to every connection.

    Reads never write to the database, unless ``freeze_by_copy`` lets :meth:`frozen` copy tables.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    freeze_by_copy: bool = False

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Build a client from the Spark config: ``spark.tallyhouse.database.url``, ``.user``, etc."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to the JDBC address of the database"
            )
        connections = int(options.pop("connections", cls.connections))
        freeze_by_copy = options.pop("freezeByCopy", "false") == "true"
        return cls(spark, options.pop("url"), options, connections, freeze_by_copy)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on an exception."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel over multiple connections.

        The read is range-partitioned on the first integer or date column, falling back to
        quantiles of the first string column, which is usually an ID. Both can use an index.
        """
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        read_jdbc = partial(
            self.spark.read.jdbc, self.url, table, properties=properties
        )
        unpartitioned_df = read_jdbc()
        if column := _first_column_of_type(unpartitioned_df, IntegralType | DateType):
            with self.transaction() as transaction:
                bounds = transaction.first_row(
                    f"SELECT MIN({column}), MAX({column}) FROM {table}"
                )
            if bounds[0] != bounds[1]:
                partitioning = {
                    "partitionColumn": column,
                    "numPartitions": str(self.connections),
                }
                partitioning |= zip(("lowerBound", "upperBound"), bounds)
                return read_jdbc(properties=properties | partitioning)
        if column := _first_column_of_type(unpartitioned_df, StringType):
            with self.transaction() as transaction:
                predicates = _text_partition_predicates(
                    transaction, table, column, self.connections
                )
            if predicates:
                return read_jdbc(predicates=predicates)
        return unpartitioned_df

    def create_table(self, table: str, df: DataFrame) -> None:
        """Create a table and write ``df`` to it, using one transaction per partition."""
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=table, batchsize=10_000
        )
        if self.url.startswith("jdbc:derby:") and (
            column_types := _derby_decimal_types(df)
        ):
            writer = writer.option("createTableColumnTypes", column_types)
        writer.options(**self.options).save()

    def ensure_table(self, table: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if it does not exist."""
        with self.transaction() as transaction:
            if transaction.has_table(table):
                return
        self.create_table(table, template_df.limit(0))

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite the rows of ``table`` with ``df``, creating the table if needed."""
        self._load(table, df, replace_rows=True)

    def append_rows(self, table: str, df: DataFrame) -> None:
        """Atomically append ``df`` to ``table``. Do nothing if ``df`` is empty."""
        if not df.isEmpty():
            self._load(table, df, replace_rows=False)

    def stamp(self, table: str, column: str) -> None:
        """Overwrite a single-column table with the current timestamp, creating it if needed."""
        with self.transaction() as transaction:
            if not transaction.has_table(table):
                transaction.execute(f'CREATE TABLE {table} ("{column}" TIMESTAMP)')
            transaction.execute(f"DELETE FROM {table}")
            transaction.execute(f"INSERT INTO {table} VALUES (CURRENT_TIMESTAMP)")

    def _load(self, table: str, df: DataFrame, replace_rows: bool) -> None:
        """Write ``df`` to a staging table from the executors, then publish it in one transaction.

        A failed load leaves the target unchanged. A task that runs twice can insert duplicates,
        so the row count is validated and the load is retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(LOAD_ATTEMPTS):
            with self._own_table(table) as staging:
                self.create_table(staging, df.repartition(self.connections))
                with self.transaction() as transaction:
                    loaded_count = int(
                        transaction.first_row(f"SELECT COUNT(*) FROM {staging}")[0]
                    )
                    if loaded_count == expected_count:
                        _publish_staging_table(
                            transaction, staging, table, df.columns, replace_rows
                        )
                        return
        raise RowCountMismatch(
            f"sent {expected_count} rows for {table}, but {loaded_count} arrived"
        )

    @contextmanager
    def frozen(self, tables: Sequence[str]) -> Iterator[dict[str, DataFrame]]:
        """Yield a consistent point-in-time snapshot of the tables, isolated from concurrent writes.

        Parallel reads use multiple connections, which could otherwise each see a different state.
        """
        open_snapshot = self._copies if self.freeze_by_copy else self._locked
        if self.url.startswith("jdbc:postgresql:"):
            open_snapshot = self._shared_view
        with open_snapshot(tables) as table_dfs:
            yield table_dfs

    @contextmanager
    def _shared_view(self, tables: Sequence[str]) -> Iterator[dict[str, DataFrame]]:
        """Share an exported PostgreSQL snapshot across all connections without blocking writers."""
        isolation_sql = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ"
        with self.transaction() as transaction:
            transaction.execute(isolation_sql)
            [snapshot_id] = transaction.first_row("SELECT pg_export_snapshot()")
            init_options = {
                "sessionInitStatement": f"{isolation_sql}; SET TRANSACTION SNAPSHOT '{snapshot_id}'"
            }
            snapshot_db = replace(self, options={**self.options, **init_options})
            yield {table: snapshot_db.read(table) for table in tables}

    @contextmanager
    def _locked(self, tables: Sequence[str]) -> Iterator[dict[str, DataFrame]]:
        """Read the tables under shared locks, blocking writers until the context exits."""
        table_dfs = {table: self.read(table) for table in tables}
        with self.transaction() as transaction:
            transaction.lock(tables)
            yield table_dfs

    @contextmanager
    def _copies(self, tables: Sequence[str]) -> Iterator[dict[str, DataFrame]]:
        """Copy the tables in-database under shared locks, blocking writers only during the copy."""
        with ExitStack() as stack:
            temp_tables = {
                table: stack.enter_context(self._own_table(table)) for table in tables
            }
            with self.transaction() as transaction:
                for table, temp_table in temp_tables.items():
                    transaction.create_like(temp_table, table)
            with self.transaction() as transaction:
                transaction.lock(tables)
                for table, temp_table in temp_tables.items():
                    transaction.execute(
                        f"INSERT INTO {temp_table} SELECT * FROM {table}"
                    )
            yield {
                table: self.read(temp_table)
                for table, temp_table in temp_tables.items()
            }

    @contextmanager
    def _own_table(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary table name and drop the table on exit if it exists."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        try:
            yield name
        finally:
            with self.transaction() as transaction:
                if transaction.has_table(name):
                    transaction.execute(f"DROP TABLE {name}")


def _first_column_of_type(df: DataFrame, types: type | UnionType) -> str | None:
    """Return the quoted name of the first column matching ``types``, or None."""
    return next(
        (f'"{c.name}"' for c in df.schema if isinstance(c.dataType, types)), None
    )


def _text_partition_predicates(
    transaction: Transaction, table: str, column: str, num_partitions: int
) -> list[str]:
    """Build non-overlapping predicates that cover all rows, split at a text column's quantiles."""
    key = transaction.comparable(table, column)
    [count] = transaction.first_row(f"SELECT COUNT({key}) FROM {table}")
    bounds: list[str] = []
    for _ in range(num_partitions - 1):
        # Start from the previous bound so the bounds stay ordered even under concurrent writes.
        condition = f"{key} >= {bounds[-1]}" if bounds else f"{key} IS NOT NULL"
        row = transaction.first_row(
            f"SELECT {key} FROM {table} WHERE {condition} ORDER BY 1"
            f" OFFSET {int(count) // num_partitions} ROWS FETCH FIRST 1 ROW ONLY"
        )
        # Skip values with backslashes, since databases interpret them differently in literals.
        bounds += [
            "'" + value.replace("'", "''") + "'" for value in row if "\\" not in value
        ]
    if not bounds:
        return []
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{key} IS NULL OR {key} < {bounds[0]}",
        *inner_ranges,
        f"{key} >= {bounds[-1]}",
    ]


def _derby_decimal_types(df: DataFrame) -> str:
    """Build DDL that caps decimal precision for Derby but keeps the scale Spark would reduce."""
    return ", ".join(
        f"`{column.name}` DECIMAL({DERBY_MAX_PRECISION}, {column.dataType.scale})"
        for column in df.schema
        if isinstance(column.dataType, DecimalType)
        and column.dataType.precision > DERBY_MAX_PRECISION
    )


def _publish_staging_table(
    transaction: Transaction,
    staging: str,
    table: str,
    columns: Sequence[str],
    replace_rows: bool,
) -> None:
    """Copy staged rows into the target table, preserving existing grants, indexes and views."""
    if not transaction.has_table(table):
        transaction.create_like(table, staging)
    elif replace_rows:
        transaction.execute(f"DELETE FROM {table}")
    column_list = ", ".join(f'"{name}"' for name in columns)
    transaction.execute(
        f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging}"
    )
