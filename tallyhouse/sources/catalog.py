"""Register Parquet directories in the Spark catalog so that SQL and BI tools can query them.

All tables are external: the catalog does not manage the files, so dropping a table keeps its data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import glob, qualify_path
from tallyhouse.sources.schemas import Columns, to_ddl


def validate_identifier(name: str) -> str:
    """Validate that ``name`` is safe as both a SQL identifier and directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain table or namespace name")
    return name


def _location_clause(spark: SparkSession, location: str) -> str:
    escaped = re.sub(r"['\\]", r"\\\g<0>", qualify_path(spark, location))
    return f"LOCATION '{escaped}'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a catalog database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_identifier(namespace)} {_location_clause(spark, location)}"
    )


def create_table(
    spark: SparkSession,
    table: str,
    location: str,
    columns: Columns | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external table at ``location`` if it does not exist, then refresh its metadata."""
    schema = f"({to_ddl(columns)})" if columns else ""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {schema} USING parquet"
        f" {partition_clause} {_location_clause(spark, location)}"
    )
    if partition_by:
        _sync_partitions(spark, table, location, partition_by)
    spark.sql(f"REFRESH TABLE {table}")


def _sync_partitions(
    spark: SparkSession, table: str, location: str, columns: Sequence[str]
) -> None:
    """Add new partitions to the catalog and drop stale ones, leaving the rest unchanged."""

    def format_spec(partition: str) -> str:
        pairs = (segment.split("=") for segment in partition.split("/"))
        assignments = (f"{name} = '{value}'" for name, value in pairs)
        return f"PARTITION ({', '.join(assignments)})"

    partition_paths = glob(
        spark, "/".join([location, *(f"{column}=*" for column in columns)])
    )
    stored = {"/".join(path.split("/")[-len(columns) :]) for path in partition_paths}
    registered = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    if to_add := stored - registered:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(format_spec, to_add))}"
        )
    if to_drop := registered - stored:
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(format_spec, to_drop))}"
        )


def table_types(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Map each non-temporary table in a namespace to its type, such as ``EXTERNAL``."""
    tables = spark.catalog.listTables(namespace)
    return {table.name: table.tableType for table in tables if not table.isTemporary}


def drop_external_tables(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace's tables. Fail first if any are not external, as those are user-owned."""
    types = table_types(spark, namespace)
    if non_external := sorted(
        name for name, table_type in types.items() if table_type != "EXTERNAL"
    ):
        raise ValueError(
            f"{namespace} holds tables that are no snapshot: {', '.join(non_external)}"
        )
    for name in types:
        spark.sql(f"DROP TABLE {namespace}.`{name}`")
