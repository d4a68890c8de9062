"""Replicate the operational account and user tables, audit them, and report on correspondents."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.jobs.replicate import ACCOUNT_TABLES, USER_CASTS, USER_TABLES, replicate
from tallyhouse.operators import correspondents, snapshots
from tallyhouse.operators.joins import stack
from tallyhouse.plans.shared import REPORT_DATE, read_requests
from tallyhouse.scratch import materialise
from tallyhouse.sources.filesystem import exists
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.namespace import Namespace
from tallyhouse.sources.warehouse import Warehouse

# Key columns used to match each account table's rows across nightly snapshots.
PRIMARY_KEYS = {
    "accounts": ["account_id"],
    "account_owners": ["account_id", "owner_id"],
    "access_keys": ["key_id"],
}


def replicate_account_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Replicate the account tables into ``namespace`` and return the replica's column stats."""
    warehouse = Warehouse(spark, warehouse_dir)
    target = Namespace(warehouse, namespace or f"{warehouse.name}_accounts")
    replicate(data_dir, ACCOUNT_TABLES, target)
    return snapshots.manifest(target.tables())


def replicate_user_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Replicate the portal user tables into ``namespace``; return users with their correspondents."""
    warehouse = Warehouse(spark, warehouse_dir)
    target = Namespace(warehouse, namespace or f"{warehouse.name}_users")
    replicate(data_dir, USER_TABLES, target, USER_CASTS)
    replica = target.tables()
    return snapshots.users_with_correspondents(
        replica["portal_users"], replica["user_correspondents"]
    )


def diff_account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts, ownership links and keys added, removed or changed between snapshots."""
    changes = stack(
        snapshots.differences(
            read_input(spark, data_dir, name),
            read_input(spark, data_dir, f"{name}_next"),
            key_cols,
        )
        .withColumnRenamed(key_cols[0], "row_id")
        .withColumn("table_name", lit(name))
        for name, key_cols in PRIMARY_KEYS.items()
    )
    id_cols = ["table_name", "row_id", "owner_id"]
    return changes.select(
        *id_cols, "change_type", "changed_columns", "rows_before", "rows_after"
    )


def expire_old_snapshots(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, keep: int = 1
) -> DataFrame:
    """Write one user and two account snapshots, and count stored rows before and after expiry."""
    warehouse = Warehouse(spark, warehouse_dir)
    users = Namespace(warehouse, f"{warehouse.name}_users")
    accounts = Namespace(warehouse, f"{warehouse.name}_accounts")
    runs = [
        (users, USER_TABLES, ""),
        (accounts, ACCOUNT_TABLES, ""),
        (accounts, tuple(PRIMARY_KEYS), "_next"),
    ]
    table_paths = {}
    for snapshot_no, (namespace, table_names, suffix) in enumerate(runs, start=1):
        sources = {
            name: read_input(spark, data_dir, name + suffix) for name in table_names
        }
        snapshot_dir = namespace.replace(sources)
        table_paths |= {
            (snapshot_no, name): f"{snapshot_dir}/{name}" for name in table_names
        }

    def get_storage_stats() -> DataFrame:
        def get_table_stats(snapshot_no: int, name: str, path: str) -> DataFrame:
            path_exists = exists(spark, path)
            df = spark.read.parquet(path) if path_exists else spark.range(0)
            return df.agg(
                lit(snapshot_no), lit(name), lit(path_exists), count("*")
            ).toDF("snapshot_no", "table_name", "is_kept", "rows")

        return materialise(
            stack(get_table_stats(*key, path) for key, path in table_paths.items())
        )

    stats_before = (
        get_storage_stats().withColumnRenamed("rows", "rows_before").drop("is_kept")
    )
    for namespace in (users, accounts):
        namespace.expire(keep)
    return stats_before.join(get_storage_stats(), ["snapshot_no", "table_name"]).select(
        "snapshot_no",
        "table_name",
        "is_kept",
        "rows_before",
        col("rows").alias("rows_after"),
    )


def audit_snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned ids and conflicting rows in the account tables, which have no constraints."""
    return snapshots.audit_integrity(
        read_input(spark, data_dir, "accounts"),
        read_input(spark, data_dir, "account_owners"),
        read_input(spark, data_dir, "access_keys"),
        read_input(spark, data_dir, "daily_balances"),
    )


def correspondent_overview(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Summarise accounts, accounts funded as of yesterday, users and traffic per correspondent."""
    return correspondents.overview(
        read_input(spark, data_dir, "accounts"),
        read_input(spark, data_dir, "daily_balances"),
        read_input(spark, data_dir, "portal_users"),
        read_input(spark, data_dir, "user_correspondents"),
        read_requests(spark, data_dir),
        funded_on=today - timedelta(days=1),
    )
