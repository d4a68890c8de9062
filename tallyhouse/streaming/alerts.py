"""Streaming jobs that raise alerts about API keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tallyhouse.functions.dates import from_instant, to_instant, utc_day
from tallyhouse.functions.text import non_empty
from tallyhouse.jobs import tables
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.key_audit import shared_keys
from tallyhouse.scratch import Workspace, staged
from tallyhouse.sources.warehouse import Table, Warehouse, get_partition_values
from tallyhouse.streaming.runner import run_stream
from tallyhouse.streaming.usage import is_on_time

REQUESTS_PER_MINUTE = 20


def _read_matching_buckets(table: Table, rows: DataFrame) -> DataFrame:
    return table.read_partitions(get_partition_values(rows, "bucket"))


def _aggregate_first_seen(usage_df: DataFrame) -> DataFrame:
    return usage_df.groupBy("key_id", "owner_id", "bucket").agg(
        F.min("first_seen").alias("first_seen")
    )


def _filter_new_first_uses(first_uses_df: DataFrame, known: DataFrame) -> DataFrame:
    """Return key-owner pairs that are missing from ``known`` or have an earlier ``first_seen``."""
    join_condition = [
        first_uses_df["key_id"] == known["key_id"],
        first_uses_df["owner_id"] == known["owner_id"],
        first_uses_df["first_seen"] >= known["first_seen"],
    ]
    return first_uses_df.join(known, join_condition, "left_anti")


def alert_on_shared_keys(warehouse: Warehouse, requests: DataFrame) -> None:
    """Maintain one row in ``shared_key_alerts`` for every key seen with more than one owner.

    Most requests repeat a known key-owner pair. Only keys with a new or earlier pair are
    re-evaluated, so late requests correct existing alerts and arrival order does not matter.
    Pairs and alerts are stored once each, bucketed by key. A micro-batch reads only the buckets
    containing its keys and rewrites only those that changed.
    """
    first_uses_table = warehouse.open(tables.KEY_FIRST_USES)
    alerts_table = warehouse.open(tables.SHARED_KEY_ALERTS)
    usage_df = requests.filter(
        col("ts").isNotNull() & non_empty("key_id") & non_empty("owner_id")
    ).select("key_id", "owner_id", col("ts").alias("first_seen"))

    def write_batch(batch_df: DataFrame, _label: str) -> None:
        with Workspace(batch_df.sparkSession) as workspace:
            first_uses_df = workspace.write(
                _aggregate_first_seen(tables.with_key_bucket(batch_df))
            )
            updates_df = workspace.write(
                _filter_new_first_uses(
                    first_uses_df,
                    _read_matching_buckets(first_uses_table, first_uses_df),
                )
            )
            changed_keys_df = updates_df.select("key_id").distinct()
            existing_df = lookup_join(
                _read_matching_buckets(first_uses_table, updates_df),
                changed_keys_df,
                ["key_id"],
            )
            merged_df = workspace.write(
                _aggregate_first_seen(existing_df.unionByName(updates_df)).drop(
                    "bucket"
                )
            )
            # Write alerts first: a retried batch detects its changes only until the pairs are stored.
            alerts_table.upsert(
                workspace.write(tables.with_key_bucket(shared_keys(merged_df))),
                ["key_id"],
            )
            first_uses_table.upsert(updates_df, ["key_id", "owner_id"])

    run_stream(warehouse, "shared_keys", usage_df, write_batch)


def alert_on_request_rate(
    warehouse: Warehouse, requests: DataFrame, limit: int = REQUESTS_PER_MINUTE
) -> None:
    """Maintain one row in ``rate_alerts`` per key and clock minute with over ``limit`` requests.

    An alert is created by the micro-batch that exceeds the limit and updated by later ones. An
    on-time request is less than two days older than any request received before it, so the
    watermark drops older state. Input must arrive in ``log_date`` order.
    """
    alerts_table = warehouse.open(tables.RATE_ALERTS)
    over_limit_df = (
        requests.filter(non_empty("key_id") & is_on_time())
        .select("key_id", to_instant().alias("instant"))
        .withWatermark("instant", "2 days")
        .groupBy("key_id", window("instant", "1 minute"))
        .agg(count("*").alias("request_count"))
        .filter(col("request_count") > limit)
        .withColumn("minute_start", from_instant("window.start"))
        .select(
            "key_id",
            "minute_start",
            "request_count",
            utc_day("minute_start").alias("dt"),
        )
    )

    def write_batch(batch_df: DataFrame, _label: str) -> None:
        with staged(batch_df) as updates_df:
            alerts_table.upsert(updates_df, ["key_id", "minute_start"])

    run_stream(
        warehouse, "rate_alerts", over_limit_df, write_batch, output_mode="update"
    )
