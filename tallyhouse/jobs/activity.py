"""Maintain the key mapping and activity tables by full rebuild, incremental update or merge."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import MARKET_TIME_ZONE, local_day
from tallyhouse.jobs import tables
from tallyhouse.jobs.categorise import open_categorised_for_job, with_date_partition
from tallyhouse.operators import attribution
from tallyhouse.operators.categorise import categorise_history
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.scratch import Workspace, staged
from tallyhouse.sources.warehouse import Warehouse, get_partition_values

log = logging.getLogger(__name__)

# Metadata key on the categorised table: the last delivery date processed by a rebuild.
DELIVERED_THROUGH = "delivered_through"


def rebuild_key_mapping(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Overwrite the key mapping with key-owner pairs from categorised requests or their counts."""
    return warehouse.replace(tables.KEY_MAPPING, attribution.key_mapping(requests))


def rebuild_activity(
    warehouse: Warehouse, categorised: DataFrame, time_zone: str = MARKET_TIME_ZONE
) -> None:
    """Rebuild the key mapping and activity tables in a single pass over the requests."""
    with staged(attribution.request_counts(categorised, time_zone)) as counts:
        mapping = rebuild_key_mapping(warehouse, counts)
        warehouse.open(tables.ACTIVITY).replace(
            attribution.daily_activity(counts, mapping)
        )


def extend_activity(warehouse: Warehouse, time_zone: str = MARKET_TIME_ZONE) -> None:
    """Aggregate categorised requests from the last stored day onward, using the stored key mapping.

    The last stored day is recomputed because it was probably incomplete when it was written.
    """
    requests_table = warehouse.open(tables.CATEGORISED)

    def compute_activity(start_date: date | None) -> DataFrame:
        log.info("extending activity from %s", start_date or "the beginning")
        if start_date is None:
            categorised = requests_table.read()
        else:
            # Partitions are UTC dates; in zones ahead of UTC, a day starts in the previous one.
            candidates = requests_table.read_from(start_date - timedelta(days=1))
            categorised = candidates.filter(local_day("ts", time_zone) >= start_date)
        counts = workspace.write(attribution.request_counts(categorised, time_zone))
        return attribution.daily_activity(counts, warehouse.read(tables.KEY_MAPPING))

    with Workspace(warehouse.spark) as workspace:
        warehouse.open(tables.ACTIVITY).extend(compute_activity)


def merge_key_sightings(warehouse: Warehouse, delivery: DataFrame, label: str) -> None:
    """Merge a delivery of requests into ``key_sightings``. Idempotent per ``label``.

    Only the buckets containing the delivery's keys are read and rewritten.
    """
    table = warehouse.open(tables.KEY_SIGHTINGS)
    new_stats = attribution.key_sightings(categorise_history(delivery))
    with staged(tables.with_key_bucket(new_stats)) as new_stats:
        existing_stats = table.read_partitions(
            get_partition_values(new_stats, "bucket")
        )
        table.update(
            tables.with_key_bucket(
                attribution.merge_key_mapping_stats(existing_stats, new_stats)
            ),
            label,
        )


def key_days(counts: DataFrame) -> DataFrame:
    """Return the days on which each key made requests that are attributed to its owners."""
    key_days = attribution.key_daily_counts(counts).select("key_id", "dt").distinct()
    return tables.with_key_bucket(key_days)


def _get_reattributed_days(warehouse: Warehouse, label: str) -> list[date]:
    """Return the usage dates of keys that gained a new owner in the given delivery."""
    mapping_table = warehouse.open(tables.KEY_MAPPING)
    # A delivered key with only one mapping row is new, so it has no earlier days to look up.
    multi_row_keys = (
        mapping_table.read().groupBy("key_id").count().filter(col("count") > 1)
    )
    new_owner_pairs = mapping_table.read_batch(label).filter(
        col("owner_id").isNotNull()
    )
    keys = multi_row_keys.join(
        new_owner_pairs.select("key_id").distinct(), "key_id"
    ).select("key_id")
    with staged(tables.with_key_bucket(keys)) as keys:
        key_days = warehouse.open(tables.KEY_DAYS).read_partitions(
            get_partition_values(keys, "bucket")
        )
        return get_partition_values(key_days.join(keys, "key_id", "left_semi"), "dt")


def merge_delivery(
    warehouse: Warehouse,
    delivery: DataFrame,
    label: str,
    time_zone: str = MARKET_TIME_ZONE,
) -> None:
    """Merge a delivery of requests so that the activity table matches a full rebuild.

    Late-arriving requests and newly discovered key owners update earlier days. Only those days are
    read, from the stored ``request_counts`` rather than from the requests. The merge is idempotent
    per ``label`` and skips delivery dates already processed by a rebuild.
    """
    requests_table = open_categorised_for_job(warehouse, "merge")
    if rebuilt_through := requests_table.note(DELIVERED_THROUGH).read():
        delivery = delivery.filter(
            col("log_date") > date.fromisoformat(rebuilt_through)
        )
    categorised = categorise_history(delivery)
    counts_table = warehouse.open(tables.REQUEST_COUNTS)
    mapping_table = warehouse.open(tables.KEY_MAPPING)

    with staged(attribution.request_counts(categorised, time_zone)) as new_counts:
        pairs = attribution.key_mapping(new_counts)
        new_rows_by_table = {
            requests_table: with_date_partition(categorised),
            counts_table: new_counts,
            mapping_table: null_safe_join(
                pairs, mapping_table.read(), pairs.columns, "left_anti"
            ),
            warehouse.open(tables.KEY_DAYS): key_days(new_counts),
        }
        appends = {
            table.spec.name: partial(table.append, df, label)
            for table, df in new_rows_by_table.items()
        }
        run_concurrently(warehouse.spark, appends)
        affected_days = {
            *get_partition_values(new_counts, "dt"),
            *_get_reattributed_days(warehouse, label),
        }
    log.info("delivery %s affects %d days", label, len(affected_days))
    updated_activity = attribution.daily_activity(
        counts_table.read_partitions(affected_days), mapping_table.read()
    )
    warehouse.open(tables.ACTIVITY).overwrite_partitions(updated_activity)
