"""Maintain the categorised request table and the daily counts derived from it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, nullif

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import (
    EXTENDED_PREFIX_RULES,
    PATTERN_RULES,
    PREFIX_RULES,
    Rule,
    classify,
)
from tallyhouse.jobs import tables
from tallyhouse.operators.attribution import daily_counts
from tallyhouse.operators.categorise import (
    HISTORY_START,
    PATTERNS_START,
    filter_after_watermark,
    categorise,
    categorise_history,
    categorise_recent,
    drop_anonymous_requests,
)
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.scratch import materialise
from tallyhouse.sources.warehouse import (
    BatchedTable,
    Table,
    Warehouse,
    get_partition_values,
)

log = logging.getLogger(__name__)

# Maps each job that writes the categorised table to the jobs it can take over from. The jobs differ
# in their rules, their handling of late-arriving requests, and the other tables they depend on.
_ALLOWED_PREDECESSORS = {
    "categorise": ("rebuild", "extend", "merge", "reclassify"),
    "rebuild": ("categorise",),
    "extend": ("categorise", "rebuild", "reclassify"),
    "merge": ("rebuild",),
    "nightly": ("reclassify",),
    "stream": ("categorise", "rebuild", "reclassify"),
    "reclassify": ("categorise", "rebuild", "extend", "merge", "nightly", "stream"),
}


def open_categorised_for_job(warehouse: Warehouse, job: str) -> BatchedTable:
    """Open the categorised table for ``job``, or raise if an incompatible job owns it."""
    return warehouse.keep(tables.CATEGORISED, job, _ALLOWED_PREDECESSORS[job])


def with_date_partition(categorised: DataFrame) -> DataFrame:
    """Add the categorised table's ``dt`` partition column."""
    return categorised.withColumn("dt", utc_day())


def stored_categorised(warehouse: Warehouse) -> DataFrame:
    """Read the categorised table without its partition column."""
    return warehouse.read(tables.CATEGORISED).drop("dt")


def high_water_mark(table: Table) -> datetime | None:
    """Return the latest stored request timestamp, scanning only the last date partition."""
    last_day = table.last_day()
    if last_day is None:
        return None
    max_ts = table.read_days([last_day]).agg(F.max("ts")).first()[0]
    log.info("%s is loaded up to %s", table.spec.name, max_ts)
    return max_ts


def rebuild_categorised(
    warehouse: Warehouse,
    requests: DataFrame,
    rules: Sequence[Rule] = PREFIX_RULES,
    since: datetime = HISTORY_START,
) -> None:
    """Overwrite the categorised table with the non-anonymous requests from ``since`` onward."""
    categorised = categorise_history(requests, rules, since)
    open_categorised_for_job(warehouse, "categorise").replace(
        with_date_partition(categorised)
    )


def append_new_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    rules: Sequence[Rule] = EXTENDED_PREFIX_RULES,
) -> None:
    """Append the non-anonymous requests that are newer than the high-water mark.

    A request that arrives after a newer one was stored is never loaded. To handle late data, use
    :func:`tallyhouse.jobs.activity.merge_delivery` or the ``categorise`` stream.
    """
    table = open_categorised_for_job(warehouse, "extend")
    new_requests = filter_after_watermark(requests, high_water_mark(table))
    table.append(
        with_date_partition(drop_anonymous_requests(categorise(new_requests, rules)))
    )


def refresh_daily_counts(warehouse: Warehouse) -> None:
    """Recompute daily counts from the categorised table, starting at the last counted day."""
    categorised = warehouse.open(tables.CATEGORISED)
    warehouse.open(tables.DAILY_COUNTS).extend(
        lambda day: daily_counts(categorised.read_from(day))
    )


def categorise_and_count(
    warehouse: Warehouse,
    requests: DataFrame,
    rules: Sequence[Rule] = PATTERN_RULES,
    since: datetime = PATTERNS_START,
) -> None:
    """Run the nightly job: append new requests, including anonymous ones, and refresh the counts.

    Each table tracks its own progress, so if a run fails between the two writes, the next run
    catches up.
    """
    table = open_categorised_for_job(warehouse, "nightly")
    warehouse.keep(tables.DAILY_COUNTS, "nightly")
    new_requests = filter_after_watermark(requests, high_water_mark(table))
    table.append(with_date_partition(categorise_recent(new_requests, rules, since)))
    refresh_daily_counts(warehouse)


def compact_categorised(warehouse: Warehouse, today: date) -> DataFrame:
    """Compact partitions before ``today`` and return per-day batch counts and request stats."""
    table = warehouse.open(tables.CATEGORISED)
    counts_before = table.pieces()
    table.compact(today)
    batch_counts = warehouse.spark.createDataFrame(
        [(day, counts_before[day], count) for day, count in table.pieces().items()],
        "dt date, pieces_before bigint, pieces_after bigint",
    )
    aggregations = [
        F.count("*").alias("request_count"),
        count_distinct(nullif("owner_id", lit(""))).alias("owner_count"),
        count_distinct(nullif("key_id", lit(""))).alias("key_count"),
    ]
    daily_stats = table.read().groupBy("dt").agg(*aggregations)
    return null_safe_join(batch_counts, daily_stats, ["dt"])


def reclassify(
    warehouse: Warehouse,
    rules: Sequence[Rule] = PATTERN_RULES,
    days_per_step: int = 180,
) -> DataFrame:
    """Apply new rules to stored requests, rewriting only partitions where an access kind changes.

    Processing ``days_per_step`` days at a time limits storage use and the work lost on failure.
    Returns the number of changed rows as ``changed_count`` per ``dt`` and new ``access_kind``.
    """
    table = open_categorised_for_job(warehouse, "reclassify")

    def apply_rules(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"old_kind": col("access_kind"), "access_kind": classify(rules)}
        )

    changes = materialise(
        apply_rules(table.read())
        .groupBy("dt", "access_kind")
        .agg(count_if(col("access_kind") != col("old_kind")).alias("changed_count"))
        .filter(col("changed_count") > 0)
    )
    affected_days = get_partition_values(changes, "dt")
    log.info("the new rules change %d days", len(affected_days))
    for day_batch in batched(affected_days, days_per_step):
        table.rewrite(day_batch, apply_rules)
    return changes
