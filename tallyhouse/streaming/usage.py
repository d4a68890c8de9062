"""Streaming jobs that maintain daily usage metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, lit, window

from tallyhouse.functions.dates import (
    MARKET_TIME_ZONE,
    from_instant,
    local_day,
    to_instant,
    utc_day,
)
from tallyhouse.functions.rules import PATTERN_RULES, Rule
from tallyhouse.functions.text import non_empty
from tallyhouse.jobs import tables
from tallyhouse.operators.categorise import PATTERNS_START, categorise_recent
from tallyhouse.operators.funding import distinct_account_owners
from tallyhouse.operators.joins import fan_out_join
from tallyhouse.sources.warehouse import (
    Warehouse,
    build_date_filter,
    get_partition_values,
)
from tallyhouse.streaming.runner import run_stream


def is_on_time() -> Column:
    """Return whether a request was delivered on its UTC event date or the following day.

    Filtering on this before a watermark prevents clock skew from closing windows early, and makes
    the set of counted rows independent of micro-batch boundaries.
    """
    return datediff("log_date", utc_day()).between(0, 1)


def count_closed_days(
    warehouse: Warehouse,
    requests: DataFrame,
    rules: Sequence[Rule] = PATTERN_RULES,
    since: datetime = PATTERNS_START,
) -> None:
    """Write each UTC day's request counts by owner and access kind once, when its window closes.

    The window closes and its state is dropped when event time is one day past its end. Input must
    arrive in ``log_date`` order.
    """
    table = warehouse.keep(tables.DAILY_COUNTS, "stream")
    daily_counts_df = (
        categorise_recent(requests.filter(is_on_time()), rules, since)
        .withColumn("instant", to_instant())
        .withWatermark("instant", "1 day")
        .groupBy(window("instant", "1 day"), "owner_id", "access_kind")
        .agg(count("*").alias("request_count"))
        .withColumn("dt", from_instant("window.start").cast("date"))
    )

    def write_batch(batch_df: DataFrame, _label: str) -> None:
        table.overwrite_partitions(batch_df)

    run_stream(warehouse, "daily_counts", daily_counts_df, write_batch)


def _get_distinct_owner_days(
    requests: DataFrame, access_keys: DataFrame, account_owners: DataFrame
) -> DataFrame:
    """Return distinct ``dt, owner_id, is_direct`` rows, resolving missing owners by API key."""
    account_days_df = (
        requests.filter(~non_empty("owner_id"))
        .select("dt", "key_id")
        .distinct()
        .join(access_keys, "key_id")
        .select("dt", "account_id")
        .distinct()
    )
    key_owners_df = fan_out_join(
        account_days_df, distinct_account_owners(account_owners), "account_id"
    )
    return (
        requests.select("dt", "owner_id", lit(True).alias("is_direct"))
        .union(key_owners_df.select("dt", "owner_id", lit(False)))
        .filter(non_empty("owner_id"))
        .distinct()
    )


def _count_active_users(owner_days_df: DataFrame) -> DataFrame:
    return (
        owner_days_df.groupBy("dt", "owner_id")
        .agg(bool_or("is_direct").alias("is_direct"))
        .groupBy("dt")
        .agg(
            count("*").alias("active_users"),
            count_if(~col("is_direct")).alias("key_only_users"),
        )
    )


def track_active_users(
    warehouse: Warehouse,
    requests: DataFrame,
    access_keys: DataFrame,
    account_owners: DataFrame,
    time_zone: str = MARKET_TIME_ZONE,
) -> None:
    """Maintain ``daily_active_users``: owners per local day, and those identified only by API key.

    Late data is accepted indefinitely, so owner activity is stored in a table rather than in
    streaming state. Each micro-batch recomputes only the days it affects.
    """
    owner_days_table = warehouse.open(tables.OWNER_DAYS)
    report_table = warehouse.open(tables.DAILY_ACTIVE_USERS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        owner_days_table.append(
            _get_distinct_owner_days(batch_df, access_keys, account_owners), label
        )
        days = get_partition_values(batch_df, "dt")
        unchanged_df = report_table.read().filter(~build_date_filter("dt", days))
        report_table.update(
            unchanged_df.unionByName(
                _count_active_users(owner_days_table.read_days(days))
            )
        )

    dated_df = requests.filter(col("ts").isNotNull()).withColumn(
        "dt", local_day("ts", time_zone)
    )
    run_stream(
        warehouse,
        "active_users",
        dated_df.select("dt", "owner_id", "key_id"),
        write_batch,
    )
