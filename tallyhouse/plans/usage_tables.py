"""Build and return the usage tables from the request log, by full rebuild or incremental load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import MARKET_TIME_ZONE
from tallyhouse.functions.rules import PREFIX_RULES, Rule
from tallyhouse.jobs import activity, categorise, erase, tables
from tallyhouse.jobs.bars import adopt_bars
from tallyhouse.jobs.nightly import run_nightly_jobs
from tallyhouse.jobs.rebuild import rebuild_usage
from tallyhouse.operators import attribution
from tallyhouse.operators.categorise import (
    HISTORY_START,
    categorise_history,
    categorise_recent,
)
from tallyhouse.operators.joins import stack
from tallyhouse.plans.shared import (
    REPORT_DATE,
    requests_as_of,
    split_into_batches,
    read_categorised,
    read_counts,
    read_requests,
)
from tallyhouse.sources.inputs import (
    read_with_inferred_schema,
    read_input,
    ensure_parallelism,
)
from tallyhouse.sources.warehouse import Warehouse

# As-of date for the initial load in incremental builds.
FIRST_RUN = date(2022, 4, 15)

# Tables in the rebuild report: equivalent query name -> (table spec, control total column).
REBUILD_CONTROL_TOTALS = {
    "categorise_full": (tables.CATEGORISED, None),
    "build_key_mapping": (tables.KEY_MAPPING, None),
    "owner_access_summary": (tables.OWNER_ACCESS_SUMMARY, "request_count"),
    "activity_full": (tables.ACTIVITY, "request_count"),
    "rolling_active_users": (tables.ROLLING_ACTIVE_USERS, "active_users"),
    "daily_active_by_kind": (tables.DAILY_ACTIVE_BY_KIND, "live_api_users"),
    "weekly_active_vs_funded": (tables.WEEKLY_ACTIVE_VS_FUNDED, "total_active"),
}


def categorise_full(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: Sequence[Rule] = PREFIX_RULES,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Rebuild the categorised table: identified requests with their kind and recovered key."""
    warehouse = Warehouse(spark, warehouse_dir)
    categorise.rebuild_categorised(
        warehouse, read_requests(spark, data_dir), rules, since
    )
    return categorise.stored_categorised(warehouse)


def categorise_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Load the categorised table in two appends: as of ``first_run``, then from the full log."""
    warehouse = Warehouse(spark, warehouse_dir)
    requests = read_requests(spark, data_dir)
    categorise.append_new_requests(warehouse, requests_as_of(requests, first_run))
    categorise.append_new_requests(warehouse, requests)
    return categorise.stored_categorised(warehouse)


def categorise_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify recent requests, including anonymous ones, using the nightly job's pattern rules."""
    return categorise_recent(read_requests(spark, data_dir))


def categorise_and_count(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Return daily counts per owner and kind after nightly runs as of ``first_run`` and today."""
    warehouse = Warehouse(spark, warehouse_dir)
    requests = read_requests(spark, data_dir)
    categorise.categorise_and_count(warehouse, requests_as_of(requests, first_run))
    categorise.categorise_and_count(warehouse, requests)
    return warehouse.read(tables.DAILY_COUNTS)


def owner_kind_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the nightly job's daily counts from the full log, including late arrivals."""
    return attribution.daily_counts(categorise_by_pattern(spark, data_dir))


def reclassify_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild by prefix, reclassify by pattern, and count rows and changes per day and kind."""
    warehouse = Warehouse(spark, warehouse_dir)
    categorise.rebuild_categorised(warehouse, read_requests(spark, data_dir))
    changes = categorise.reclassify(warehouse)
    return (
        warehouse.read(tables.CATEGORISED)
        .groupBy("dt", "access_kind")
        .agg(count("*").alias("request_count"))
        .join(changes, ["dt", "access_kind"], "left")
        .fillna({"changed_count": 0})
    )


def build_key_mapping(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table that maps API keys to their observed owners."""
    warehouse = Warehouse(spark, warehouse_dir)
    return activity.rebuild_key_mapping(warehouse, read_categorised(spark, data_dir))


def merge_key_mapping(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery_ends: Sequence[date] = (FIRST_RUN, date(2022, 5, 15)),
) -> DataFrame:
    """Upsert key-owner pairs batch by batch, tracking first-seen and last-seen timestamps."""
    warehouse = Warehouse(spark, warehouse_dir)
    for label, batch in split_into_batches(
        read_requests(spark, data_dir), delivery_ends
    ).items():
        activity.merge_key_sightings(warehouse, batch, label)
    return warehouse.read(tables.KEY_SIGHTINGS).drop("bucket")


def owner_access_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild request counts per owner, UTC day and kind, looking up missing owners by API key."""
    counts = read_counts(spark, data_dir)
    summary = attribution.owner_access_summary(counts, attribution.key_mapping(counts))
    return Warehouse(spark, warehouse_dir).replace(tables.OWNER_ACCESS_SUMMARY, summary)


def key_kind_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count market-data requests per local day, API key and kind, before owner attribution."""
    counts = attribution.request_counts(read_categorised(spark, data_dir))
    return attribution.key_daily_counts(counts)


def activity_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day, owner and kind, with separate direct and key-attributed counts."""
    counts = read_counts(spark, data_dir)
    return attribution.activity_by_source(counts, attribution.key_mapping(counts))


def activity_full(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    time_zone: str = MARKET_TIME_ZONE,
) -> DataFrame:
    """Rebuild direct and key-attributed request counts per local day, owner and kind."""
    warehouse = Warehouse(spark, warehouse_dir)
    activity.rebuild_activity(warehouse, read_categorised(spark, data_dir), time_zone)
    return warehouse.read(tables.ACTIVITY)


def activity_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Build the activity table as of ``first_run``, then extend it using that run's key mapping."""
    warehouse = Warehouse(spark, warehouse_dir)
    history = categorise_history(
        requests_as_of(read_requests(spark, data_dir), first_run)
    )
    run_concurrently(
        spark,
        {
            "activity": lambda: activity.rebuild_activity(warehouse, history),
            "requests": lambda: categorise_incremental(
                spark, data_dir, warehouse.root, first_run
            ),
        },
    )
    activity.extend_activity(warehouse)
    return warehouse.read(tables.ACTIVITY)


def merge_late_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery_ends: Sequence[date] = (FIRST_RUN, date(2022, 5, 30)),
) -> DataFrame:
    """Merge each batch into the activity table, updating earlier days with late arrivals."""
    warehouse = Warehouse(spark, warehouse_dir)
    for label, batch in split_into_batches(
        read_requests(spark, data_dir), delivery_ends
    ).items():
        activity.merge_delivery(warehouse, batch, label)
    return warehouse.read(tables.ACTIVITY)


def rebuild_usage_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Rebuild all usage tables and reports, returning a row count and control total per table."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_usage(
        warehouse,
        read_with_inferred_schema(spark, data_dir, "access_log"),
        read_with_inferred_schema(spark, data_dir, "daily_balances"),
        read_with_inferred_schema(spark, data_dir, "account_owners"),
        today,
    )
    return stack(
        warehouse.read(spec).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            (zeroifnull(F.sum(sum_col)) if sum_col else lit(None))
            .cast("bigint")
            .alias("total"),
        )
        for name, (spec, sum_col) in REBUILD_CONTROL_TOTALS.items()
    )


def erase_departed_owners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build three usage tables, erase owners removed overnight, and count deleted and kept rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    categorise.rebuild_categorised(warehouse, read_requests(spark, data_dir))
    activity.rebuild_activity(warehouse, warehouse.read(tables.CATEGORISED))
    removed_owners = erase.find_removed_owners(
        read_input(spark, data_dir, "account_owners"),
        read_input(spark, data_dir, "account_owners_next"),
    )
    removed_counts = erase.erase_owners(warehouse, removed_owners)

    def summarise_erasure(name: str) -> DataFrame:
        spec, _ = REBUILD_CONTROL_TOTALS[name]
        deletions = [
            (day if spec.partition_by else None, n)
            for day, n in removed_counts[spec.name].items()
        ]
        retained = warehouse.read(spec).select(*spec.partition_by, lit(1).alias("kept"))
        combined = stack(
            [spark.createDataFrame(deletions, "dt date, removed bigint"), retained]
        )
        return combined.groupBy(lit(name).alias("table_name"), "dt").agg(
            zeroifnull(F.sum("removed")).alias("removed_count"),
            count("kept").alias("kept_count"),
        )

    return stack(
        map(
            summarise_erasure, ("categorise_full", "build_key_mapping", "activity_full")
        )
    )


def nightly_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the existing bars, run both nightly jobs, and report each table's growth."""
    warehouse = Warehouse(spark, warehouse_dir)
    adopt_bars(warehouse, read_input(spark, data_dir, "stored_bars"))
    return run_nightly_jobs(
        warehouse,
        lambda: read_requests(spark, data_dir),
        lambda: ensure_parallelism(read_input(spark, data_dir, "bar_responses")),
    )
