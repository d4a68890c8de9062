"""Rebuild the usage tables and the active-user reports in one run."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import MARKET_TIME_ZONE
from tallyhouse.jobs import tables
from tallyhouse.jobs.activity import (
    DELIVERED_THROUGH,
    key_days,
    rebuild_activity,
    rebuild_key_mapping,
)
from tallyhouse.jobs.categorise import open_categorised_for_job, rebuild_categorised
from tallyhouse.jobs.ingest import ingest_logs, read_stored_requests
from tallyhouse.operators import active_users, attribution
from tallyhouse.operators.funding import funded_owner_weeks
from tallyhouse.scratch import staged
from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import TableSpec, Warehouse

REQUEST_COLUMNS = {
    name: schemas.ACCESS_LOG[name]
    for name in ("ts", "path", "owner_id", "key_id", "body")
}


def _overwrite_tables_concurrently(
    warehouse: Warehouse, *outputs: tuple[TableSpec, DataFrame]
) -> None:
    steps = {
        spec.name: partial(warehouse.open(spec).replace, df) for spec, df in outputs
    }
    run_concurrently(warehouse.spark, steps)


def _get_latest_log_date(requests: DataFrame, today: date) -> date | None:
    """Return the latest ``log_date``, scanning older data only if there is none since yesterday."""
    log_date = col("log_date")
    recent = requests.filter(log_date >= today - timedelta(days=1))
    return (
        recent.agg(F.max(log_date)).first()[0]
        or requests.agg(F.max(log_date)).first()[0]
    )


def rebuild_reports(
    warehouse: Warehouse, balances: DataFrame, account_owners: DataFrame, today: date
) -> None:
    """Rebuild the three active-user reports from the stored activity table."""
    activity = warehouse.read(tables.ACTIVITY)
    funded_weeks = funded_owner_weeks(balances, account_owners)
    weekly_report = active_users.weekly_active_vs_funded(activity, funded_weeks, today)
    _overwrite_tables_concurrently(
        warehouse,
        (
            tables.ROLLING_ACTIVE_USERS,
            active_users.rolling_active_users(activity, today),
        ),
        (tables.DAILY_ACTIVE_BY_KIND, active_users.daily_active_by_kind(activity)),
        (tables.WEEKLY_ACTIVE_VS_FUNDED, weekly_report),
    )


def rebuild_usage(
    warehouse: Warehouse,
    requests: DataFrame,
    balances: DataFrame,
    account_owners: DataFrame,
    today: date,
    time_zone: str = MARKET_TIME_ZONE,
) -> None:
    """Rebuild the usage tables in dependency order, categorising ``requests`` once.

    All input schemas are validated before anything is written. No step depends on a previous
    run, so an interrupted job can simply be rerun. Later deliveries can be merged incrementally,
    provided that the last delivery in ``requests`` is complete.
    """
    schemas.require_columns(requests, REQUEST_COLUMNS, "requests")
    schemas.require_columns(balances, schemas.DAILY_BALANCES, "daily_balances")
    schemas.require_columns(account_owners, schemas.ACCOUNT_OWNERS, "account_owners")
    rebuild_categorised(warehouse, requests)
    categorised = warehouse.read(tables.CATEGORISED)
    with staged(attribution.request_counts(categorised, time_zone)) as counts:
        mapping = rebuild_key_mapping(warehouse, counts)
        _overwrite_tables_concurrently(
            warehouse,
            (
                tables.OWNER_ACCESS_SUMMARY,
                attribution.owner_access_summary(counts, mapping),
            ),
            (tables.ACTIVITY, attribution.daily_activity(counts, mapping)),
            (tables.REQUEST_COUNTS, counts),
            (tables.KEY_DAYS, key_days(counts)),
        )
    if "log_date" in requests.columns:
        latest_log_date = _get_latest_log_date(requests, today)
        warehouse.open(tables.CATEGORISED).note(DELIVERED_THROUGH).write(
            latest_log_date or ""
        )
    open_categorised_for_job(warehouse, "rebuild")
    rebuild_reports(warehouse, balances, account_owners, today)


def rebuild_from_files(warehouse: Warehouse, log_root: str) -> DataFrame:
    """Ingest all events under ``log_root``, rebuild activity, and return daily active users.

    This loads all paths into the request table, so use a dedicated warehouse rather than one
    that is ingested with a path filter.
    """
    ingest_logs(warehouse, log_root, path_filter=None)
    rebuild_categorised(warehouse, read_stored_requests(warehouse))
    rebuild_activity(warehouse, warehouse.read(tables.CATEGORISED))
    return active_users.daily_active_by_kind(warehouse.read(tables.ACTIVITY))
