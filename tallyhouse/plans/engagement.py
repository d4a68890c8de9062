"""Engagement reports: active users, retention and funded owners.

Activity is derived from the request log, or read from the warehouse given by ``stored_in``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.rules import API_KINDS
from tallyhouse.jobs import tables
from tallyhouse.jobs.sketches import extend_daily_sketches, extend_weekly_sketches
from tallyhouse.operators import active_users, cohorts, funding, sketches
from tallyhouse.plans.shared import REPORT_DATE, read_activity
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import Warehouse


def _read_balances_and_owners(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "daily_balances"),
        read_input(spark, data_dir, "account_owners"),
    )


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    days: int = 30,
    kinds: Sequence[str] = API_KINDS,
    stored_in: str | None = None,
) -> DataFrame:
    """Count distinct owners using the trading or data APIs over a rolling ``days``-day window."""
    activity = read_activity(spark, data_dir, stored_in)
    return active_users.rolling_active_users(activity, today, days, kinds)


def active_user_stickiness(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Compute daily, 7-day and 30-day active API users and the DAU/MAU ratio."""
    activity = read_activity(spark, data_dir, stored_in)
    return active_users.stickiness(activity, today)


def daily_active_by_kind(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Count distinct active owners per day, with one column per product."""
    activity = read_activity(spark, data_dir, stored_in)
    return active_users.daily_active_by_kind(activity)


def daily_active_long(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Count distinct owners per day and access kind, including kinds the wide report omits."""
    activity = read_activity(spark, data_dir, stored_in)
    return active_users.daily_active_long(activity)


def access_kind_overlap(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Count the owners common to each pair of access kinds, per month."""
    activity = read_activity(spark, data_dir, stored_in)
    return active_users.kind_overlap(activity)


def weekly_active_vs_funded(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    since: date = funding.BALANCES_START,
    stored_in: str | None = None,
) -> DataFrame:
    """Count active owners, funded owners and their union per week."""
    activity = read_activity(spark, data_dir, stored_in)
    funded = funding.funded_owner_weeks(
        *_read_balances_and_owners(spark, data_dir), since
    )
    return active_users.weekly_active_vs_funded(activity, funded, today)


def weekly_owner_status(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Return the per-owner active and funded flags underlying the weekly report."""
    activity = read_activity(spark, data_dir, stored_in)
    funded = funding.funded_owner_weeks(*_read_balances_and_owners(spark, data_dir))
    return active_users.weekly_owner_status(activity, funded, today)


def weekly_retention(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Compute the share of each weekly owner cohort that is active in later weeks."""
    activity = read_activity(spark, data_dir, stored_in)
    return cohorts.weekly_retention(activity, today)


def weekly_growth(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Count new, retained, returning and churned owners per week."""
    activity = read_activity(spark, data_dir, stored_in)
    return cohorts.weekly_growth(activity, today)


def paper_to_live_funnel(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Compute the owner conversion funnel from paper trading to funding to live trading."""
    activity = read_activity(spark, data_dir, stored_in)
    return cohorts.paper_to_live_funnel(
        activity, *_read_balances_and_owners(spark, data_dir)
    )


def dormant_funded_owners(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Find owners who hold equity but have not been active for 30 days."""
    activity = read_activity(spark, data_dir, stored_in)
    return funding.dormant_funded_owners(
        activity, *_read_balances_and_owners(spark, data_dir), today
    )


def weekly_equity_by_activity(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Sum weekly closing equity for accounts with and without an active owner."""
    balances, owners = _read_balances_and_owners(spark, data_dir)
    activity = read_activity(spark, data_dir, stored_in)
    return funding.weekly_equity_by_activity(activity, balances, owners, today)


def approx_rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Store a sketch of each day's API users, and estimate 30-day users from the sketches alone."""
    activity = read_activity(spark, data_dir, stored_in)
    warehouse = Warehouse(spark, warehouse_dir)
    extend_daily_sketches(warehouse, activity, today)
    return sketches.estimate_rolling_users(
        warehouse.read(tables.DAILY_OWNER_SKETCHES), today
    )


def approx_active_vs_funded(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Store weekly sketches of active and funded owners, and estimate their union and overlap."""
    activity = read_activity(spark, data_dir, stored_in)
    funded = funding.funded_owner_weeks(*_read_balances_and_owners(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    extend_weekly_sketches(warehouse, activity, funded, today)
    return sketches.estimate_active_vs_funded(
        warehouse.read(tables.WEEKLY_OWNER_SKETCHES)
    )
