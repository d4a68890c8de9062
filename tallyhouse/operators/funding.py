"""Join account balances to owners and their activity for funding reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tallyhouse.functions.dates import get_week_start_date, week_start
from tallyhouse.functions.text import non_empty
from tallyhouse.operators.active_users import active_owner_weeks
from tallyhouse.operators.joins import fan_out_join, lookup_join

# Balances before this date are excluded from the weekly reports.
BALANCES_START = date(2019, 1, 1)


def distinct_account_owners(account_owners: DataFrame) -> DataFrame:
    """Return the distinct ``account_id, owner_id`` pairs."""
    return account_owners.select("account_id", "owner_id").distinct()


def join_account_owners(per_account: DataFrame, account_owners: DataFrame) -> DataFrame:
    """Expand one row per account to one row per account and non-empty owner ID."""
    links = distinct_account_owners(account_owners).filter(non_empty("owner_id"))
    return lookup_join(links, per_account, ["account_id"])


def funded_balances(balances: DataFrame) -> DataFrame:
    """Return the balances with positive equity."""
    return balances.filter(col("equity") > 0)


def _closing_equity() -> Column:
    """Return the equity on a group's latest date, taking the maximum if it was restated."""
    return F.max(struct("asof_date", "equity"))["equity"].alias("equity")


def funded_owner_weeks(
    balances: DataFrame, account_owners: DataFrame, since: date = BALANCES_START
) -> DataFrame:
    """Return a ``dt, owner_id`` row per owner and account funded in the week starting ``dt``."""
    account_weeks = (
        funded_balances(balances)
        .filter(col("asof_date") >= since)
        .select(week_start("asof_date").alias("dt"), "account_id")
        .distinct()
    )
    owner_weeks = fan_out_join(
        account_weeks, distinct_account_owners(account_owners), "account_id"
    )
    return owner_weeks.select("dt", "owner_id")


def funding_milestones(balances: DataFrame, account_owners: DataFrame) -> DataFrame:
    """Return each owner's first date with a balance (``approved_on``) and equity (``funded_on``)."""
    per_account = balances.groupBy("account_id").agg(
        F.min("asof_date").alias("approved_on"),
        F.min(when(col("equity") > 0, col("asof_date"))).alias("funded_on"),
    )
    return (
        join_account_owners(per_account, account_owners)
        .groupBy("owner_id")
        .agg(
            F.min("approved_on").alias("approved_on"),
            F.min("funded_on").alias("funded_on"),
        )
    )


def dormant_funded_owners(
    activity: DataFrame,
    balances: DataFrame,
    account_owners: DataFrame,
    today: date,
    idle_days: int = 30,
) -> DataFrame:
    """Return owners with a funded latest balance but no activity in the last ``idle_days`` days.

    A joint account counts in full for each of its owners.
    """
    latest_balances = (
        balances.dropna()
        .filter(col("asof_date") < today)
        .groupBy("account_id")
        .agg(_closing_equity())
    )
    holdings = (
        join_account_owners(funded_balances(latest_balances), account_owners)
        .groupBy("owner_id")
        .agg(count("*").alias("funded_accounts"), F.sum("equity").alias("total_equity"))
    )
    latest_activity = (
        activity.filter(col("dt") < today)
        .groupBy("owner_id")
        .agg(F.max("dt").alias("last_active"))
    )
    last_active = col("last_active")
    return holdings.join(latest_activity, "owner_id", "left").filter(
        last_active.isNull() | (last_active < today - timedelta(days=idle_days))
    )


def weekly_equity_by_activity(
    activity: DataFrame,
    balances: DataFrame,
    account_owners: DataFrame,
    today: date,
    since: date = BALANCES_START,
) -> DataFrame:
    """Aggregate accounts and closing equity by completed week and whether any owner was active."""
    asof_date = col("asof_date")
    closing_balances = (
        balances.dropna()
        .filter((asof_date >= since) & (asof_date < get_week_start_date(today)))
        .groupBy(week_start(asof_date).alias("dt"), "account_id")
        .agg(_closing_equity())
    )
    active_accounts = (
        fan_out_join(
            active_owner_weeks(activity, today),
            distinct_account_owners(account_owners),
            "owner_id",
        )
        .select("dt", "account_id", lit(True).alias("is_active"))
        .distinct()
    )
    return (
        closing_balances.join(active_accounts, ["dt", "account_id"], "left")
        .fillna({"is_active": False})
        .groupBy("dt", "is_active")
        .agg(count("*").alias("account_count"), F.sum("equity").alias("total_equity"))
    )
