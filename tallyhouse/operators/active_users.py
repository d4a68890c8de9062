"""Exact counts of active owners by day, by trailing window and by week.

``activity`` is any DataFrame with ``dt, owner_id, access_kind`` and no null owners. It may
contain duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from tallyhouse.functions.dates import get_week_start_date, month_start, week_start
from tallyhouse.functions.rules import API_KINDS, LIVE_KINDS, PAPER_KINDS, UNCLASSIFIED
from tallyhouse.operators.joins import stack

# Maps each daily report column to the access kinds it counts.
REPORT_COLUMNS = {
    "live_api_users": LIVE_KINDS,
    "paper_api_users": PAPER_KINDS,
    "dashboard_users": ("internal",),
    "polygon_users": ("polygon",),
    "tradingview_users": ("tradingview",),
    "other_users": (UNCLASSIFIED,),
}


def filter_completed_days(
    activity: DataFrame, today: date, kinds: Sequence[str]
) -> DataFrame:
    """Return ``dt, owner_id`` for activity of the given kinds before ``today``."""
    condition = col("access_kind").isin(*kinds) & (col("dt") < today)
    return activity.filter(condition).select("dt", "owner_id")


def filter_completed_weeks(activity: DataFrame, today: date) -> DataFrame:
    """Return ``dt, owner_id`` before the week of ``today``, with ``dt`` truncated to Monday."""
    completed_df = activity.filter(col("dt") < get_week_start_date(today))
    return completed_df.select(week_start("dt").alias("dt"), "owner_id")


def active_owner_weeks(activity: DataFrame, today: date) -> DataFrame:
    """Return one row per completed week (``dt``) and active owner."""
    return filter_completed_weeks(activity, today).distinct()


def owners_by_idle_days(
    activity: DataFrame, today: date, window_days: int, kinds: Sequence[str]
) -> DataFrame:
    """Return partial counts of ``owners`` per completed day ``dt`` and ``idle_days`` since active.

    Each active day starts a span that lasts until the owner's next active day, capped at
    ``window_days``. An owner's spans never overlap, so owners can be counted before the spans are
    exploded into dates, and a distinct count over a window becomes a plain sum.
    """
    if window_days < 1:
        raise ValueError("a window must be at least one day long")
    next_active_day = lead("dt").over(Window.partitionBy("owner_id").orderBy("dt"))
    return (
        filter_completed_days(activity, today, kinds)
        .distinct()
        .select(
            "dt", least(datediff(next_active_day, "dt"), lit(window_days)).alias("span")
        )
        .groupBy("dt", "span")
        .agg(count("*").alias("owners"))
        .withColumn("idle_days", explode(sequence(lit(0), col("span") - 1)))
        .select(date_add("dt", "idle_days").alias("dt"), "idle_days", "owners")
        .filter(col("dt") < today)
    )


def rolling_active_users(
    activity: DataFrame,
    today: date,
    window_days: int = 30,
    kinds: Sequence[str] = API_KINDS,
) -> DataFrame:
    """Count owners active in the ``window_days`` days ending on each day before ``today``."""
    idle_counts = owners_by_idle_days(activity, today, window_days, kinds)
    return idle_counts.groupBy("dt").agg(F.sum("owners").alias("active_users"))


def stickiness(
    activity: DataFrame, today: date, kinds: Sequence[str] = API_KINDS
) -> DataFrame:
    """Return trailing 1-, 7- and 30-day active owner counts and the DAU/MAU ratio."""
    window_counts = [
        F.sum(when(col("idle_days") < days, col("owners")).otherwise(0)).alias(
            f"users_{days}d"
        )
        for days in (1, 7, 30)
    ]
    return (
        owners_by_idle_days(activity, today, 30, kinds)
        .groupBy("dt")
        .agg(*window_counts)
        .withColumn("stickiness", col("users_1d") / col("users_30d"))
    )


def daily_active_by_kind(
    activity: DataFrame, kind_groups: Mapping[str, Sequence[str]] = REPORT_COLUMNS
) -> DataFrame:
    """Count distinct owners per day for each group of access kinds, ordered by date.

    Aggregating to one row of flags per owner and day avoids a distinct count, and a copy of the
    input, for each output column.
    """
    flags = [
        bool_or(col("access_kind").isin(*kinds)).alias(name)
        for name, kinds in kind_groups.items()
    ]
    return (
        activity.groupBy("dt", "owner_id")
        .agg(*flags)
        .groupBy("dt")
        .agg(*(count_if(name).alias(name) for name in kind_groups))
        .orderBy("dt")
    )


def daily_active_long(activity: DataFrame) -> DataFrame:
    """Count distinct owners in long format, with one row per observed day and access kind."""
    return activity.groupBy("dt", "access_kind").agg(
        count_distinct("owner_id").alias("active_users")
    )


def weekly_owner_status(
    activity: DataFrame, funded_weeks: DataFrame, today: date
) -> DataFrame:
    """Return ``dt, owner_id, is_active, is_funded`` for each week an owner was active or funded.

    Only the activity is limited to completed weeks. Aggregating the union takes one shuffle,
    whereas deduplicating both inputs and applying a full outer join would take more.
    """
    sources = {
        "is_active": filter_completed_weeks(activity, today),
        "is_funded": funded_weeks,
    }
    return (
        stack(df.withColumn("side", lit(flag)) for flag, df in sources.items())
        .groupBy("dt", "owner_id")
        .agg(*(bool_or(col("side") == flag).alias(flag) for flag in sources))
    )


def weekly_active_vs_funded(
    activity: DataFrame, funded_weeks: DataFrame, today: date
) -> DataFrame:
    """Count owners who were active, funded or either in each week, ordered by date.

    A funded account with a null owner produces a row for its week but is not counted.
    """
    owner_id = col("owner_id")
    return (
        weekly_owner_status(activity, funded_weeks, today)
        .groupBy("dt")
        .agg(
            count(when(col("is_active"), owner_id)).alias("activity_active"),
            count(when(col("is_funded"), owner_id)).alias("db_active"),
            count(owner_id).alias("total_active"),
        )
        .orderBy("dt")
    )


def kind_overlap(activity: DataFrame) -> DataFrame:
    """Return owner counts (each kind and both) and the Jaccard index per month and pair of kinds.

    Owners are pre-aggregated by the exact set of kinds they used. The rules allow only a few
    kinds, so the cost of generating pairs does not depend on the number of owners.
    """
    kind_set_counts = (
        activity.groupBy(month_start("dt").alias("month_start"), "owner_id")
        .agg(sort_array(collect_set("access_kind")).alias("kinds"))
        .groupBy("month_start", "kinds")
        .agg(count("*").alias("owners"))
    )
    pair_counts = (
        kind_set_counts.withColumn("kind_a", explode("kinds"))
        .withColumn("kind_b", explode("kinds"))
        .groupBy("month_start", "kind_a", "kind_b")
        .agg(F.sum("owners").alias("owners_both"))
    )
    # A kind paired with itself counts all of its owners, so the max over its pairs is its total.
    intersection = col("owners_both")
    return (
        pair_counts.select(
            "month_start",
            "kind_a",
            "kind_b",
            F.max(intersection)
            .over(Window.partitionBy("month_start", "kind_a"))
            .alias("owners_a"),
            F.max(intersection)
            .over(Window.partitionBy("month_start", "kind_b"))
            .alias("owners_b"),
            intersection,
        )
        .filter(col("kind_a") < col("kind_b"))
        .withColumn(
            "overlap", intersection / (col("owners_a") + col("owners_b") - intersection)
        )
    )
