"""Owner cohort analysis: retention, growth accounting and the paper-to-live funnel.

Window partitions and collected sets hold one entry per owner and day or week, so their size is
bounded by the date range regardless of an owner's traffic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import get_week_start_date, week_start
from tallyhouse.functions.rules import LIVE_KINDS, PAPER_KINDS
from tallyhouse.functions.text import non_empty
from tallyhouse.operators.active_users import active_owner_weeks
from tallyhouse.operators.funding import join_account_owners, funded_balances


def weekly_retention(activity: DataFrame, today: date) -> DataFrame:
    """Compute the retention rate per cohort (week of first activity) and weeks elapsed."""
    cohort_week = F.min("dt").over(Window.partitionBy("owner_id"))
    weeks_since = (datediff("dt", "cohort_week") / 7).cast("int")
    # Every member is active in week 0, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_owners").over(Window.partitionBy("cohort_week"))
    return (
        active_owner_weeks(activity, today)
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_owners"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_owners",
        )
        .withColumn("retention", col("active_owners") / col("cohort_size"))
    )


def weekly_growth(activity: DataFrame, today: date) -> DataFrame:
    """Count new, retained, returning and lost owners per completed week."""
    owner_window = Window.partitionBy("owner_id").orderBy("dt")
    days_since_previous = datediff("dt", lag("dt").over(owner_window))
    status = (
        when(days_since_previous.isNull(), "new")
        .when(days_since_previous == 7, "retained")
        .otherwise("returning")
    )
    is_active_next_week = datediff(lead("dt").over(owner_window), "dt").eqNullSafe(7)
    transitions = array(
        struct("dt", col("arrival").alias("movement")),
        struct(date_add("dt", 7).alias("dt"), col("departure").alias("movement")),
    )
    counts = [
        count_if(col("movement") == transition).alias(f"{transition}_owners")
        for transition in ("new", "retained", "returning", "lost")
    ]
    return (
        active_owner_weeks(activity, today)
        .select(
            "dt",
            status.alias("arrival"),
            when(~is_active_next_week, "lost").alias("departure"),
        )
        .select(inline(transitions))
        .filter(col("dt") < get_week_start_date(today))
        .groupBy("dt")
        .agg(*counts)
    )


def _first_on_or_after(dates_col: str, start_col: str) -> Column:
    return array_min(F.filter(dates_col, lambda day: day >= col(start_col)))


def _paper_first_owners(activity: DataFrame) -> DataFrame:
    """Return owners who paper traded before any live day, with ``paper_on`` and ``live_days``."""
    kind, day = col("access_kind"), col("dt")
    was_live_first = coalesce(array_min("live_days") <= col("paper_on"), lit(False))
    return (
        activity.filter(non_empty("owner_id") & kind.isin(*PAPER_KINDS, *LIVE_KINDS))
        .groupBy("owner_id")
        .agg(
            F.min(when(kind.isin(*PAPER_KINDS), day)).alias("paper_on"),
            collect_set(when(kind.isin(*LIVE_KINDS), day)).alias("live_days"),
        )
        .filter(col("paper_on").isNotNull() & ~was_live_first)
    )


def paper_to_live_funnel(
    activity: DataFrame, balances: DataFrame, account_owners: DataFrame
) -> DataFrame:
    """Count owners reaching each funnel stage (paper, funded, live) by first paper trade week."""
    account_funded_days = (
        funded_balances(balances)
        .groupBy("account_id")
        .agg(collect_set("asof_date").alias("funded_days"))
    )
    # Aggregate each owner's accounts first so that the join below is one-to-one.
    owner_funded_days = (
        join_account_owners(account_funded_days, account_owners)
        .select("owner_id", explode("funded_days").alias("day"))
        .groupBy("owner_id")
        .agg(collect_set("day").alias("funded_days"))
    )
    stage_dates = (
        _paper_first_owners(activity)
        .join(owner_funded_days, "owner_id", "left")
        .withColumn("funded_on", _first_on_or_after("funded_days", "paper_on"))
        .withColumn("live_on", _first_on_or_after("live_days", "funded_on"))
    )
    return stage_dates.groupBy(week_start("paper_on").alias("cohort_week")).agg(
        count("*").alias("paper_owners"),
        count("funded_on").alias("funded_owners"),
        count("live_on").alias("live_owners"),
        avg(datediff("live_on", "paper_on")).alias("mean_days_to_live"),
    )
