"""Request volume metrics: totals, top owners, anomalies and late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.dates import local_day, month_start, utc_day, week_start
from tallyhouse.functions.text import empty_to_null, fingerprint, non_empty

SPIKE_FACTOR = 1.5
DROP_FACTOR = 0.5


def monthly_totals(categorised: DataFrame) -> DataFrame:
    """Count requests, owners and keys by month and access kind; nulls mark subtotal rows."""
    # Pre-aggregate first, because the cube expands each input row 12 times.
    counts = categorised.groupBy(
        month_start(utc_day()).alias("month_start"),
        "access_kind",
        empty_to_null("owner_id").alias("owner_id"),
        empty_to_null("key_id").alias("key_id"),
    ).agg(F.count("*").alias("requests"))
    return counts.cube("month_start", "access_kind").agg(
        F.sum("requests").alias("request_count"),
        count_distinct("owner_id").alias("owner_count"),
        count_distinct("key_id").alias("key_count"),
    )


def weekly_owner_counts(categorised: DataFrame) -> DataFrame:
    """Count requests per local week ``dt``, access kind and logged owner."""
    return (
        categorised.filter(non_empty("owner_id"))
        .groupBy(week_start(local_day()).alias("dt"), "access_kind", "owner_id")
        .agg(F.count("*").alias("request_count"))
    )


def top_owners(owner_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` owners per week and access kind, with their share of requests.

    Spark also applies the rank limit before the shuffle, so no task processes all of a week's
    owners. Totals are aggregated separately for the same reason.
    """
    group_cols = ["dt", "access_kind"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("request_count"), "owner_id"
    )
    totals = owner_counts.groupBy(*group_cols).agg(
        F.sum("request_count").alias("total")
    )
    share = (col("request_count") / col("total")).alias("request_share")
    return (
        owner_counts.withColumn("owner_rank", row_number().over(rank_window))
        .filter(col("owner_rank") <= limit)
        .join(totals, group_cols)
        .select(*group_cols, "owner_rank", "owner_id", "request_count", share)
    )


def daily_kind_counts(categorised: DataFrame) -> DataFrame:
    """Count requests per UTC day and access kind."""
    return categorised.groupBy(utc_day().alias("dt"), "access_kind").agg(
        F.count("*").alias("request_count")
    )


def kind_calendar(
    daily_counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a date spine ``dt`` per access kind, with a ``counts`` map of date to request count."""
    return (
        daily_counts.groupBy("access_kind")
        .agg(
            map_from_entries(collect_list(struct("dt", "request_count"))).alias(
                "counts"
            )
        )
        .withColumn("dt", explode(sequence(lit(start_date), lit(end_date))))
    )


def requests_days_ago(days: int) -> Column:
    """Look up the request count ``days`` days before a :func:`kind_calendar` row; 0 if missing."""
    return coalesce(col("counts")[date_sub("dt", days)], lit(0))


def detect_anomalies(
    categorised: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare each kind's daily requests with the same-weekday median of the prior four weeks."""
    prior_counts = sort_array(
        array(*(requests_days_ago(7 * weeks) for weeks in (1, 2, 3, 4)))
    )
    count = col("request_count")
    baseline = col("baseline")
    anomaly_label = (
        when(count > SPIKE_FACTOR * baseline, "spike")
        .when(count < DROP_FACTOR * baseline, "drop")
        .otherwise("normal")
    )
    return (
        kind_calendar(daily_kind_counts(categorised), start_date, end_date)
        .select(
            "dt",
            "access_kind",
            requests_days_ago(0).alias("request_count"),
            ((prior_counts[1] + prior_counts[2]) / 2).alias("baseline"),
        )
        .withColumn("verdict", anomaly_label)
    )


def request_fingerprint(requests: DataFrame) -> Column:
    """Hash every column except ``log_date`` to identify duplicate requests."""
    return fingerprint(*(name for name in requests.columns if name != "log_date"))


def late_requests(requests: DataFrame) -> DataFrame:
    """Count late and duplicate requests per delivery day, and those a high-water mark would miss."""
    # There is one row per delivery day, so this unpartitioned window and the broadcast stay small.
    prior_days_window = Window.orderBy("log_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        requests.groupBy("log_date")
        .agg(F.max("ts").alias("latest"))
        .select(
            "log_date", F.max("latest").over(prior_days_window).alias("high_water_mark")
        )
    )
    delivery_stats = (
        requests.join(broadcast(high_water_marks), "log_date")
        .groupBy("log_date")
        .agg(
            F.count("*").alias("delivered_count"),
            count_if(col("ts").isNull()).alias("undated_count"),
            count_if(utc_day() < col("log_date")).alias("late_count"),
            F.max("high_water_mark").alias("high_water_mark"),
            count_if(col("ts") <= col("high_water_mark")).alias("missed_count"),
        )
    )
    first_seen_counts = (
        requests.groupBy(request_fingerprint(requests))
        .agg(F.min("log_date").alias("log_date"))
        .groupBy("log_date")
        .agg(F.count("*").alias("new_count"))
    )
    return (
        delivery_stats.join(first_seen_counts, "log_date", "left")
        .withColumn(
            "repeated_count", col("delivered_count") - coalesce("new_count", lit(0))
        )
        .drop("new_count")
    )
