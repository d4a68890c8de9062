"""Attribute requests to owners, both directly and through their associated API keys.

The transformations build on :func:`request_counts`, so the log is read and shuffled only once.
An empty ``owner_id`` is treated as a valid owner; only null means that the owner is unknown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import MARKET_TIME_ZONE, local_day, utc_day
from tallyhouse.functions.rules import KEY_ATTRIBUTED_KINDS, UNCLASSIFIED
from tallyhouse.functions.text import non_empty
from tallyhouse.operators.joins import fan_out_join, lookup_join, stack


def _sum_request_count() -> Column:
    return F.sum("request_count").alias("request_count")


def _drop_null_owners(df: DataFrame) -> DataFrame:
    return df.filter(col("owner_id").isNotNull())


def request_counts(
    categorised_df: DataFrame, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Count requests per local day ``dt``, UTC day ``utc_dt``, owner, key and access kind."""
    return categorised_df.groupBy(
        local_day("ts", time_zone).alias("dt"),
        utc_day().alias("utc_dt"),
        "owner_id",
        "key_id",
        "access_kind",
    ).agg(count("*").alias("request_count"))


def daily_counts(categorised_df: DataFrame) -> DataFrame:
    """Count requests per UTC day, logged owner and access kind, without key attribution."""
    return categorised_df.groupBy(utc_day().alias("dt"), "owner_id", "access_kind").agg(
        count("*").alias("request_count")
    )


def key_mapping(requests: DataFrame) -> DataFrame:
    """Return the distinct ``key_id, owner_id`` pairs, including those with a null owner."""
    return requests.filter(non_empty("key_id")).select("key_id", "owner_id").distinct()


def key_sightings(categorised_df: DataFrame) -> DataFrame:
    """Return the first and last request time and the request count for each key-owner pair."""
    return (
        categorised_df.filter(non_empty("key_id"))
        .groupBy("key_id", "owner_id")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            count("*").alias("request_count"),
        )
    )


def merge_key_mapping_stats(
    existing_stats: DataFrame, new_stats: DataFrame
) -> DataFrame:
    """Merge two :func:`key_sightings` results into the stats for their combined requests."""
    return (
        existing_stats.unionByName(new_stats)
        .groupBy("key_id", "owner_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            _sum_request_count(),
        )
    )


def owner_access_summary(counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count classified requests per owner, UTC day and kind, resolving null owners by API key.

    A request counts once for every mapping row of its key, so totals can exceed actual traffic.
    For requests that already have an owner, the count is multiplied by the number of mapping rows
    instead of being fanned out by a join.
    """
    classified_df = counts.filter(col("access_kind") != UNCLASSIFIED).select(
        "owner_id", col("utc_dt").alias("dt"), "access_kind", "key_id", "request_count"
    )
    no_key_df = classified_df.filter(~non_empty("key_id"))
    with_key_df = classified_df.filter(non_empty("key_id"))
    pairs_per_key = mapping.groupBy("key_id").agg(count("*").alias("pairs"))
    with_owner_df = lookup_join(
        _drop_null_owners(with_key_df), pairs_per_key, ["key_id"], "left"
    ).withColumn("request_count", col("request_count") * coalesce("pairs", lit(1)))
    null_owner_groups = with_key_df.filter(col("owner_id").isNull()).groupBy(
        "dt", "key_id", "access_kind"
    )
    resolved_df = fan_out_join(
        null_owner_groups.agg(_sum_request_count()), mapping, "key_id", "left"
    )
    return (
        stack([no_key_df, with_owner_df, resolved_df])
        .groupBy("owner_id", "dt", "access_kind")
        .agg(_sum_request_count())
    )


def key_daily_counts(
    counts: DataFrame, kinds: Sequence[str] = KEY_ATTRIBUTED_KINDS
) -> DataFrame:
    """Count requests per local day, key and kind, for the kinds attributed through API keys."""
    with_key_df = counts.filter(col("access_kind").isin(*kinds) & non_empty("key_id"))
    return with_key_df.groupBy("dt", "key_id", "access_kind").agg(_sum_request_count())


def attribute_requests(counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return ``dt, owner_id, access_kind`` with partial ``direct`` and ``attributed`` counts.

    The result has the same days, owners and kinds as :func:`daily_activity` but is not
    deduplicated, which saves a shuffle in reports that only need to know who was active.
    """
    grain = ["dt", "owner_id", "access_kind"]
    direct_df = _drop_null_owners(counts).select(
        *grain, col("request_count").alias("direct")
    )
    attributed_df = fan_out_join(
        key_daily_counts(counts), _drop_null_owners(mapping), "key_id"
    )
    return stack(
        [
            direct_df,
            attributed_df.select(*grain, col("request_count").alias("attributed")),
        ]
    )


def activity_by_source(counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Sum direct and key-attributed requests in separate columns per local day, owner and kind."""
    totals = [
        zeroifnull(F.sum(source)).alias(f"{source}_count")
        for source in ("direct", "attributed")
    ]
    return (
        attribute_requests(counts, mapping)
        .groupBy("dt", "owner_id", "access_kind")
        .agg(*totals)
    )


def daily_activity(counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the non-zero direct and key-attributed request counts per local day, owner and kind.

    Equal counts are deduplicated into one row and different counts get a row each, so the table
    reliably shows who was active, but ``request_count`` does not sum to actual traffic.
    """
    distinct_counts = explode(array_distinct(array("direct_count", "attributed_count")))
    return (
        activity_by_source(counts, mapping)
        .select("dt", "owner_id", "access_kind", distinct_counts.alias("request_count"))
        .filter(col("request_count") > 0)
    )


def reconcile_request_counts(
    counts: DataFrame, summary: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compare the actual request count per kind with the summary and activity table totals."""
    request_count = col("request_count")
    combined_counts = stack(
        [
            counts.select(
                "access_kind",
                request_count,
                when(col("owner_id").isNull(), request_count).alias("ownerless_count"),
            ),
            summary.select("access_kind", request_count.alias("summary_total")),
            activity.select("access_kind", request_count.alias("activity_total")),
        ]
    )
    totals = [F.sum(name).alias(name) for name in combined_counts.columns[1:]]
    return (
        combined_counts.groupBy("access_kind")
        .agg(*totals)
        .fillna(0)
        .withColumn("summary_ratio", col("summary_total") / request_count)
        .withColumn("activity_ratio", col("activity_total") / request_count)
    )
