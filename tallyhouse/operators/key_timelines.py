"""Ownership history and peak request rates for each API key.

A single key can account for a third of all traffic, so no window spans all requests for a key.
Windows are partitioned by key and time bucket (``slice``), and a few rows per bucket carry state
to the next. A smaller ``slice_width`` shrinks the largest task without changing the results.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import (
    epoch_micros,
    timedelta_to_micros,
    time_bucket_start,
)
from tallyhouse.functions.text import empty_to_null, non_empty
from tallyhouse.operators.joins import null_safe_join

TIME_BUCKET_WIDTH = timedelta(hours=1)


def _owner_runs_per_bucket(requests: DataFrame, slice_width: timedelta) -> DataFrame:
    """Return same-owner runs per key and time bucket; a bucket's last run has null ``valid_to``."""
    bucket_window = Window.partitionBy("key_id", "slice").orderBy("ts")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = col("position")
    next_position = coalesce(lead(position).over(bucket_window), col("slice_size") + 1)
    return (
        requests.filter(
            col("ts").isNotNull() & non_empty("key_id") & non_empty("owner_id")
        )
        .groupBy("key_id", "ts")
        .agg(F.min("owner_id").alias("owner_id"))
        .withColumn("slice", time_bucket_start(epoch_micros(), slice_width))
        .withColumns(
            {
                "position": row_number().over(bucket_window),
                "slice_size": count("*").over(full_bucket_window),
                "previous_owner": lag("owner_id").over(bucket_window),
            }
        )
        .filter(~col("owner_id").eqNullSafe(col("previous_owner")))
        .select(
            "key_id",
            "slice",
            "owner_id",
            (position == 1).alias("opens_slice"),
            col("ts").alias("valid_from"),
            lead("ts").over(bucket_window).alias("valid_to"),
            (next_position - position).alias("sightings"),
        )
    )


def owner_history(
    requests: DataFrame, slice_width: timedelta = TIME_BUCKET_WIDTH
) -> DataFrame:
    """Return each key's owner history as contiguous validity intervals.

    If several owners share a timestamp, the smallest ID is used. Only the first and last runs of a
    bucket can merge across buckets, so only those enter the key-wide window partition.
    """
    is_boundary_run = col("opens_slice") | col("valid_to").isNull()
    merge_window = Window.partitionBy("key_id", "lane").orderBy("valid_from")
    continues_run = col("opens_slice") & (
        col("owner_id") == lag("owner_id").over(merge_window)
    )
    return (
        _owner_runs_per_bucket(requests, slice_width)
        .withColumn("lane", when(~is_boundary_run, col("slice")))
        .withColumns(
            {
                "starts_at": when(continues_run, None).otherwise(col("valid_from")),
                "ends_at": coalesce("valid_to", lead("valid_from").over(merge_window)),
            }
        )
        .withColumn("starts_at", F.max("starts_at").over(merge_window))
        .groupBy("key_id", "lane", "starts_at", "owner_id")
        .agg(
            max_by("ends_at", "valid_from").alias("valid_to"),
            F.sum("sightings").alias("sighting_count"),
        )
        .withColumnRenamed("starts_at", "valid_from")
        .select("key_id", "valid_from", "valid_to", "owner_id", "sighting_count")
    )


def attribute_to_latest_owner(
    categorised: DataFrame, slice_width: timedelta = TIME_BUCKET_WIDTH
) -> DataFrame:
    """Attribute each ownerless request to its key's latest owner at or before the request time.

    The as-of join is resolved once per key and timestamp, so duplicate requests are never sorted.
    If several owners share a timestamp, the smallest ID is used.
    """
    keyed_requests = categorised.filter(col("key_id") != "")
    observation = struct(col("ts").alias("owner_seen_at"), "resolved_owner")
    key_timestamps = (
        keyed_requests.groupBy("key_id", "ts")
        .agg(F.min(empty_to_null("owner_id")).alias("resolved_owner"))
        .select(
            "key_id",
            "ts",
            time_bucket_start(epoch_micros(), slice_width).alias("slice"),
            when(col("resolved_owner").isNotNull(), observation).alias("sighting"),
        )
    )
    prior_buckets_window = (
        Window.partitionBy("key_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_owners = (
        key_timestamps.groupBy("key_id", "slice")
        .agg(F.max("sighting").alias("closing"))
        .select(
            "key_id",
            "slice",
            F.max("closing").over(prior_buckets_window).alias("carried"),
        )
    )
    latest_in_bucket = F.max("sighting").over(
        Window.partitionBy("key_id", "slice").orderBy("ts")
    )
    resolved_owners = null_safe_join(
        key_timestamps, prior_owners, ["key_id", "slice"]
    ).select("key_id", "ts", coalesce(latest_in_bucket, "carried").alias("latest"))
    return (
        categorised.filter(~non_empty("owner_id"))
        .join(resolved_owners, ["key_id", "ts"], "left")
        .select(
            "ts",
            "key_id",
            "access_kind",
            "latest.resolved_owner",
            "latest.owner_seen_at",
        )
    )


def rate_peaks(
    requests: DataFrame,
    window: timedelta = timedelta(seconds=60),
    slice_width: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return each key's peak request count in a trailing ``window`` and when it first occurred.

    Requests near the end of a bucket are replicated into the next. Each window count is the
    difference of two running totals, so unlike a sliding sum its cost does not grow with the
    number of rows in the window.
    """
    if window > slice_width:
        raise ValueError("slice_width must be at least as long as the window")
    micros = col("micros")
    requests_at_ts = col("requests")
    source_bucket = time_bucket_start(micros, slice_width)
    overlap_bucket = time_bucket_start(
        micros + timedelta_to_micros(window), slice_width
    )
    bucket_window = Window.partitionBy("key_id", "slice").orderBy(micros)
    expired_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -timedelta_to_micros(window)
    )
    rolling_count = F.sum(requests_at_ts).over(bucket_window) - zeroifnull(
        F.sum(requests_at_ts).over(expired_window)
    )
    peak = F.min(struct((-col("in_window")).alias("negated"), "ts"))
    return (
        requests.filter(col("ts").isNotNull() & non_empty("key_id"))
        .groupBy("key_id", "ts")
        .agg(count("*").alias("requests"))
        .withColumn("micros", epoch_micros())
        .withColumn(
            "slice", explode(array_distinct(array(source_bucket, overlap_bucket)))
        )
        .withColumn("in_window", rolling_count)
        .filter(col("slice") == source_bucket)
        .groupBy("key_id")
        .agg(
            F.sum(requests_at_ts).alias("request_count"),
            F.max("in_window").alias("peak_requests"),
            peak["ts"].alias("peak_at"),
        )
    )
