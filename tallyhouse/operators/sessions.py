"""Group each owner's requests into sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lit, when

from tallyhouse.functions.dates import epoch_micros, time_bucket_start
from tallyhouse.functions.text import non_empty


def owner_sessions(
    requests: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per session; inactivity of ``gap`` or longer starts a new session.

    Requests are grouped into time buckets of width ``gap``, so a bucket never spans two sessions.
    Sessionisation then runs on the buckets, which limits even the busiest owner to one row per
    ``gap`` and avoids sorting individual requests.
    """
    bucketed_requests = requests.filter(
        col("ts").isNotNull() & non_empty("owner_id")
    ).withColumn("slice", time_bucket_start(epoch_micros(), gap))
    owner_window = Window.partitionBy("owner_id").orderBy("slice")
    continues_session = col("first_ts") - lag("last_ts").over(owner_window) < lit(gap)
    bucket_sessions = (
        bucketed_requests.groupBy("owner_id", "slice")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn(
            "opens_at", when(continues_session, None).otherwise(col("first_ts"))
        )
        .select(
            "owner_id",
            "slice",
            F.max("opens_at").over(owner_window).alias("started_at"),
        )
    )
    return (
        bucketed_requests.groupBy("owner_id", "slice", "path")
        .agg(F.max("ts").alias("last_ts"), count("*").alias("requests"))
        .join(bucket_sessions, ["owner_id", "slice"])
        .groupBy("owner_id", "started_at")
        .agg(
            F.max("last_ts").alias("ended_at"),
            F.sum("requests").alias("request_count"),
            count_distinct("path").alias("path_count"),
        )
    )
