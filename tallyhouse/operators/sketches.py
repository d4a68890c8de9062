"""Estimates from mergeable sketches whose size is independent of owner or key cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.functions.rules import API_KINDS
from tallyhouse.functions.text import non_empty
from tallyhouse.operators.active_users import (
    filter_completed_weeks,
    filter_completed_days,
)
from tallyhouse.operators.joins import stack

# 2^15 HyperLogLog registers: at most 32 KiB per sketch and a standard error of 0.6 percent.
HLL_PRECISION = 15
# A frequent-items sketch that tracks k items has an error below 3.5 / k of the total count.
TRACKED_PER_HEAVY_KEY = 16
MERGE_GROUPS = 256


def _owner_sketch() -> Column:
    # Hash the IDs first because the sketch ignores '', which counts as an owner here.
    owner_hash = when(col("owner_id").isNotNull(), xxhash64("owner_id"))
    return hll_sketch_agg(owner_hash, HLL_PRECISION).alias("sketch")


def _estimate_distinct_owners(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))


def daily_owner_sketches(
    activity: DataFrame, today: date, kinds: Sequence[str] = API_KINDS
) -> DataFrame:
    """Build one HyperLogLog sketch of active owners per completed day."""
    return (
        filter_completed_days(activity, today, kinds).groupBy("dt").agg(_owner_sketch())
    )


def estimate_rolling_users(
    sketches: DataFrame, today: date, days: int = 30
) -> DataFrame:
    """Estimate distinct owners over the trailing ``days`` days for each day before ``today``."""
    window_end = explode(sequence("dt", date_add("dt", days - 1)))
    return (
        sketches.select(window_end.alias("dt"), "sketch")
        .filter(col("dt") < today)
        .groupBy("dt")
        .agg(_estimate_distinct_owners(col("sketch")).alias("active_users"))
    )


def weekly_owner_sketches(
    activity: DataFrame, funded_weeks: DataFrame, today: date
) -> DataFrame:
    """Build one owner sketch per week and ``side`` (``active`` or ``funded``)."""
    segments = {
        "active": filter_completed_weeks(activity, today),
        "funded": funded_weeks,
    }
    owners = stack(
        df.withColumn("side", lit(segment)) for segment, df in segments.items()
    )
    return owners.groupBy("dt", "side").agg(_owner_sketch())


def estimate_active_vs_funded(sketches: DataFrame) -> DataFrame:
    """Estimate weekly counts of active owners, funded owners, and their union and intersection."""
    segment, sketch = col("side"), col("sketch")
    active = col("activity_active")
    funded = col("db_active")
    total = col("total_active")
    overlap = least(greatest(active + funded - total, lit(0)), active, funded)
    return (
        sketches.groupBy("dt")
        .agg(
            _estimate_distinct_owners(when(segment == "active", sketch)).alias(
                "activity_active"
            ),
            _estimate_distinct_owners(when(segment == "funded", sketch)).alias(
                "db_active"
            ),
            _estimate_distinct_owners(sketch).alias("total_active"),
        )
        .withColumn("both_active", overlap)
    )


def heavy_hitter_keys(requests: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find keys with at least ``1 / share_denominator`` of a UTC month's keyed requests.

    The estimation error is below a quarter of that share, so a threshold at three quarters of it
    includes every such key and excludes all keys below half of it. Only sketches are shuffled, and
    they are merged in two stages so that no task receives one from every input split.
    """
    max_items_tracked = TRACKED_PER_HEAVY_KEY * share_denominator
    candidates = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * share_denominator})"
    )
    return (
        requests.filter(col("ts").isNotNull() & non_empty("key_id"))
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(month_start(utc_day()).alias("month_start"), "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("requests"),
        )
        .groupBy("month_start")
        .agg(candidates.alias("candidates"), F.sum("requests").alias("month_requests"))
        .select(
            "month_start",
            inline("candidates").alias("key_id", "request_count"),
            "month_requests",
        )
        .filter(
            col("request_count") * share_denominator >= col("month_requests") * 0.75
        )
    )
