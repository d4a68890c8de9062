"""Exact and approximate response-time percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    floor,
    log1p,
    percentile_approx,
    when,
)

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.requests import elapsed_ms, has_valid_elapsed, normalize_route
from tallyhouse.functions.rules import PATTERN_RULES, Rule, classify
from tallyhouse.operators.joins import null_safe_join

PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
# The rank error of an estimate is at most 1 / SKETCH_ACCURACY of the group's row count.
SKETCH_ACCURACY = 2000
# Each log-scale response-time bucket is about one percent wide.
BUCKETS_PER_LOG_UNIT = 100


def _reaches_percentile(percent: int) -> Column:
    """Check whether the cumulative count ``up_to`` reaches ``percent`` of ``request_count``."""
    return col("up_to") * 100 >= col("request_count") * percent


def _find_percentile_buckets(
    histogram: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return buckets containing a percentile, with the row count of lower buckets as ``below``."""
    group_window = Window.partitionBy(*group_cols)
    lower_bound_checks = [
        col("below") * 100 < col("request_count") * percent for percent in percents
    ]
    contains_percentile = [
        _reaches_percentile(percent) & check
        for percent, check in zip(percents, lower_bound_checks)
    ]
    return (
        histogram.groupBy(*group_cols, "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("up_to", F.sum("rows").over(group_window.orderBy("band")))
        .withColumn("request_count", F.sum("rows").over(group_window))
        .withColumn("below", col("up_to") - col("rows"))
        .filter(array_contains(array(*contains_percentile), True))
        .select(*group_cols, "band", "below", "request_count")
    )


def route_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum response time per route and method.

    To avoid sorting all requests for a route, a histogram identifies the few buckets that contain
    a percentile, and only the distinct values in those buckets are sorted.
    """
    group_cols = ["route", "method"]
    percentiles = PERCENTILES | {"max_ms": 100}
    histogram = (
        requests.filter(col("path").isNotNull() & has_valid_elapsed())
        .groupBy(normalize_route().alias("route"), "method", elapsed_ms().alias("ms"))
        .agg(count("*").alias("rows"))
        .withColumn("band", floor(log1p("ms") * BUCKETS_PER_LOG_UNIT))
    )
    buckets = _find_percentile_buckets(
        histogram, group_cols, list(percentiles.values())
    )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy("ms")
    return (
        null_safe_join(histogram, buckets, [*group_cols, "band"])
        .withColumn("up_to", col("below") + F.sum("rows").over(bucket_window))
        .groupBy(*group_cols, "request_count")
        .agg(
            *(
                F.min(when(_reaches_percentile(percent), col("ms"))).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def estimated_daily_percentiles(
    requests: DataFrame, rules: Sequence[Rule] = PATTERN_RULES
) -> DataFrame:
    """Estimate latency percentiles per UTC day and access kind with one-pass quantile sketches."""
    fractions = [percent / 100 for percent in PERCENTILES.values()]
    return (
        requests.filter(col("ts").isNotNull() & has_valid_elapsed())
        .groupBy(utc_day().alias("dt"), classify(rules).alias("access_kind"))
        .agg(
            count("*").alias("request_count"),
            percentile_approx(elapsed_ms(), fractions, SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )
