"""Forecast daily requests per access kind as a level times a weekday factor."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    map_keys,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tallyhouse.operators.traffic import kind_calendar, requests_days_ago

LEVEL_DAYS = 28
SEASON_DAYS = 56
# Daily counts are clipped to within this factor of their weekday's median, in either direction.
OUTLIER_FACTOR = 1.5
# Historical request volume at which a kind's own and the pooled weekday factors get equal weight.
MIN_SEASONALITY_REQUESTS = 5000


def _winsorised_history(daily: DataFrame, cutoff: date) -> DataFrame:
    """Return winsorised counts for ``SEASON_DAYS`` before ``cutoff``, from a kind's first day on."""
    first_day = cutoff - timedelta(days=SEASON_DAYS)
    median = F.median("requests").over(Window.partitionBy("access_kind", "weekday"))
    # Widen the bounds to allow for sampling noise, which is relatively large for small counts.
    noise = sqrt(median) + 1
    lower_bound = median / OUTLIER_FACTOR - noise
    upper_bound = median * OUTLIER_FACTOR + noise
    return (
        kind_calendar(
            daily.filter(col("dt") < cutoff), first_day, cutoff - timedelta(days=1)
        )
        .filter(col("dt") >= array_min(map_keys("counts")))
        .select(
            "access_kind",
            weekday("dt").alias("weekday"),
            (datediff(lit(cutoff), "dt") <= LEVEL_DAYS).alias("is_recent"),
            requests_days_ago(0).alias("requests"),
        )
        .withColumn("cleaned", greatest(least("requests", upper_bound), lower_bound))
    )


def _weekday_forecasts(history: DataFrame) -> DataFrame:
    """Compute each kind's ``baseline`` and an array of seven ``forecasts``, starting on Monday."""
    cleaned = col("cleaned")
    is_recent = col("is_recent")
    weekdays = range(7)
    kind_stats = history.groupBy("access_kind").agg(
        (F.sum(when(is_recent, col("requests"))) / LEVEL_DAYS).alias("baseline"),
        avg(when(is_recent, cleaned)).alias("level"),
        F.sum(cleaned).alias("volume"),
        array(
            *(
                try_divide(avg(when(col("weekday") == day, cleaned)), avg(cleaned))
                for day in weekdays
            )
        ).alias("factors"),
    )
    volume = col("volume")
    all_kinds = Window.partitionBy()
    weight = volume / (volume + MIN_SEASONALITY_REQUESTS)
    forecasts = []
    for day in weekdays:
        kind_factor = coalesce(col("factors")[day], lit(1.0))
        weighted_mean = try_divide(
            F.sum(kind_factor * volume).over(all_kinds), F.sum(volume).over(all_kinds)
        )
        pooled_factor = coalesce(weighted_mean, lit(1.0))
        forecasts.append(
            col("level") * (weight * kind_factor + (1 - weight) * pooled_factor)
        )
    return kind_stats.select(
        "access_kind", "baseline", array(*forecasts).alias("forecasts")
    )


def forecast_requests(
    daily: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return each known kind's actuals, baseline and forecast for ``horizon_days`` from ``cutoff``.

    ``daily`` holds request counts per ``dt`` and kind. The baseline is the simple mean of the last
    four weeks. Both the baseline and the forecast use only data from before the cutoff.
    """
    return (
        kind_calendar(daily, cutoff, cutoff + timedelta(days=horizon_days - 1))
        .join(_weekday_forecasts(_winsorised_history(daily, cutoff)), "access_kind")
        .select(
            "dt",
            "access_kind",
            requests_days_ago(0).alias("request_count"),
            "baseline",
            F.round(col("forecasts")[weekday("dt")], 4).alias("forecast"),
        )
    )
