"""Data quality checks and rollups for the bar table.

Bars are deduplicated before any window function, so a symbol has at most one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.functions.dates import week_start
from tallyhouse.operators.bars import BAR_KEY, NUMBER_MEMBERS, greatest_bars


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between consecutive bars of each symbol.

    A trading day is a day on which any symbol has a bar, so no holiday calendar is needed.
    """
    date_window = Window.orderBy("asof_date")
    # One row per date, so the unpartitioned window and the broadcast below stay small.
    calendar = (
        bars.select("asof_date")
        .distinct()
        .select(
            "asof_date",
            row_number().over(date_window).cast("bigint").alias("day_no"),
            lag("asof_date").over(date_window).alias("day_before"),
            lead("asof_date").over(date_window).alias("day_after"),
        )
    )
    symbol_window = date_window.partitionBy("symbol")
    return (
        bars.select(*BAR_KEY)
        .distinct()
        .join(broadcast(calendar), "asof_date")
        .select(
            "symbol",
            lag("day_after").over(symbol_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(symbol_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter(col("missing_days") > 0)
    )


def audit_quality(bars: DataFrame) -> DataFrame:
    """Count incomplete, invalid and duplicate rows per date, symbol and finding."""
    open_, high, low, close, volume = ohlcv = [col(name) for name in NUMBER_MEMBERS]
    row_count = F.count("*")
    all_equal = F.min(struct(*ohlcv)) == F.max(struct(*ohlcv))
    checks = {
        "missing_number": count_if(greatest(*(column.isNull() for column in ohlcv))),
        "non_positive_price": count_if(least(open_, high, low, close) <= 0),
        "negative_volume": count_if(volume < 0),
        "bad_range": count_if(
            (least(open_, high, close) < low) | (greatest(open_, close) > high)
        ),
        "repeated": when(all_equal & (row_count > 1), row_count),
        "conflicting": when(~all_equal, row_count),
    }
    return (
        bars.groupBy(*BAR_KEY)
        .agg(*(count.alias(name) for name, count in checks.items()))
        .unpivot(BAR_KEY, list(checks), "finding", "row_count")
        .filter(col("row_count") > 0)
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate complete daily bars into one bar per symbol and week, starting on Monday."""
    return (
        greatest_bars(bars.dropna(subset=list(NUMBER_MEMBERS)))
        .groupBy(week_start("asof_date").alias("dt"), "symbol")
        .agg(
            min_by("open_price", "asof_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "asof_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )


def compute_returns(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute daily returns, and the rolling mean close and volatility over ``window_size`` bars.

    Bars without a positive close are dropped. Rolling metrics are null until their window is full.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("asof_date")
    rolling_window = symbol_window.rowsBetween(1 - window_size, Window.currentRow)
    close = col("close_price").cast("double")
    prev_close = lag(close).over(symbol_window)
    row_num = row_number().over(symbol_window)
    mean_close = when(row_num >= window_size, avg(close).over(rolling_window))
    volatility = when(
        row_num > window_size, stddev_samp("daily_return").over(rolling_window)
    )
    return (
        greatest_bars(bars.filter(col("close_price") > 0), ("volume", "close_price"))
        .withColumn("daily_return", (close - prev_close) / prev_close)
        .select(
            *BAR_KEY,
            "daily_return",
            mean_close.alias(f"mean_close_{window_size}"),
            volatility.alias(f"volatility_{window_size}"),
        )
    )
