"""Merge landed market-data responses into the stored bars, and validate and aggregate the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import bars as bar_jobs
from tallyhouse.jobs import tables
from tallyhouse.operators import bar_series, bars
from tallyhouse.scratch import materialise
from tallyhouse.sources.inputs import read_input, ensure_parallelism
from tallyhouse.sources.schemas import BARS
from tallyhouse.sources.warehouse import Warehouse


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "bar_responses"))


def _read_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_bars")


def validate_bar_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each response's outcome and counts of bars and skipped elements; store rejects."""
    validated = materialise(
        bars.judge_responses(_read_responses(spark, data_dir)).drop("bars")
    )
    bar_jobs.record_rejects(Warehouse(spark, warehouse_dir), validated)
    return validated.drop("fetched_at")


def flatten_bar_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into one row per delivered bar version."""
    return bars.delivered_bars(bars.judge_responses(_read_responses(spark, data_dir)))


def load_daily_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all responses, keeping the first version of each bar, and return the bar table."""
    warehouse = Warehouse(spark, warehouse_dir)
    bar_jobs.adopt_bars(warehouse, _read_stored_bars(spark, data_dir))
    bar_jobs.load_responses(warehouse, _read_responses(spark, data_dir))
    warehouse.publish([tables.DAILY_BARS, tables.DATA_VERSION])
    return warehouse.read(tables.DAILY_BARS).select(*BARS)


def upsert_latest_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all responses and return the latest bar per date and symbol."""
    warehouse = Warehouse(spark, warehouse_dir)
    bar_jobs.adopt_latest_bars(warehouse, _read_stored_bars(spark, data_dir))
    bar_jobs.upsert_responses(warehouse, _read_responses(spark, data_dir))
    return warehouse.read(tables.LATEST_BARS).drop("fetched_at")


def ignored_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that the insert-only load retains despite later provider corrections."""
    incoming = materialise(flatten_bar_responses(spark, data_dir))
    stored = bars.without_origin(_read_stored_bars(spark, data_dir))
    loaded = stored.unionByName(bars.absent_bars(incoming, stored))
    return bars.ignored_corrections(loaded, incoming)


def premature_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars fetched before market close that the insert-only load retains permanently."""
    inserted = bars.absent_bars(
        flatten_bar_responses(spark, data_dir), _read_stored_bars(spark, data_dir)
    )
    return bars.fetched_before_close(inserted).select(
        *BARS, "response_id", "fetched_at"
    )


def find_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days per symbol that need a backfill."""
    return bar_series.find_gaps(_read_stored_bars(spark, data_dir))


def audit_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that are incomplete, invalid or duplicated."""
    return bar_series.audit_quality(_read_stored_bars(spark, data_dir))


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weeks starting on Monday, matching the usage reports."""
    return bar_series.weekly_bars(_read_stored_bars(spark, data_dir))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return, 20-bar moving average close and 20-bar volatility."""
    return bar_series.compute_returns(_read_stored_bars(spark, data_dir))
