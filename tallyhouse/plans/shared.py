"""Defaults and input helpers shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs import tables
from tallyhouse.operators import attribution
from tallyhouse.operators.categorise import categorise_history
from tallyhouse.scratch import materialise
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import Warehouse

# Default as-of date for reports, fixed so that results are reproducible.
REPORT_DATE = date(2022, 6, 1)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log."""
    return read_input(spark, data_dir, "access_log")


def read_categorised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests that have an owner or API key and categorise them by path prefix."""
    return categorise_history(read_requests(spark, data_dir))


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise categorised request counts per day, owner, key and kind in a single pass."""
    return materialise(attribution.request_counts(read_categorised(spark, data_dir)))


def read_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return direct and key-attributed owner activity by local day and kind, with duplicates.

    Reads the stored table if ``warehouse_dir`` is given; otherwise derives activity from the log.
    """
    if warehouse_dir is not None:
        return Warehouse(spark, warehouse_dir).read(tables.ACTIVITY)
    counts = read_counts(spark, data_dir)
    return attribution.attribute_requests(counts, attribution.key_mapping(counts))


def requests_as_of(requests: DataFrame, as_of_date: date) -> DataFrame:
    """Return the requests logged on or before ``as_of_date``."""
    return requests.filter(col("log_date") <= as_of_date)


def split_into_batches(
    requests: DataFrame, end_dates: Sequence[date]
) -> dict[str, DataFrame]:
    """Split the log into labelled batches at inclusive ``end_dates``, each row in exactly one."""
    log_date = col("log_date")
    batches = {}
    for end_date in end_dates:
        batches[f"through-{end_date}"] = requests.filter(log_date <= end_date)
        requests = requests.filter(log_date > end_date)
    return batches | {"rest": requests}
