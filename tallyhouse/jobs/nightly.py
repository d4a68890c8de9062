"""Single entry point for the nightly categorisation and market data jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_concurrently
from tallyhouse.jobs import tables
from tallyhouse.jobs.bars import fetch_and_load, load_responses
from tallyhouse.jobs.categorise import categorise_and_count
from tallyhouse.operators.joins import stack
from tallyhouse.sources.warehouse import Warehouse

JOB_TABLES = {
    "categorise": (tables.CATEGORISED, tables.DAILY_COUNTS),
    "market_data": (tables.DAILY_BARS, tables.DATA_VERSION),
}

_REPORT_ROW_SQL = """
    SELECT :job AS job, :name AS table_name,
           CAST(:rows AS BIGINT) AS row_count, CAST(:added AS BIGINT) AS rows_added
"""


def _run_with_row_counts(
    warehouse: Warehouse, job: str, work: Callable[[], object]
) -> DataFrame:
    counts_before = {
        spec.name: warehouse.open(spec).row_count() for spec in JOB_TABLES[job]
    }
    work()
    counts_after = {
        spec.name: warehouse.open(spec).row_count() for spec in JOB_TABLES[job]
    }
    return stack(
        warehouse.spark.sql(
            _REPORT_ROW_SQL,
            {
                "job": job,
                "name": name,
                "rows": count,
                "added": count - counts_before[name],
            },
        )
        for name, count in counts_after.items()
    )


def run_nightly_jobs(
    warehouse: Warehouse,
    read_requests: Callable[[], DataFrame],
    read_responses: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Categorise requests and load bars concurrently, and report the rows added to each table.

    Each job reads its own input, so even a missing input fails only that job. The other runs to
    completion, and then :class:`tallyhouse.concurrency.StepsFailedError` reports the failed job.
    Without ``read_responses``, the lookback window is fetched from the configured endpoint.
    """

    def run_categorise() -> None:
        categorise_and_count(warehouse, read_requests())

    def run_market_data() -> None:
        if read_responses is None:
            fetch_and_load(warehouse)
        else:
            load_responses(warehouse, read_responses())

    jobs = {"categorise": run_categorise, "market_data": run_market_data}
    steps = {
        job: partial(_run_with_row_counts, warehouse, job, func)
        for job, func in jobs.items()
    }
    return stack(run_concurrently(warehouse.spark, steps).values())
