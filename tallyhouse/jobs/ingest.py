"""Load gzip event files into the request table, one date folder at a time."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.jobs import tables
from tallyhouse.operators import events, log_audit
from tallyhouse.operators.events import BROKER_API_FILTER
from tallyhouse.operators.joins import stack
from tallyhouse.scratch import materialise, staged
from tallyhouse.sources.event_files import EventFiles
from tallyhouse.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

DAILY_LOAD = "daily"
REPLAY_LOAD = "replay"
DAYS_PER_STEP = 31


@dataclass(frozen=True)
class IngestProgress:
    """The latest folder date loaded by a run, and the latest event time in its valid files."""

    partition_date: date
    latest_ts: datetime | None


def read_stored_requests(warehouse: Warehouse) -> DataFrame:
    """Read the request table without its lineage columns."""
    return warehouse.read(tables.HTTP_LOG).drop("file_key", "line_no", "load")


def read_replayed_requests(warehouse: Warehouse) -> DataFrame:
    """Read the requests recovered from rejected files, with their ``file_key`` and ``line_no``."""
    return (
        warehouse.read(tables.HTTP_LOG).filter(col("load") == REPLAY_LOAD).drop("load")
    )


def get_last_loaded_date(warehouse: Warehouse) -> date | None:
    """Return the latest folder date loaded by a completed run, if any."""
    return (
        warehouse.read(tables.INGEST_CHECKPOINT).agg(F.max("partition_date")).first()[0]
    )


def _overwrite_load_partitions(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, load: str
) -> None:
    warehouse.open(spec).overwrite_partitions(rows.withColumn("load", lit(load)))


def _latest_valid_event_ts() -> Column:
    return F.max(when(col("bad_lines") == 0, col("latest_ts")))


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    load: str,
    path_filter: str | None = BROKER_API_FILTER,
) -> datetime | None:
    """Write the requests from the valid files in ``lines``, and record the rejected files.

    File summaries are written last. Rerunning with the same ``load`` name overwrites the previous
    output. Returns the latest event time in the valid files, regardless of ``path_filter``.
    """
    with (
        staged(events.parse_for_staging(lines, path_filter)) as parsed,
        staged(events.file_summaries(parsed)) as summaries,
    ):
        valid_events = events.filter_valid_files(parsed, summaries)
        requests = events.flatten_requests(valid_events, "file_key", "line_no")
        rejects = events.rejected_files(summaries)
        results = run_concurrently(
            warehouse.spark,
            {
                "requests": lambda: _overwrite_load_partitions(
                    warehouse, tables.HTTP_LOG, requests, load
                ),
                "rejects": lambda: _overwrite_load_partitions(
                    warehouse, tables.REJECTED_FILES, rejects, load
                ),
                "latest_ts": lambda: summaries.agg(_latest_valid_event_ts()).first()[0],
            },
        )
        _overwrite_load_partitions(warehouse, tables.FILE_SUMMARIES, summaries, load)
    return results["latest_ts"]


def load_pending_days(
    warehouse: Warehouse,
    log_root: str,
    path_filter: str | None = BROKER_API_FILTER,
    days_per_step: int = DAYS_PER_STEP,
) -> IngestProgress | None:
    """Load the closed date folders after the checkpoint, without advancing it.

    Progress is tracked by folder date, so a future-dated event cannot cause a day to be skipped.
    A backlog is loaded in batches, and a restart skips folders whose files all have a summary.
    Returns ``None`` if no folders are pending.
    """
    warehouse.keep(tables.HTTP_LOG, "ingest")
    files = EventFiles(warehouse.spark, log_root)
    summaries = warehouse.open(tables.FILE_SUMMARIES)
    days = files.closed_days(after=get_last_loaded_date(warehouse))
    if not days:
        log.info("no closed folder is pending under %s", log_root)
        return None
    summaries_by_day = summaries.read_partitions(days).groupBy("partition_date")
    loaded_days = {
        day: latest_ts
        for day, count, latest_ts in summaries_by_day.agg(
            F.count("*"), _latest_valid_event_ts()
        ).collect()
        if count == len(files.sizes(day))
    }
    timestamps = list(loaded_days.values())
    for batch in batched(
        (day for day in days if day not in loaded_days), days_per_step
    ):
        log.info("loading %d folders, %s to %s", len(batch), batch[0], batch[-1])
        timestamps.append(
            load_lines(warehouse, files.lines(batch), DAILY_LOAD, path_filter)
        )
    return IngestProgress(days[-1], max(filter(None, timestamps), default=None))


def advance_checkpoint(warehouse: Warehouse, progress: IngestProgress) -> None:
    """Record that all folders up to ``progress`` are loaded."""
    checkpoint_df = warehouse.spark.sql("SELECT 1").select(
        timestamp_literal(progress.latest_ts).alias("ts"),
        lit(progress.partition_date).alias("partition_date"),
    )
    warehouse.open(tables.INGEST_CHECKPOINT).append(
        checkpoint_df, f"through-{progress.partition_date}"
    )


def ingest_logs(
    warehouse: Warehouse, log_root: str, path_filter: str | None = BROKER_API_FILTER
) -> IngestProgress | None:
    """Load the pending folders and then advance the checkpoint.

    Only requests whose path contains ``path_filter`` are kept; ``None`` keeps every event. An
    interrupted run leaves the checkpoint unchanged, so the next run retries the same days.
    """
    progress = load_pending_days(warehouse, log_root, path_filter)
    if progress is not None:
        advance_checkpoint(warehouse, progress)
    return progress


def get_folder_status(warehouse: Warehouse, log_root: str) -> DataFrame:
    """Return each date folder's file count and status: loaded, pending or held back."""
    files = EventFiles(warehouse.spark, log_root).files()
    return log_audit.folder_status(files, get_last_loaded_date(warehouse))


def reconcile_objects(warehouse: Warehouse, log_root: str) -> DataFrame:
    """Return the ingestion status of every object under ``log_root``, to verify none was missed."""
    return log_audit.reconcile_objects(
        materialise(EventFiles(warehouse.spark, log_root).files()),
        warehouse.read(tables.FILE_SUMMARIES),
        warehouse.read(tables.HTTP_LOG),
        get_last_loaded_date(warehouse),
    )


def get_run_history(warehouse: Warehouse) -> DataFrame:
    """Return each completed run's latest folder date, latest event time and request count."""
    day = col("partition_date")
    runs = warehouse.read(tables.INGEST_CHECKPOINT).select(day, "ts", day.alias("run"))
    daily_counts = (
        warehouse.read(tables.HTTP_LOG).groupBy(day).agg(F.count("*").alias("requests"))
    )
    # Assign each folder to the first run that covers it. The window has only 1-2 rows per date.
    return (
        stack([runs, daily_counts])
        .withColumn("run", F.min("run").over(Window.orderBy(day.desc())))
        .filter(col("run").isNotNull() & day.isNotNull())
        .groupBy(col("run").alias("partition_date"))
        .agg(
            F.max("ts").alias("max_ts"),
            zeroifnull(F.sum("requests")).alias("request_count"),
        )
    )


def replay_rejected_files(
    warehouse: Warehouse,
    log_root: str,
    path_filter: str | None = BROKER_API_FILTER,
    since: date | None = None,
) -> None:
    """Load the valid lines of rejected files into the request table, and quarantine the rest.

    ``since`` limits the replay to folders on or after that date. Recovered rows go to separate
    partitions, so a second replay overwrites them without affecting rows from other loads.
    """
    rejects = warehouse.read(tables.REJECTED_FILES)
    if since is not None:
        rejects = rejects.filter(col("partition_date") >= since)
    lines = EventFiles(warehouse.spark, log_root).lines_of(rejects)
    with staged(events.parse_for_staging(lines, path_filter)) as parsed:
        bad_lines = parsed.filter(col("error").isNotNull())
        warehouse.open(tables.QUARANTINED_LINES).overwrite_partitions(
            bad_lines.withColumn("partition_date", events.folder_date())
        )
        recovered = events.flatten_requests(parsed, "file_key", "line_no")
        _overwrite_load_partitions(warehouse, tables.HTTP_LOG, recovered, REPLAY_LOAD)


def stage_events(warehouse: Warehouse, lines: DataFrame) -> None:
    """Parse numbered lines into ``raw_events`` and ``raw_rejects``, overwriting both tables."""
    with staged(events.typed_events(lines)) as parsed:
        summaries = events.file_summaries(parsed.withColumn("has_content", lit(True)))
        valid_events = events.filter_valid_files(parsed)
        rejects = events.rejected_files(summaries)
        run_concurrently(
            warehouse.spark,
            {
                "events": lambda: warehouse.open(tables.RAW_EVENTS).replace(
                    valid_events
                ),
                "rejects": lambda: warehouse.open(tables.RAW_REJECTS).replace(rejects),
            },
        )
