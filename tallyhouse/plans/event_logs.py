"""Parse and audit event files whose raw lines are stored in the ``log_lines`` table.

To load the gzip files themselves, see :mod:`tallyhouse.jobs.ingest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyhouse.jobs import ingest, tables
from tallyhouse.operators import correspondents, events, log_audit
from tallyhouse.scratch import materialise
from tallyhouse.sources.inputs import read_input, ensure_parallelism
from tallyhouse.sources.warehouse import Warehouse


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "log_lines"))


def _read_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from date partitions after the checkpoint, excluding the latest partition."""
    day = events.folder_date()
    latest = read_input(spark, data_dir, "log_lines").agg(F.max(day)).scalar()
    checkpoint = (
        read_input(spark, data_dir, "ingest_checkpoint")
        .agg(F.max("partition_date"))
        .scalar()
    )
    return _read_lines(spark, data_dir).filter(
        (day < latest) & coalesce(day > checkpoint, lit(True))
    )


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line into a timestamp, kind and compact JSON, or a parse error."""
    return events.typed_events(_read_lines(spark, data_dir))


def quarantine_bad_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage events from valid files, and return the files rejected for a malformed line."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.stage_events(warehouse, _read_lines(spark, data_dir))
    return warehouse.read(tables.RAW_REJECTS)


def flatten_http_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all events from valid files into requests, with no path or partition filter."""
    parsed = materialise(
        events.parse_for_staging(_read_lines(spark, data_dir), path_filter=None)
    )
    return events.flatten_requests(events.filter_valid_files(parsed))


def repeated_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under another name, whose requests are loaded twice."""
    return log_audit.find_duplicate_files(read_input(spark, data_dir, "log_lines"))


def profile_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in each day's events to detect schema drift."""
    return log_audit.profile_json_fields(
        materialise(log_audit.json_field_counts(_read_lines(spark, data_dir)))
    )


def correspondent_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily broker API usage per correspondent for requests pending ingestion."""
    parsed = materialise(events.parse_for_staging(_read_pending_lines(spark, data_dir)))
    return correspondents.daily_usage(
        events.flatten_requests(events.filter_valid_files(parsed))
    )
