"""Schemas and storage layouts for all warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.operators.active_users import REPORT_COLUMNS
from tallyhouse.operators.events import REQUEST_FIELDS
from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import TableSpec

# Per-partition compaction threshold for tables that are read back on every batch.
_READ_BACK_MAX_PIECES = 64
# Tables looked up by API key are hash-partitioned on it. Existing tables depend on this count.
KEY_BUCKETS = 32


def with_key_bucket(rows: DataFrame) -> DataFrame:
    """Add the ``bucket`` partition column for tables that are looked up by ``key_id``."""
    return rows.withColumn(
        "bucket", pmod(xxhash64("key_id"), lit(KEY_BUCKETS)).cast("int")
    )


_DAILY_COUNTS_SCHEMA = {
    "dt": "date",
    "owner_id": "string",
    "access_kind": "string",
    "request_count": "bigint",
}
_FILE_ERRORS_SCHEMA = {
    "file_key": "string",
    "partition_date": "date",
    "line_count": "bigint",
    "bad_lines": "bigint",
    "first_bad_line": "bigint",
    "first_error": "string",
}
_BARS_WITH_LINEAGE_SCHEMA = schemas.BARS | {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
}

# Log ingestion. Partitioned by folder date, not event date, because a folder can contain events
# from any day. Within a date, ``load`` separates the daily load, its replay and streaming batches.
HTTP_LOG = TableSpec(
    "http_log",
    {
        "file_key": "string",
        "line_no": "bigint",
        "partition_date": "date",
        "ts": "timestamp_ntz",
        **dict.fromkeys(REQUEST_FIELDS, "string"),
        "load": "string",
    },
    partition_by=("partition_date", "load"),
)
REJECTED_FILES = TableSpec(
    "rejected_files",
    _FILE_ERRORS_SCHEMA | {"load": "string"},
    partition_by=("partition_date", "load"),
)
FILE_SUMMARIES = TableSpec(
    "file_summaries",
    REJECTED_FILES.columns | {"latest_ts": "timestamp_ntz"},
    partition_by=("partition_date", "load"),
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    schemas.LOG_LINES | {"error": "string", "partition_date": "date"},
    partition_by=("partition_date",),
)
RAW_EVENTS = TableSpec(
    "raw_events",
    {
        "file_key": "string",
        "line_no": "bigint",
        "ts": "timestamp_ntz",
        "kind": "string",
        "doc": "string",
    },
)
RAW_REJECTS = TableSpec("raw_rejects", _FILE_ERRORS_SCHEMA)
INGEST_CHECKPOINT = TableSpec(
    "ingest_checkpoint",
    schemas.INGEST_CHECKPOINT,
    batched=True,
    max_pieces=_READ_BACK_MAX_PIECES,
)

# Usage. ``dt`` is the UTC date in the categorised table and the counts derived directly from it,
# and the local date in all tables that measure activity.
CATEGORISED = TableSpec(
    "categorised",
    {
        "ts": "timestamp_ntz",
        "path": "string",
        "owner_id": "string",
        "key_id": "string",
        "access_kind": "string",
        "dt": "date",
    },
    partition_by=("dt",),
    batched=True,
)
DAILY_COUNTS = TableSpec("daily_counts", _DAILY_COUNTS_SCHEMA, partition_by=("dt",))
REQUEST_COUNTS = TableSpec(
    "request_counts",
    _DAILY_COUNTS_SCHEMA | {"key_id": "string", "utc_dt": "date"},
    partition_by=("dt",),
    batched=True,
)
KEY_MAPPING = TableSpec(
    "key_mapping",
    {"key_id": "string", "owner_id": "string"},
    batched=True,
    max_pieces=_READ_BACK_MAX_PIECES,
)
KEY_DAYS = TableSpec(
    "key_days",
    {"key_id": "string", "dt": "date", "bucket": "int"},
    partition_by=("bucket",),
    sort_by=("key_id",),
    batched=True,
    max_pieces=_READ_BACK_MAX_PIECES,
)
KEY_SIGHTINGS = TableSpec(
    "key_sightings",
    {
        "key_id": "string",
        "owner_id": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "request_count": "bigint",
        "bucket": "int",
    },
    partition_by=("bucket",),
)
OWNER_ACCESS_SUMMARY = TableSpec(
    "owner_access_summary",
    {
        "owner_id": "string",
        "dt": "date",
        "access_kind": "string",
        "request_count": "bigint",
    },
    sort_by=("dt",),
)
ACTIVITY = TableSpec("activity", _DAILY_COUNTS_SCHEMA, partition_by=("dt",))

# Reports and sketches: at most one or two rows per day.
ROLLING_ACTIVE_USERS = TableSpec(
    "rolling_active_users", {"dt": "date", "active_users": "bigint"}
)
DAILY_ACTIVE_BY_KIND = TableSpec(
    "daily_active_by_kind", {"dt": "date", **dict.fromkeys(REPORT_COLUMNS, "bigint")}
)
WEEKLY_ACTIVE_VS_FUNDED = TableSpec(
    "weekly_active_vs_funded",
    {
        "dt": "date",
        "activity_active": "bigint",
        "db_active": "bigint",
        "total_active": "bigint",
    },
)
DAILY_OWNER_SKETCHES = TableSpec(
    "daily_owner_sketches", {"dt": "date", "sketch": "binary"}
)
WEEKLY_OWNER_SKETCHES = TableSpec(
    "weekly_owner_sketches", {"dt": "date", "side": "string", "sketch": "binary"}
)
SEGMENT_PROFILES = TableSpec(
    "segment_profiles",
    {"segment": "int", "owner_count": "bigint", "mean_profile": "map<string,double>"},
)

# Market data. ``response_id`` and ``fetched_at`` are null for bars imported from other sources.
DAILY_BARS = TableSpec(
    "daily_bars",
    _BARS_WITH_LINEAGE_SCHEMA,
    partition_by=("asof_date",),
    sort_by=("symbol",),
    batched=True,
    max_pieces=_READ_BACK_MAX_PIECES,
)
LATEST_BARS = TableSpec(
    "latest_bars",
    _BARS_WITH_LINEAGE_SCHEMA,
    partition_by=("asof_date",),
    sort_by=("symbol",),
)
REJECTED_RESPONSES = TableSpec(
    "rejected_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "asof_date": "date",
        "outcome": "string",
    },
    partition_by=("asof_date",),
    batched=True,
    max_pieces=_READ_BACK_MAX_PIECES,
)
DATA_VERSION = TableSpec("data_version", {"loaded_asof": "timestamp"})

# Tables written only by streaming jobs.
UNIQUE_REQUESTS = TableSpec(
    "unique_requests",
    schemas.ACCESS_LOG | {"request_id": "binary", "dt": "date"},
    partition_by=("dt",),
    batched=True,
    max_pieces=_READ_BACK_MAX_PIECES,
)
OWNER_DAYS = TableSpec(
    "owner_days",
    {"dt": "date", "owner_id": "string", "is_direct": "boolean"},
    partition_by=("dt",),
    batched=True,
    max_pieces=_READ_BACK_MAX_PIECES,
)
DAILY_ACTIVE_USERS = TableSpec(
    "daily_active_users",
    {"dt": "date", "active_users": "bigint", "key_only_users": "bigint"},
)
KEY_FIRST_USES = TableSpec(
    "key_first_uses",
    {
        "key_id": "string",
        "owner_id": "string",
        "first_seen": "timestamp_ntz",
        "bucket": "int",
    },
    partition_by=("bucket",),
    sort_by=("key_id",),
)
SHARED_KEY_ALERTS = TableSpec(
    "shared_key_alerts",
    {
        "key_id": "string",
        "owner_count": "bigint",
        "first_owner": "string",
        "second_owner": "string",
        "shared_since": "timestamp_ntz",
        "bucket": "int",
    },
    partition_by=("bucket",),
)
RATE_ALERTS = TableSpec(
    "rate_alerts",
    {
        "key_id": "string",
        "minute_start": "timestamp_ntz",
        "request_count": "bigint",
        "dt": "date",
    },
    partition_by=("dt",),
)
