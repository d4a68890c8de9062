"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

AMOUNT_SCALE = 10
AMOUNT_TYPE = f"decimal(38,{AMOUNT_SCALE})"

# All timestamps are UTC stored as timestamp_ntz, so results do not depend on the session time zone.
ACCESS_LOG = {
    "ts": "timestamp_ntz",
    "path": "string",
    "owner_id": "string",
    "key_id": "string",
    "body": "string",
    "acc_id": "string",
    "method": "string",
    "query": "string",
    "elapsed": "string",
    "correspondent": "string",
    "env": "string",
    "log_date": "date",
}
LOG_LINES = {"file_key": "string", "line_no": "bigint", "line": "string"}
INGEST_CHECKPOINT = {"ts": "timestamp_ntz", "partition_date": "date"}
BAR_RESPONSES = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "asof_date": "date",
    "http_status": "int",
    "payload": "string",
}
BARS = {
    "asof_date": "date",
    "symbol": "string",
    "open_price": AMOUNT_TYPE,
    "high_price": AMOUNT_TYPE,
    "low_price": AMOUNT_TYPE,
    "close_price": AMOUNT_TYPE,
    "volume": AMOUNT_TYPE,
}
DAILY_BALANCES = {"account_id": "string", "asof_date": "date", "equity": AMOUNT_TYPE}
ACCOUNTS = {
    "account_id": "string",
    "account_number": "bigint",
    "correspondent": "string",
    "status": "string",
    "margin_enabled": "boolean",
    "created_at": "timestamp_ntz",
    "remark": "string",
}
ACCOUNT_OWNERS = {"account_id": "string", "owner_id": "string"}
ACCESS_KEYS = {
    "key_id": "string",
    "account_id": "string",
    "created_at": "timestamp_ntz",
    "revoked_at": "timestamp_ntz",
}
PORTAL_USERS = {
    "user_id": "string",
    "email": "string",
    "full_name": "string",
    "user_role": "string",
    "created_at": "timestamp_ntz",
    "remark": "string",
}
USER_CORRESPONDENTS = {"user_id": "string", "correspondent": "string"}

INPUT_TABLES = {
    "access_log": ACCESS_LOG,
    "log_lines": LOG_LINES,
    "ingest_checkpoint": INGEST_CHECKPOINT,
    "bar_responses": BAR_RESPONSES,
    "stored_bars": BARS,
    "daily_balances": DAILY_BALANCES,
    "accounts": ACCOUNTS,
    "account_owners": ACCOUNT_OWNERS,
    "access_keys": ACCESS_KEYS,
    "portal_users": PORTAL_USERS,
    "user_correspondents": USER_CORRESPONDENTS,
    # Next-day snapshots of the account tables.
    "accounts_next": ACCOUNTS,
    "account_owners_next": ACCOUNT_OWNERS,
    "access_keys_next": ACCESS_KEYS,
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame the optimiser recognises as empty, so it can eliminate joins against it."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def require_columns(df: DataFrame, schema: Columns, table_name: str) -> None:
    """Raise ``SchemaMismatchError`` unless ``df`` has every required column with the exact type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in schema.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
