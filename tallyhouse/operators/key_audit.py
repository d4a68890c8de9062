"""Check the API keys in the log against the keys that were issued."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lag, lit, row_number, when

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.requests import extract_api_key
from tallyhouse.functions.text import non_empty
from tallyhouse.operators.funding import distinct_account_owners
from tallyhouse.scratch import materialise


def summarise_key_usage(requests: DataFrame) -> DataFrame:
    """Return the request count and latest request time per logged key and owner."""
    return requests.groupBy("key_id", "owner_id").agg(
        count("*").alias("requests"), F.max("ts").alias("last_seen")
    )


def revoked_key_users(key_usage: DataFrame, access_keys: DataFrame) -> DataFrame:
    """Return the owners in :func:`summarise_key_usage` output who used a key after revocation."""
    return (
        key_usage.filter(non_empty("owner_id"))
        .join(access_keys, "key_id")
        .filter(col("last_seen") > col("revoked_at"))
        .select("owner_id")
        .distinct()
    )


def _suspect_keys(
    key_usage: DataFrame, access_keys: DataFrame, account_owners: DataFrame
) -> DataFrame:
    issued_keys = access_keys.withColumn("is_issued", lit(True))
    authorised_owners = distinct_account_owners(account_owners).withColumn(
        "is_entitled", lit(True)
    )
    is_unauthorised = (
        col("is_issued") & non_empty("owner_id") & col("is_entitled").isNull()
    )
    return (
        key_usage.filter(non_empty("key_id"))
        .join(issued_keys, "key_id", "left")
        .join(authorised_owners, ["account_id", "owner_id"], "left")
        .fillna({"is_issued": False})
        .groupBy("key_id", "is_issued", "revoked_at")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum(when(is_unauthorised, col("requests")).otherwise(0)).alias(
                "foreign_requests"
            ),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(
            ~col("is_issued")
            | (col("foreign_requests") > 0)
            | (col("last_seen") > col("revoked_at"))
        )
    )


def audit_key_use(
    requests: DataFrame, access_keys: DataFrame, account_owners: DataFrame
) -> DataFrame:
    """Find keys that were never issued, used after revocation, or used by an unauthorised owner.

    Suspect keys are identified from per-key totals and materialised so that Spark knows their
    size. Individual requests are joined only to that small set to count use after revocation.
    """
    suspect_keys = materialise(
        _suspect_keys(summarise_key_usage(requests), access_keys, account_owners)
    )
    after_revocation = (
        requests.filter(non_empty("key_id"))
        .join(suspect_keys.select("key_id", "revoked_at"), "key_id")
        .filter(col("ts") > col("revoked_at"))
        .groupBy("key_id")
        .agg(count("*").alias("revoked_requests"))
    )
    return (
        suspect_keys.join(after_revocation, "key_id", "left")
        .fillna({"revoked_requests": 0})
        .select(
            "key_id",
            "is_issued",
            "request_count",
            "revoked_requests",
            "foreign_requests",
        )
    )


def unused_keys(
    requests: DataFrame, access_keys: DataFrame, today: date, idle_days: int = 30
) -> DataFrame:
    """Return unrevoked keys older than ``idle_days`` days with no requests in that period.

    A key counts as used if it was logged or recovered from a request body. Timestamps on or after
    ``today`` come from clock skew or an incomplete day and are ignored.
    """
    cutoff_date = today - timedelta(days=idle_days)
    last_uses = (
        requests.filter(utc_day() < today)
        .select("ts", explode(array("key_id", extract_api_key())).alias("key_id"))
        .groupBy("key_id")
        .agg(F.max("ts").alias("last_used"))
    )
    return (
        access_keys.filter(
            col("revoked_at").isNull() & (utc_day("created_at") < cutoff_date)
        )
        .join(last_uses, "key_id", "left")
        .filter(col("last_used").isNull() | (utc_day("last_used") < cutoff_date))
        .drop("revoked_at")
    )


def shared_keys(first_uses: DataFrame) -> DataFrame:
    """Return keys with multiple owners, along with their first two owners.

    ``first_uses`` must have the columns ``key_id, owner_id, first_seen``.
    """
    owners = first_uses.groupBy("key_id", "owner_id").agg(
        F.min("first_seen").alias("first_seen")
    )
    key_window = Window.partitionBy("key_id").orderBy("first_seen", "owner_id")
    second_owners = (
        owners.withColumn("place", row_number().over(key_window))
        .filter(col("place") <= 2)
        .withColumn("first_owner", lag("owner_id").over(key_window))
        .filter(col("first_owner").isNotNull())
    )
    return (
        owners.groupBy("key_id")
        .agg(count("first_seen").alias("owner_count"))
        .join(second_owners, "key_id")
        .select(
            "key_id",
            "owner_count",
            "first_owner",
            col("owner_id").alias("second_owner"),
            col("first_seen").alias("shared_since"),
        )
    )
