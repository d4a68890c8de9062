"""Reports on API keys and on owners linked by shared keys and accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import identity, key_audit, key_timelines, sketches
from tallyhouse.plans.shared import (
    REPORT_DATE,
    read_activity,
    read_categorised,
    read_requests,
)
from tallyhouse.scratch import materialise
from tallyhouse.sources.inputs import read_input


def _materialise_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(key_audit.summarise_key_usage(read_requests(spark, data_dir)))


def key_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each key's history of observed owners as validity intervals."""
    return key_timelines.owner_history(read_requests(spark, data_dir))


def attribute_to_latest_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ownerless request to the owner last seen on its key, without join fan-out."""
    return key_timelines.attribute_to_latest_owner(read_categorised(spark, data_dir))


def key_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each key's peak 60-second window, for setting and checking rate limits."""
    return key_timelines.rate_peaks(read_requests(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keys (at least 0.1% of a month's requests), with estimated counts."""
    return sketches.heavy_hitter_keys(read_requests(spark, data_dir))


def audit_key_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged keys that are unknown, used after revocation, or used by a non-owner."""
    return key_audit.audit_key_use(
        read_requests(spark, data_dir),
        read_input(spark, data_dir, "access_keys"),
        read_input(spark, data_dir, "account_owners"),
    )


def unused_keys(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Find valid keys that have not been used for 30 days and could be revoked."""
    access_keys = read_input(spark, data_dir, "access_keys")
    return key_audit.unused_keys(read_requests(spark, data_dir), access_keys, today)


def owner_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of registered owner ids, which inflate user counts."""
    account_owners = read_input(spark, data_dir, "account_owners")
    return identity.owner_id_variants(read_requests(spark, data_dir), account_owners)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into connected components linked by shared keys and joint accounts."""
    account_owners = read_input(spark, data_dir, "account_owners")
    return identity.identity_clusters(
        _materialise_key_usage(spark, data_dir), account_owners
    )


def weekly_active_clusters(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    stored_in: str | None = None,
) -> DataFrame:
    """Count weekly active owners and the distinct identity clusters they belong to."""
    return identity.weekly_active_clusters(
        read_activity(spark, data_dir, stored_in),
        _materialise_key_usage(spark, data_dir),
        read_input(spark, data_dir, "account_owners"),
        today,
    )


def revoked_key_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners connected to a user of a revoked key, with their distance in hops."""
    return identity.revoked_key_exposure(
        _materialise_key_usage(spark, data_dir),
        read_input(spark, data_dir, "access_keys"),
        read_input(spark, data_dir, "account_owners"),
    )
