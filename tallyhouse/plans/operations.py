"""Operational reports on classification rules, API traffic, latency and ingestion batches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import attribution, latency, rule_audit, sessions, traffic
from tallyhouse.operators.categorise import categorise_recent
from tallyhouse.plans.shared import (
    REPORT_DATE,
    read_categorised,
    read_counts,
    read_requests,
)
from tallyhouse.scratch import materialise


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how traffic would shift between access kinds under a different rule set."""
    return rule_audit.compare_rule_sets(read_requests(spark, data_dir))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and first matches per pattern to find unused, shadowed or overly broad rules."""
    return rule_audit.rule_hit_counts(read_requests(spark, data_dir))


def top_unclassified_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest routes that match no pattern, as candidates for new rules."""
    return rule_audit.top_unclassified_routes(read_requests(spark, data_dir))


def audit_key_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key extractions from request bodies that succeed, fail or overwrite a logged key."""
    return rule_audit.audit_key_recovery(read_requests(spark, data_dir))


def reconcile_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overcounting in the summary tables caused by key attribution, per access kind."""
    counts = read_counts(spark, data_dir)
    mapping = attribution.key_mapping(counts)
    summary = attribution.owner_access_summary(counts, mapping)
    return attribution.reconcile_request_counts(
        counts, summary, attribution.daily_activity(counts, mapping)
    )


def report_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and duplicate requests per batch, and those a high-water mark would miss."""
    return traffic.late_requests(read_requests(spark, data_dir))


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2022, 3, 1),
    today: date = REPORT_DATE,
) -> DataFrame:
    """Compare traffic per kind with a same-weekday baseline for complete days from ``since``."""
    return traffic.detect_anomalies(
        read_categorised(spark, data_dir), since, today - timedelta(days=1)
    )


def monthly_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, distinct owners and distinct keys by month and kind, with all subtotals."""
    return traffic.monthly_totals(categorise_recent(read_requests(spark, data_dir)))


def top_owners_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten owners by request count per week and kind, with their traffic share."""
    owner_counts = traffic.weekly_owner_counts(read_categorised(spark, data_dir))
    return traffic.top_owners(materialise(owner_counts))


def owner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each owner's requests using a 30-minute inactivity gap."""
    return sessions.owner_sessions(read_requests(spark, data_dir))


def route_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per route and method."""
    return latency.route_percentiles(read_requests(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per day and access kind."""
    return latency.estimated_daily_percentiles(read_requests(spark, data_dir))
