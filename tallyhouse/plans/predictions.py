"""Train models on the request log and return their predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import tables
from tallyhouse.models import (
    forecast,
    kind_suggestions,
    propensity,
    route_templates,
    segments,
)
from tallyhouse.operators.traffic import daily_kind_counts
from tallyhouse.plans.shared import read_categorised, read_requests
from tallyhouse.scratch import materialise, scratch_folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import Warehouse


def _resolve_model_dir(spark: SparkSession, given: str | None) -> str:
    return given or f"{scratch_folder(spark, 'model')}/saved"


def predict_owner_churn(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cut: date = date(2022, 5, 16),
) -> DataFrame:
    """Return each recently active owner's two-week churn probability and actual outcome."""
    requests = read_requests(spark, data_dir)
    return propensity.predict_churn(requests, cut, _resolve_model_dir(spark, model_dir))


def predict_owner_funding(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cut: date = date(2022, 5, 2),
) -> DataFrame:
    """Return each active, unfunded owner's four-week funding probability and actual outcome."""
    return propensity.predict_funding(
        read_requests(spark, data_dir),
        read_input(spark, data_dir, "daily_balances"),
        read_input(spark, data_dir, "account_owners"),
        cut,
        _resolve_model_dir(spark, model_dir),
    )


def segment_owners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster owners into six segments by access kind mix and store segment sizes and centroids."""
    assignments = segments.assign_segments(
        segments.owner_profiles(read_categorised(spark, data_dir))
    )
    warehouse = Warehouse(spark, warehouse_dir)
    segment_profiles = warehouse.replace(
        tables.SEGMENT_PROFILES, segments.describe_segments(assignments)
    )
    return segments.add_centroid_distances(assignments, segment_profiles)


def forecast_daily_requests(
    spark: SparkSession, data_dir: str, cut: date = date(2022, 5, 18)
) -> DataFrame:
    """Return forecast and actual daily requests per kind for the two weeks starting at ``cut``."""
    daily_counts = materialise(daily_kind_counts(read_categorised(spark, data_dir)))
    return forecast.forecast_requests(daily_counts, cut)


def suggest_access_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely access kind for each unclassified path to suggest new rules."""
    return kind_suggestions.suggest_kinds(read_requests(spark, data_dir))


def learn_route_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates from raw paths, with ``*`` for parameters such as IDs and symbols."""
    return route_templates.learn_templates(read_requests(spark, data_dir))
