"""Test that models beat simple baselines on held-out data without leakage from after the cutoff."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.requests import normalize_route
from tallyhouse.functions.rules import PATTERN_RULES, UNCLASSIFIED, classify
from tallyhouse.jobs import tables
from tallyhouse.models import (
    forecast,
    kind_suggestions,
    propensity,
    route_templates,
    segments,
)
from tallyhouse.operators.rule_audit import path_counts
from tallyhouse.operators.traffic import daily_kind_counts
from tallyhouse.plans import predictions
from tallyhouse.plans.shared import read_categorised, read_requests
from tallyhouse.plans.usage_tables_sql import CATEGORISE_FULL
from tallyhouse.sources.inputs import read_input
from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql, assert_rows, connect_duckdb
from tests.support.frames import create_df, create_requests_df

CHURN_FEATURES_SQL = """
    SELECT owner_id, (min(ago) FILTER (ago > 0))::INT AS days_idle,
           count(*) FILTER (ago BETWEEN -13 AND 0) = 0 AS churned
    FROM (SELECT owner_id, DATE '2022-05-16' - ts::DATE AS ago FROM access_log WHERE owner_id <> '')
    GROUP BY owner_id HAVING days_idle <= 28"""
FUNDING_FEATURES_SQL = """
    SELECT owner_id, count(*) AS recent_requests, coalesce(since < '2022-05-30', false) AS funded
    FROM access_log LEFT JOIN (
        SELECT owner_id, min(asof_date) AS since
        FROM daily_balances JOIN account_owners USING (account_id) WHERE equity > 0 GROUP BY ALL
    ) USING (owner_id)
    WHERE owner_id <> '' AND ts >= '2022-04-04' AND ts < '2022-05-02'
      AND coalesce(since >= '2022-05-02', true)
    GROUP BY owner_id, since"""
FORECAST_FEATURES_SQL = f"""
    WITH days AS (SELECT ts::DATE AS dt, access_kind FROM ({CATEGORISE_FULL}))
    SELECT dt, access_kind, count(days.dt) AS request_count, baseline
    FROM (SELECT *, DATE '2022-05-18' + unnest(range(14))::INT AS dt
          FROM (SELECT access_kind, count(*) FILTER (dt >= '2022-04-20') / 28 AS baseline
                FROM days WHERE dt < '2022-05-18' GROUP BY ALL))
    LEFT JOIN days USING (dt, access_kind) GROUP BY 1, 2, 4"""


@pytest.fixture(scope="module")
def large_dir(samples):
    """Return the path to a sample dataset with enough owners to measure accuracy."""
    return str(samples / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def create_path_requests_df(spark, counts: dict[str | None, int]):
    return create_requests_df(
        spark, [{"path": path} for path, count in counts.items() for _ in range(count)]
    )


@pytest.mark.parametrize(
    ("query", "facts", "highest"),
    [
        (predictions.predict_owner_churn, CHURN_FEATURES_SQL, 1),
        (predictions.predict_owner_funding, FUNDING_FEATURES_SQL, 1),
        (predictions.forecast_daily_requests, FORECAST_FEATURES_SQL, math.inf),
    ],
    ids=["churn", "funding", "forecast"],
)
def test_features_match_sql_and_predictions_are_in_range(
    spark, data_dir, query, facts, highest
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), facts, data_dir)
    assert all(0 <= row[-1] <= highest for row in result_df.collect())


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_owner_churn,
        predictions.predict_owner_funding,
        predictions.segment_owners,
        predictions.forecast_daily_requests,
        predictions.suggest_access_kinds,
        predictions.learn_route_templates,
    ],
)
def test_empty_log_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).collect() == []


def test_churn_model_beats_idle_days_baseline_without_leakage(
    spark, large_dir, tmp_path
):
    result_df = predictions.predict_owner_churn(spark, large_dir)
    owners = result_df.toPandas()
    model_auc, baseline_auc = (
        area_under_roc(owners.churned, owners[c]) for c in owners.columns[[3, 1]]
    )
    assert model_auc > baseline_auc
    assert owners.churn_probability.mean() == pytest.approx(
        owners.churned.mean(), abs=0.05
    )

    cutoff = date(2022, 5, 16)
    history_df = read_requests(spark, large_dir).where(utc_day() < cutoff)
    history_only_result_df = propensity.predict_churn(
        history_df, cutoff, str(tmp_path / "model")
    )
    assert_rows(
        history_only_result_df.drop("churned"), result_df.drop("churned").collect()
    )
    assert (tmp_path / "model" / "metadata").exists()


def test_funding_model_beats_request_count_baseline_without_leakage(
    spark, large_dir, tmp_path
):
    result_df = predictions.predict_owner_funding(spark, large_dir)
    owners = result_df.toPandas()
    model_auc, baseline_auc = (
        area_under_roc(owners.funded, owners[c]) for c in owners.columns[[3, 1]]
    )
    assert model_auc > baseline_auc + 0.1
    assert owners.funding_probability.mean() == pytest.approx(
        owners.funded.mean(), abs=0.05
    )

    cutoff = date(2022, 5, 2)
    history_only_result_df = propensity.predict_funding(
        read_requests(spark, large_dir).where(utc_day() < cutoff),
        read_input(spark, large_dir, "daily_balances").where(col("asof_date") < cutoff),
        read_input(spark, large_dir, "account_owners"),
        cutoff,
        str(tmp_path / "model"),
    )
    assert_rows(
        history_only_result_df.drop("funded"), result_df.drop("funded").collect()
    )


def test_segments_are_compact_and_owners_are_assigned_to_nearest_centroid(
    spark, large_dir, warehouse
):
    owners = predictions.segment_owners(spark, large_dir, warehouse.root).toPandas()
    owners = owners.set_index("owner_id").sort_index()
    requests = (
        connect_duckdb(large_dir)
        .sql(f"FROM ({CATEGORISE_FULL}) WHERE owner_id <> ''")
        .df()
    )
    counts = pd.crosstab(requests.owner_id, requests.access_kind)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(owners.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert owners.request_count.to_dict() == counts.sum(axis=1).to_dict()
    assert np.allclose(
        owners.distance, distances[np.arange(len(owners)), owners.segment]
    )
    assert (distances.argmin(axis=1) == owners.segment).mean() > 0.98
    assert (owners.distance**2).sum() < (
        (profiles - profiles.mean()) ** 2
    ).sum().sum() / 2
    for segment, size, mean_profile in warehouse.read(
        tables.SEGMENT_PROFILES
    ).collect():
        assert size == (owners.segment == segment).sum()
        assert mean_profile == pytest.approx(centroids.loc[segment].to_dict())


def test_fewer_distinct_profiles_than_segments(spark):
    rows = [*((owner, "data") for owner in ("a", "b", "b", "", None)), ("c", "other")]
    categorised_df = create_df(
        spark, {"owner_id": "string", "access_kind": "string"}, rows
    )
    assignments_df = segments.assign_segments(segments.owner_profiles(categorised_df))
    a, b, c = sorted(assignments_df.select("owner_id", "segment").collect())
    assert a.segment == b.segment != c.segment


@pytest.mark.parametrize(
    "cut", [date(2022, 4, 6), date(2022, 4, 23), date(2022, 5, 18)], ids=str
)
def test_forecast_beats_mean_baseline_without_leakage(spark, large_dir, cut):
    daily_df = daily_kind_counts(read_categorised(spark, large_dir))
    result_df = forecast.forecast_requests(daily_df, cut)
    forecasts = result_df.toPandas()
    errors = (
        forecasts[["forecast", "baseline"]]
        .sub(forecasts.request_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < 0.7 * errors.baseline

    history_only_result_df = forecast.forecast_requests(
        daily_df.where(col("dt") < cut), cut
    )
    assert_rows(
        history_only_result_df.drop("request_count"),
        result_df.drop("request_count").collect(),
    )


def test_forecast_captures_weekly_seasonality_and_is_robust_to_outliers(spark):
    cutoff = date(2022, 5, 16)
    history = {
        day: 1000
        for days_ago in range(1, 57)
        if (day := cutoff - timedelta(days_ago)).weekday() < 5
    }
    history[date(2022, 5, 10)] = 100_000
    rows = [(day, "data", count) for day, count in history.items()]
    rows.append((date(2020, 1, 1), "retired", 5))
    daily_df = create_df(
        spark, {"dt": "date", "access_kind": "string", "request_count": "bigint"}, rows
    )
    for row in forecast.forecast_requests(daily_df, cutoff).collect():
        has_traffic = row.access_kind == "data" and row.dt.weekday() < 5
        assert row.forecast == pytest.approx(1000 * has_traffic, rel=0.1)


def test_held_out_routes_are_classified_correctly(spark, large_dir):
    labelled_df = (
        path_counts(read_requests(spark, large_dir))
        .withColumns(
            {"route": normalize_route(), "access_kind": classify(PATTERN_RULES)}
        )
        .where(col("access_kind") != UNCLASSIFIED)
    )
    is_held_out = col("route").rlike(
        "/(orders|positions|quotes|transfers|authorize|reset|history)$"
    )
    suggestions_df = kind_suggestions.suggest_from_examples(
        labelled_df.where(~is_held_out), labelled_df.where(is_held_out), PATTERN_RULES
    )
    routes = (
        suggestions_df.select("route", "access_kind", "suggested_kind")
        .distinct()
        .toPandas()
    )
    assert len(routes) > 10
    assert (routes.access_kind == routes.suggested_kind).mean() >= 0.9


def test_near_matches_have_higher_confidence_than_noise(spark):
    known_counts = {
        "/gomarkets/bars": 9,
        "/oauth/token": 3,
        "/gobroker/api/v2/orders/1": 1,
        None: 1,
    }
    near_matches = {
        "/GOMARKETS/bars": "data",
        "/gomarket/bars": "data",
        "/OAuth/token": "oauth",
    }
    noise = ["/setup.cgi", "", "/größe"]
    requests_df = create_path_requests_df(
        spark, known_counts | dict.fromkeys([*near_matches, *noise], 1)
    )
    suggestions = {
        row.path: row for row in kind_suggestions.suggest_kinds(requests_df).collect()
    }

    assert suggestions.keys() == {*near_matches, *noise}
    assert {
        path: suggestions[path].suggested_kind for path in near_matches
    } == near_matches
    assert min(suggestions[path].confidence for path in near_matches) > 0.8
    assert max(suggestions[path].confidence for path in noise) < 0.4


def test_templates_are_recovered_from_generated_paths(spark):
    rng = Random(3)
    static_paths = [
        "/health",
        "/v2/orders",
        "/v2/account",
        "/v2/orders/open",
        "",
        "/",
        "//v2/größe",
    ]
    wildcard_templates = [
        "/*",
        "/v2/orders/*",
        "/v2/accounts/*/orders/*",
        "/bars/*/*",
        "/*/setup.cgi",
    ]
    counts = dict.fromkeys(static_paths, 200)
    templates = {path: path for path in static_paths}
    for template in wildcard_templates * 30:
        parts = [
            f"{rng.getrandbits(40):x}" if p == "*" else p for p in template.split("/")
        ]
        counts["/".join(parts)], templates["/".join(parts)] = (
            rng.choice([1, 2]),
            template,
        )
    for rank in range(1, 30):
        counts[f"/v2/last/S{rank}"], templates[f"/v2/last/S{rank}"] = (
            120 // rank,
            "/v2/last/*",
        )

    learned_df = route_templates.path_templates(
        create_path_requests_df(spark, counts | {None: 1})
    )
    assert_rows(learned_df.select("path", "template"), templates.items())


def test_sample_templates_cover_all_requests_and_replace_symbols_with_wildcards(
    spark, large_dir
):
    templates = predictions.learn_route_templates(spark, large_dir).toPandas()
    totals = connect_duckdb(large_dir).sql(
        "SELECT count(path), count(DISTINCT path) FROM access_log"
    )
    assert (
        templates.request_count.sum(),
        templates.path_count.sum(),
    ) == totals.fetchall()[0]
    assert {"/gomarkets/last/*", "/gomarkets/bars", "/*/setup.cgi"} <= set(
        templates.template
    )
    assert len(templates) < 100
