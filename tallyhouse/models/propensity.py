"""Churn and funding propensity models for recently active owners.

Each model is trained on weekly snapshots whose outcomes were all known by the scoring cutoff.
To prevent leakage, data dated on or after that cutoff is never used in a feature or a training
label; it only supplies the actual outcome reported with each prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import PAPER_KINDS, PREFIX_RULES, classify
from tallyhouse.functions.text import non_empty
from tallyhouse.operators.funding import funding_milestones
from tallyhouse.scratch import materialise

ACTIVE_DAYS = 28
HISTORY_DAYS = 56
CHURN_DAYS = 14
FUNDING_DAYS = 28
TRAINING_CUTS = 5


def _cutoff_dates(cutoff: date, horizon_days: int) -> list[date]:
    training_cutoffs = [
        cutoff - timedelta(days=horizon_days, weeks=i) for i in range(TRAINING_CUTS)
    ]
    return [cutoff, *training_cutoffs]


def owner_snapshots(
    requests: DataFrame, cutoffs: Sequence[date], horizon_days: int = 0
) -> DataFrame:
    """Compute usage metrics per cutoff date (``cut``) and owner active in the prior 28 days.

    ``came_back`` is true if the owner made a request in the ``horizon_days`` days starting at
    the cutoff.
    """
    days_ago = col("ago")

    def count_active_days(min_days_ago: int, max_days_ago: int) -> Column:
        return count_if(days_ago.between(min_days_ago, max_days_ago))

    def sum_trailing_days(col_name: str, days: int) -> Column:
        return F.sum(when(days_ago.between(1, days), col(col_name)).otherwise(0))

    start_date = min(cutoffs) - timedelta(days=HISTORY_DAYS)
    end_date = max(cutoffs) + timedelta(days=horizon_days)
    daily_usage = (
        requests.filter(
            non_empty("owner_id") & (utc_day() >= start_date) & (utc_day() < end_date)
        )
        .groupBy("owner_id", utc_day().alias("dt"))
        .agg(
            count("*").alias("requests"),
            count_if(classify(PREFIX_RULES).isin(*PAPER_KINDS)).alias("on_paper"),
        )
    )
    return (
        daily_usage.withColumn("cut", explode(lit(list(cutoffs))))
        .withColumn("ago", datediff("cut", "dt"))
        .filter(days_ago.between(1 - horizon_days, HISTORY_DAYS))
        .groupBy("owner_id", "cut")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("days_idle"),
            count_active_days(1, 7).alias("days_in_week"),
            count_active_days(1, 14).alias("days_in_fortnight"),
            count_active_days(1, ACTIVE_DAYS).alias("recent_days"),
            count_active_days(ACTIVE_DAYS + 1, HISTORY_DAYS).alias("earlier_days"),
            sum_trailing_days("requests", 7).alias("week_requests"),
            sum_trailing_days("requests", ACTIVE_DAYS).alias("recent_requests"),
            sum_trailing_days("on_paper", ACTIVE_DAYS).alias("paper_requests"),
            bool_or(days_ago <= 0).alias("came_back"),
        )
        .filter(col("recent_requests") > 0)
    )


def _usage_features() -> list[Column]:
    count_cols = [
        "days_idle",
        "days_in_week",
        "days_in_fortnight",
        "recent_days",
        "earlier_days",
        "week_requests",
        "recent_requests",
    ]
    # Weight idle days by usage frequency: inactivity is a stronger signal for a daily user.
    missed_days = (col("days_idle") - 1) * col("recent_days") / ACTIVE_DAYS
    return [*(log1p(name) for name in count_cols), missed_days]


def _train_and_score(
    snapshots: DataFrame,
    features: Sequence[Column],
    label_col: str,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    """Train on snapshots before ``cutoff``, save the model, and score snapshots at ``cutoff``.

    The predicted probability is added as ``chance``.
    """
    features_df = materialise(snapshots).withColumn(
        "features", array_to_vector(array(*features))
    )
    # Add one all-zero row per class so the fit is defined even if history lacks one or both.
    placeholder_df = snapshots.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), len(features))), col("id").cast("double")
    )
    train_df = features_df.filter(col("cut") < cutoff).select(
        "features", col(label_col).cast("double").alias("label")
    )
    classifier = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5)
    classifier.fit(train_df.union(placeholder_df)).save(model_dir)
    scored_df = LogisticRegressionModel.load(model_dir).transform(
        features_df.filter(col("cut") == cutoff)
    )
    # Round for reproducibility: further decimal places depend on task completion order.
    return scored_df.withColumn(
        "chance", F.round(vector_to_array(col("probability"))[1], 8)
    )


def predict_churn(requests: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Predict each recently active owner's probability of no request in 14 days from ``cutoff``.

    The model is saved to ``model_dir``, which must not exist yet.
    """
    snapshots = owner_snapshots(
        requests, _cutoff_dates(cutoff, CHURN_DAYS), CHURN_DAYS
    ).withColumn("churned", ~col("came_back"))
    return _train_and_score(
        snapshots, _usage_features(), "churned", cutoff, model_dir
    ).select(
        "owner_id", "days_idle", "churned", col("chance").alias("churn_probability")
    )


def predict_funding(
    requests: DataFrame,
    balances: DataFrame,
    account_owners: DataFrame,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    """Predict the probability that an owner holds equity within 28 days from ``cutoff``.

    Only recently active owners who never held equity before the cutoff are scored.
    The model is saved to ``model_dir``, which must not exist yet.
    """
    days_to_funding = datediff("funded_on", "cut")
    snapshots = (
        owner_snapshots(requests, _cutoff_dates(cutoff, FUNDING_DAYS))
        .join(funding_milestones(balances, account_owners), "owner_id", "left")
        .filter(days_to_funding.isNull() | (days_to_funding >= 0))
        .withColumn("funded", coalesce(days_to_funding < FUNDING_DAYS, lit(False)))
    )
    days_since_approval = greatest(datediff("cut", "approved_on"), lit(0))
    features = [
        *_usage_features(),
        col("paper_requests") / col("recent_requests"),
        (days_since_approval > 0).cast("double"),
        days_since_approval.between(1, ACTIVE_DAYS).cast("double"),
    ]
    return _train_and_score(snapshots, features, "funded", cutoff, model_dir).select(
        "owner_id",
        "recent_requests",
        "funded",
        col("chance").alias("funding_probability"),
    )
