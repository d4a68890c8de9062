"""Suggest an access kind for unclassified paths based on their similarity to classified ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
)

from tallyhouse.functions.requests import normalize_route
from tallyhouse.functions.rules import (
    PATTERN_RULES,
    UNCLASSIFIED,
    Rule,
    classify,
    get_access_kinds,
)
from tallyhouse.operators.rule_audit import path_counts
from tallyhouse.scratch import materialise

# All n-grams are hashed into this many features, so no vocabulary needs to be collected.
HASHED_FEATURES = 1 << 14
_OVERLAPPING_FOUR_GRAMS = r"(?s)(?=(.{4}))"


def _char_ngrams(route_col: str) -> Column:
    """Extract a route's lower-cased character 4-grams, which are robust to case and typos."""
    padded = concat(lit("^^"), lower(route_col), lit("/"))
    return regexp_extract_all(padded, lit(_OVERLAPPING_FOUR_GRAMS)).alias("grams")


def _minimal_route_prefix(rules: Sequence[Rule]) -> Column:
    """Return the shortest prefix of route segments that is classified as the same access kind.

    Trailing segments such as ``/orders`` are shared by many products and would only add noise.
    """
    segments = split("route", "/")
    prefixes = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )
    matches = F.filter(
        prefixes, lambda prefix: classify(rules, prefix) == col("access_kind")
    )
    return coalesce(get(matches, 0), "route")


def _build_training_set(labelled: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build one example per route prefix, weighted by traffic with equal total weight per kind."""
    request_count = F.sum("request_count").alias("request_count")
    prefix_counts = materialise(
        labelled.groupBy("route", "access_kind")
        .agg(request_count)
        .groupBy(_minimal_route_prefix(rules).alias("stem"), "access_kind")
        .agg(request_count)
    )
    totals = prefix_counts.groupBy("access_kind").agg(
        F.sum("request_count").alias("total")
    )
    label = array_position(lit(get_access_kinds(rules)), col("access_kind")) - 1
    weight = col("request_count") / col("total")
    return prefix_counts.join(totals, "access_kind").select(
        _char_ngrams("stem"), label.alias("label"), weight.alias("weight")
    )


def suggest_from_examples(
    labelled: DataFrame, paths: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Train on ``labelled`` and add ``suggested_kind`` and ``confidence`` to ``paths``.

    The model has no intercept, so a path unlike any training example gets near-uniform class
    probabilities (confidence near 1 / number of kinds). Both columns are null without examples.
    """
    if labelled.isEmpty():
        return paths.withColumns(
            {
                "suggested_kind": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    stages = [
        HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            regParam=0.001,
            maxIter=20,
        ),
    ]
    model = Pipeline(stages=stages).fit(_build_training_set(labelled, rules))
    return model.transform(paths.select("*", _char_ngrams("route"))).select(
        *paths.columns,
        lit(get_access_kinds(rules))[col("prediction").cast("int")].alias(
            "suggested_kind"
        ),
        F.round(array_max(vector_to_array(col("probability"))), 4).alias("confidence"),
    )


def suggest_kinds(
    requests: DataFrame, rules: Sequence[Rule] = PATTERN_RULES
) -> DataFrame:
    """Return ``path, route, request_count, suggested_kind, confidence`` per unclassified path."""
    paths = materialise(
        path_counts(requests.filter(col("path").isNotNull())).select(
            "path",
            normalize_route().alias("route"),
            "request_count",
            classify(rules).alias("access_kind"),
        )
    )
    is_classified = col("access_kind") != UNCLASSIFIED
    unclassified = paths.filter(~is_classified).drop("access_kind")
    return suggest_from_examples(paths.filter(is_classified), unclassified, rules)
