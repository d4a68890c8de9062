"""Check the classification and key-recovery rules against real traffic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.requests import (
    KEY_IN_BODY,
    has_key_in_body,
    extract_api_key,
    normalize_route,
)
from tallyhouse.functions.rules import (
    EXTENDED_PREFIX_RULES,
    PATTERN_RULES,
    PREFIX_RULES,
    UNCLASSIFIED,
    Pattern,
    Rule,
    classify,
)
from tallyhouse.functions.text import empty_to_null, non_empty

RULE_SETS = {
    "prefix_kind": PREFIX_RULES,
    "extended_kind": EXTENDED_PREFIX_RULES,
    "pattern_kind": PATTERN_RULES,
}


def path_counts(requests: DataFrame) -> DataFrame:
    """Count requests per path, so rules are evaluated once per path instead of per request."""
    return requests.groupBy("path").agg(count("*").alias("request_count"))


def compare_rule_sets(
    requests: DataFrame, rule_sets: Mapping[str, Sequence[Rule]] = RULE_SETS
) -> DataFrame:
    """Count requests and paths for each combination of access kinds the rule sets assign."""
    kinds = [classify(rules).alias(name) for name, rules in rule_sets.items()]
    return (
        path_counts(requests)
        .groupBy(*kinds)
        .agg(
            F.sum("request_count").alias("request_count"),
            count("path").alias("path_count"),
            F.min("path").alias("example_path"),
        )
    )


def rule_hit_counts(
    requests: DataFrame, rules: Sequence[Pattern] = PATTERN_RULES
) -> DataFrame:
    """Count the requests each pattern matches, matches first, and matches only via a wildcard."""
    path = col("path")
    numbered_rules = dict(enumerate(rules, start=1))
    path_matches = (
        path_counts(requests)
        .withColumns(
            {
                f"hit_{number}": rule.matches(path)
                for number, rule in numbered_rules.items()
            }
        )
        .withColumn(
            "winner", array_position(array(*(f"hit_{n}" for n in numbered_rules)), True)
        )
    )
    rule_aggregates = []
    for number, rule in numbered_rules.items():
        is_match = col(f"hit_{number}")
        conditions = {
            "matched_count": is_match,
            "won_count": col("winner") == number,
            "wildcard_count": is_match & ~path.contains(rule.text),
        }
        rule_aggregates.append(
            struct(
                lit(number).alias("rule_no"),
                lit(rule.kind).alias("access_kind"),
                *(
                    F.sum(when(condition, col("request_count"))).alias(name)
                    for name, condition in conditions.items()
                ),
            )
        )
    return path_matches.agg(inline(array(*rule_aggregates))).fillna(0)


def top_unclassified_routes(
    requests: DataFrame, rules: Sequence[Rule] = PATTERN_RULES, limit: int = 50
) -> DataFrame:
    """Return the top ``limit`` unclassified routes by request count, with their owner counts."""
    sort_order = [desc("request_count"), asc("route")]
    top_routes = (
        requests.filter(col("path").isNotNull() & (classify(rules) == UNCLASSIFIED))
        .groupBy(normalize_route().alias("route"))
        .agg(
            count("*").alias("request_count"),
            count_distinct(empty_to_null("owner_id")).alias("owner_count"),
        )
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_routes.select(
        row_number().over(Window.orderBy(*sort_order)).alias("route_rank"), "*"
    )


def audit_key_recovery(requests: DataFrame) -> DataFrame:
    """Summarise key recovery from request bodies by delivery day and outcome, with overwrites."""
    logged_key = col("key_id")
    recovered_key = col("recovered")
    outcome = (
        when(col("body").isNull(), "no_body")
        .when(~col("body").rlike(KEY_IN_BODY), "unmatched")
        .when(recovered_key.rlike("[^A-Za-z0-9]"), "polluted")
        .otherwise("clean")
    )
    is_overwritten = non_empty("key_id") & ~logged_key.eqNullSafe(recovered_key)
    return (
        requests.filter(has_key_in_body())
        .withColumn("recovered", extract_api_key())
        .groupBy("log_date", outcome.alias("outcome"))
        .agg(
            count("*").alias("request_count"),
            count_distinct(recovered_key).alias("key_count"),
            count_if(is_overwritten).alias("overwritten_count"),
        )
    )
