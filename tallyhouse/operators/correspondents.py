"""Reports on correspondents: the partner firms that introduce accounts and call the broker API."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.requests import elapsed_ms, has_valid_elapsed
from tallyhouse.functions.text import empty_to_null, non_empty
from tallyhouse.operators.funding import funded_balances
from tallyhouse.operators.joins import stack

WRITE_METHODS = ("POST", "PUT", "PATCH", "DELETE")


def daily_usage(requests: DataFrame) -> DataFrame:
    """Aggregate requests, writes, accounts and mean latency per UTC day, correspondent and env."""
    return requests.groupBy(utc_day().alias("dt"), "correspondent", "env").agg(
        count("*").alias("request_count"),
        count_if(col("method").isin(*WRITE_METHODS)).alias("write_count"),
        count_distinct(empty_to_null("acc_id")).alias("account_count"),
        avg(when(has_valid_elapsed(), elapsed_ms())).alias("mean_elapsed"),
    )


def overview(
    accounts: DataFrame,
    balances: DataFrame,
    users: DataFrame,
    user_links: DataFrame,
    requests: DataFrame,
    funded_on: date,
) -> DataFrame:
    """Summarise accounts, funded accounts on ``funded_on``, users and traffic per correspondent.

    Each source is aggregated to one row per correspondent before they are combined, which avoids
    fan-out.
    """
    funded_accounts = (
        funded_balances(balances)
        .filter(col("asof_date") == funded_on)
        .select("account_id", lit(True).alias("is_funded"))
        .distinct()
    )
    account_stats = (
        accounts.join(funded_accounts, "account_id", "left")
        .groupBy("correspondent")
        .agg(
            count("*").alias("account_count"),
            count("is_funded").alias("funded_accounts"),
        )
    )
    user_stats = (
        user_links.distinct()
        .join(users.select("user_id", lit(True).alias("exists")), "user_id", "left")
        .groupBy("correspondent")
        .agg(count("exists").alias("user_count"))
    )
    request_stats = requests.groupBy("correspondent").agg(
        count("*").alias("request_count"), F.max("ts").alias("last_request")
    )
    count_cols = ["account_count", "funded_accounts", "user_count", "request_count"]
    return (
        stack([account_stats, user_stats, request_stats])
        .filter(non_empty("correspondent"))
        .groupBy("correspondent")
        .agg(*(F.max(name).alias(name) for name in [*count_cols, "last_request"]))
        .fillna(0, count_cols)
    )
