"""Identity resolution: cluster owners who share API keys or accounts into likely customers.

``key_usage`` is the output of :func:`tallyhouse.operators.key_audit.summarise_key_usage` for the
request log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, concat, count, lit, lower

from tallyhouse.functions.text import non_empty
from tallyhouse.operators import graph
from tallyhouse.operators.active_users import active_owner_weeks
from tallyhouse.operators.joins import stack
from tallyhouse.operators.key_audit import revoked_key_users


def build_owner_links(key_usage: DataFrame, account_owners: DataFrame) -> DataFrame:
    """Build graph links from owners to keys and accounts, prefixing IDs to avoid collisions."""
    return stack(
        df.filter(non_empty("owner_id") & non_empty(column)).select(
            col("owner_id").alias("member"),
            concat(lit(f"{column}:"), column).alias("tie"),
        )
        for df, column in ((key_usage, "key_id"), (account_owners, "account_id"))
    ).distinct()


def _with_clusters(df: DataFrame, links: DataFrame) -> DataFrame:
    clusters = graph.find_clusters(links).withColumnRenamed("member", "owner_id")
    return (
        df.filter(non_empty("owner_id"))
        .join(clusters, "owner_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "owner_id"))
        .fillna({"cluster_size": 1})
    )


def identity_clusters(key_usage: DataFrame, account_owners: DataFrame) -> DataFrame:
    """Return each non-empty owner ID with its cluster's ID (the minimum owner ID) and size."""
    owners = (
        key_usage.select("owner_id").union(account_owners.select("owner_id")).distinct()
    )
    return _with_clusters(owners, build_owner_links(key_usage, account_owners))


def weekly_active_clusters(
    activity: DataFrame, key_usage: DataFrame, account_owners: DataFrame, today: date
) -> DataFrame:
    """Count active owners, their clusters and the maximum per cluster for each completed week."""
    return (
        _with_clusters(
            active_owner_weeks(activity, today),
            build_owner_links(key_usage, account_owners),
        )
        .groupBy("dt", "cluster_id")
        .agg(count("*").alias("owners"))
        .groupBy("dt")
        .agg(
            F.sum("owners").alias("active_owners"),
            count("*").alias("active_clusters"),
            F.max("owners").alias("largest_cluster"),
        )
    )


def revoked_key_exposure(
    key_usage: DataFrame, access_keys: DataFrame, account_owners: DataFrame
) -> DataFrame:
    """Return owners connected to a revoked-key user, with the nearest such user and hop count."""
    sources = revoked_key_users(key_usage, access_keys).withColumnRenamed(
        "owner_id", "member"
    )
    reachable = graph.distances(build_owner_links(key_usage, account_owners), sources)
    return reachable.withColumnRenamed("member", "owner_id")


def owner_id_variants(requests: DataFrame, account_owners: DataFrame) -> DataFrame:
    """Find logged owner IDs that differ from a registered ID only in case or whitespace padding.

    All reports compare IDs exactly, so each variant is counted as an extra owner.
    """
    normalised_id = lower(btrim("owner_id", lit(" \t\r\n"))).alias("folded")
    registered = (
        account_owners.filter(non_empty("owner_id")).select("owner_id").distinct()
    )
    canonical_ids = registered.groupBy(normalised_id).agg(
        F.min("owner_id").alias("registered_id")
    )
    unregistered = (
        requests.groupBy("owner_id")
        .agg(count("*").alias("request_count"), normalised_id)
        .join(registered.withColumn("is_registered", lit(True)), "owner_id", "left")
        .filter(col("is_registered").isNull())
    )
    return unregistered.join(canonical_ids, "folded").select(
        "owner_id", "registered_id", "request_count"
    )
