"""Join helpers for skewed keys and null-safe matching."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

FAN_OUT_SHARDS = 1024


def fan_out_join(
    df: DataFrame, links: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join pre-aggregated ``df`` to all matching ``links`` using a salted inner or left join.

    Adaptive query execution detects skew from input size, so it misses a key whose million owners
    multiply a few hundred rows within one task. To spread that work, each key's links are hashed
    into shards, and each row is replicated only to the shards that contain its key.
    """
    sharded_links = links.withColumn(
        "shard", pmod(F.hash(*links.columns), lit(FAN_OUT_SHARDS))
    )
    key_shards = sharded_links.select(key, "shard").distinct()
    return (
        df.join(key_shards, key, how)
        .join(sharded_links, [key, "shard"], how)
        .drop("shard")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to an aggregate with one row per key.

    Spark splits skewed partitions only if both sides come directly from a shuffle, and a plain
    join would reuse the aggregate's partitioning. The null-safe comparison forces a new shuffle.
    Null keys still never match.
    """
    return null_safe_join(df, lookup.dropna(subset=list(keys)), keys, how)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
