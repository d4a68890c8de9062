"""Segment owners by product usage mix with k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    sqrt,
)

from tallyhouse.functions.rules import PREFIX_RULES, get_access_kinds
from tallyhouse.functions.text import non_empty
from tallyhouse.scratch import materialise

KINDS = get_access_kinds(PREFIX_RULES)


def owner_profiles(
    categorised_df: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return each owner's request count and a ``profile`` array of request shares by kind."""
    shares = [count_if(col("access_kind") == kind) / count("*") for kind in kinds]
    return (
        categorised_df.filter(non_empty("owner_id"))
        .groupBy("owner_id")
        .agg(count("*").alias("request_count"), array(*shares).alias("profile"))
    )


def assign_segments(
    profiles: DataFrame, max_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster the profiles and add a zero-based ``segment`` ID. Owners are weighted equally."""
    features_df = materialise(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    # Spark's k-means fails when k exceeds the number of distinct points.
    k = features_df.select("profile").distinct().limit(max_segments).count()
    if k < 2:
        return features_df.withColumn("segment", lit(0)).drop("features")
    k_means = KMeans(k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment")
    return k_means.fit(features_df).transform(features_df).drop("features")


def describe_segments(
    assignments: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return each segment's ``owner_count`` and centroid (``mean_profile``, kind to share)."""
    means = array(*(avg(col("profile")[index]) for index in range(len(kinds))))
    return assignments.groupBy("segment").agg(
        count("*").alias("owner_count"),
        map_from_arrays(lit(list(kinds)), means).alias("mean_profile"),
    )


def add_centroid_distances(
    assignments: DataFrame, centroids: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return each owner's segment and Euclidean distance to the segment centroid."""
    profile = col("profile")
    centroid = col("mean_profile")
    distance = sqrt(
        sum((profile[index] - centroid[kind]) ** 2 for index, kind in enumerate(kinds))
    )
    # Safe to broadcast: there is only one centroid row per segment.
    return assignments.join(broadcast(centroids), "segment").select(
        "owner_id", "request_count", "segment", distance.alias("distance")
    )
