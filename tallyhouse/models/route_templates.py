"""Infer route templates such as ``/assets/*`` from raw paths, without assuming any ID format.

A segment is variable when its slot has high cardinality. A slot is defined by the path length,
the segment's position and its neighbouring segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    lag,
    lead,
    lit,
    log,
    posexplode,
    sort_array,
    split,
    struct,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rule_audit import path_counts
from tallyhouse.scratch import materialise

WILDCARD = "*"
MIN_VALUES = 10
# A neighbour with fewer requests is probably a path parameter, so its text does not define a slot.
MIN_LITERAL_REQUESTS = 3


def _explode_path_segments(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per segment, with its position (``place``) and ``slot``."""
    parts = split("path", "/")
    segments = paths.select(
        "path",
        "request_count",
        array_size(parts).alias("length"),
        posexplode(parts).alias("place", "segment"),
    )
    frequent_segments = (
        segments.groupBy("place", "segment")
        .agg(F.sum("request_count").alias("requests"))
        .filter(col("requests") >= MIN_LITERAL_REQUESTS)
        .select("place", "segment", col("segment").alias("landmark"))
    )
    path_window = Window.partitionBy("path").orderBy("place")
    slot = struct(
        "length",
        "place",
        lag("landmark").over(path_window).alias("before"),
        lead("landmark").over(path_window).alias("after"),
    )
    return lookup_join(
        segments, frequent_segments, ["place", "segment"], "left"
    ).select("path", "request_count", "place", "segment", slot.alias("slot"))


def _find_variable_segments(segments: DataFrame, min_cardinality: int) -> DataFrame:
    """Return the ``slot, segment`` pairs that are path parameter values.

    A literal in a high-cardinality slot, such as ``/health`` among scanner probes, is excluded
    when its request count exceeds the slot's cardinality times its geometric mean request count.
    """
    value_counts = segments.groupBy("slot", "segment").agg(
        F.sum("request_count").alias("requests")
    )
    high_cardinality_slots = (
        value_counts.groupBy("slot")
        .agg(count("*").alias("values"), exp(avg(log("requests"))).alias("typical"))
        .filter(col("values") >= min_cardinality)
    )
    return (
        lookup_join(value_counts, high_cardinality_slots, ["slot"])
        .filter(col("requests") <= col("values") * col("typical"))
        .select("slot", "segment")
    )


def path_templates(requests: DataFrame, min_cardinality: int = MIN_VALUES) -> DataFrame:
    """Return ``path, request_count, template, variable_count`` for every distinct path."""
    paths = materialise(path_counts(requests.filter(col("path").isNotNull())))
    segments = materialise(_explode_path_segments(paths))
    variable_segments = _find_variable_segments(segments, min_cardinality).withColumn(
        "mask", lit(WILDCARD)
    )
    template_part = struct("place", coalesce("mask", "segment").alias("text"))
    return (
        lookup_join(segments, variable_segments, ["slot", "segment"], "left")
        .groupBy("path", "request_count")
        .agg(
            array_join(sort_array(collect_list(template_part))["text"], "/").alias(
                "template"
            ),
            count("mask").cast("int").alias("variable_count"),
        )
    )


def learn_templates(
    requests: DataFrame, min_cardinality: int = MIN_VALUES
) -> DataFrame:
    """Return variable segment, path and request counts per template.

    ``example_path`` is the template's lexicographically smallest path.
    """
    return (
        path_templates(requests, min_cardinality)
        .groupBy("template")
        .agg(
            F.max("variable_count").alias("variable_count"),
            count("*").alias("path_count"),
            F.sum("request_count").alias("request_count"),
            F.min("path").alias("example_path"),
        )
    )
