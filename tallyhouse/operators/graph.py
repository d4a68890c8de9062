"""Connected components and shortest-path distances for members linked by shared attributes.

The input is a bipartite graph of distinct ``member, tie`` rows (links). Two members are neighbours
if they share a ``tie`` value. Links are never expanded into all member pairs, so a tie with a
million members takes only a million rows. The algorithms use joins regardless of graph size and
iterate until convergence.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Workspace, materialise, scratch_folder

# Most edges form stars around their minimum member, which contract in one step without salting.
_UNSALTED_LEVELS = 2


def _shared_links_with_hubs(links: DataFrame) -> DataFrame:
    """Return links whose ``tie`` has multiple members, adding its minimum member as ``hub``."""
    hubs = (
        links.groupBy("tie")
        .agg(F.min("member").alias("hub"), F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return lookup_join(links, hubs, ["tie"]).select("member", "tie", "hub")


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each member in ``column`` with its label, if it has one."""
    lookup = labels.select(col("member").alias(column), col("label").alias("new_label"))
    return (
        rows.join(lookup, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .drop("new_label")
    )


def _merge_targets(edges: DataFrame, level: int) -> DataFrame:
    """Label each member with whichever of itself and its neighbours sorts first at this level."""

    def sort_key(endpoint: str) -> Column:
        priority = (
            lit(0) if level < _UNSALTED_LEVELS else xxhash64(endpoint, lit(level))
        )
        return struct(priority.alias("draw"), col(endpoint).alias("id"))

    min_endpoint = least(sort_key("a"), sort_key("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("member"), min_endpoint.alias("choice")
        )
        .groupBy("member")
        .agg(F.min("choice")["id"].alias("label"))
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return the connected components of the edges ``a, b`` as ``member, label`` rows.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each member merges into
    whichever of itself and its neighbours has the lowest hash. Each level is expected to remove a
    constant fraction of the members, so the depth is logarithmic even for a long chain, and the
    total size of all levels is a small multiple of the first. Each label is a member of its
    component. Self-loops are ignored.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.write(_canonicalise_edges(edges))
        levels: list[DataFrame] = []
        while not (levels and edges.isEmpty()):
            targets = workspace.write(_merge_targets(edges, len(levels)))
            contracted = workspace.write(
                _canonicalise_edges(
                    _relabel(_relabel(edges, "a", targets), "b", targets)
                )
            )
            workspace.free(edges)
            edges = contracted
            levels.append(targets)
        labels = reduce(
            lambda acc, level_labels: _relabel(level_labels, "label", acc),
            reversed(levels),
        )
        return materialise(labels.select("member", "label"))


def find_clusters(links: DataFrame) -> DataFrame:
    """Return ``member, cluster_id, cluster_size`` for every member with a neighbour.

    A cluster is a connected component, identified by its minimum member.
    """
    labels = component_labels(
        _shared_links_with_hubs(links).select("member", "hub").toDF("a", "b")
    )
    clusters = labels.groupBy("label").agg(
        F.min("member").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(labels, clusters, ["label"]).select(
        "member", "cluster_id", "cluster_size"
    )


def _propagate_min_source(
    links: DataFrame, frontier: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    """Propagate the minimum source ID from ``member`` to ``tie``, or vice versa."""
    return (
        links.join(frontier, from_col)
        .groupBy(to_col)
        .agg(F.min("nearest_source").alias("nearest_source"))
    )


def distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``member, hops, nearest_source`` for every member reachable from ``sources``.

    If several sources are equally near, the one with the smallest ID is returned.

    Runs a multi-source breadth-first search. Frontiers are materialised so that Spark knows their
    size and avoids shuffling the links unless a frontier is large. Links of visited members are
    pruned each time the distance doubles.
    """
    spark = links.sparkSession
    visited_path = scratch_folder(spark, "distances")
    next_frontier = sources.select(
        "member", col("member").alias("nearest_source")
    ).distinct()
    reader = spark.read.schema(next_frontier.schema)
    previous_frontier = next_frontier.limit(0)
    with Workspace(spark) as workspace:
        links = workspace.write(_shared_links_with_hubs(links).drop("hub"))
        for hops in count():
            next_frontier.write.parquet(f"{visited_path}/hops={hops}")
            frontier = reader.parquet(f"{visited_path}/hops={hops}")
            tie_frontier = workspace.write(
                _propagate_min_source(links, frontier, "member", "tie")
            )
            if tie_frontier.isEmpty():
                break
            if hops.bit_count() == 1:
                old_links, links = links, workspace.write(
                    links.join(reader.parquet(visited_path), "member", "anti")
                )
                workspace.free(old_links)
            # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
            neighbours = _propagate_min_source(links, tie_frontier, "tie", "member")
            next_frontier = neighbours.join(
                frontier.union(previous_frontier), "member", "anti"
            )
            previous_frontier = frontier
    return reader.parquet(visited_path).select("member", "hops", "nearest_source")
