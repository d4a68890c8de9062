"""Test clusters and distances against a brute-force BFS, and on long chains and high-degree nodes."""

from datetime import datetime
from random import Random

from pyspark.sql import functions as F

from tallyhouse.operators import graph
from tallyhouse.plans import keys
from tallyhouse.sources.schemas import ACCESS_LOG
from tests.support.awkward import write_tables
from tests.support.compare import assert_rows
from tests.support.frames import create_df

EDGE_COLUMNS = {"member": "string", "tie": "string"}


def build_chain_graph(members: list[str]) -> set[tuple[str, str]]:
    return {
        (member, left)
        for left, right in zip(members, members[1:])
        for member in (left, right)
    }


def build_mixed_graph() -> set[tuple[str, str]]:
    """Build a graph with a chain, a cycle, a high-degree node, isolated members and random edges."""
    rng = Random(5)
    return {
        *build_chain_graph([f"c{n}" for n in rng.sample(range(9), 9)]),
        *build_chain_graph(["r0", "r1", "r2", "r3", "r0"]),
        *((f"m{n}", "crowd") for n in range(20)),
        *((f"m{rng.randrange(10, 50)}", f"t{rng.randrange(25)}") for _ in range(50)),
        ("alone", "own"),
    }


def compute_hop_distances(source: str, edges: set[tuple[str, str]]) -> dict[str, int]:
    hops, frontier = {}, {source}
    while frontier:
        hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
        frontier_ties = {tie for member, tie in edges if member in frontier}
        frontier = {member for member, tie in edges if tie in frontier_ties} - set(hops)
    return hops


def test_clusters_match_brute_force(spark):
    edges = build_mixed_graph()
    reachable = {member: compute_hop_distances(member, edges) for member, _ in edges}
    expected = [
        (member, min(component), len(component))
        for member, component in reachable.items()
        if len(component) > 1
    ]
    assert_rows(graph.find_clusters(create_df(spark, EDGE_COLUMNS, edges)), expected)


def test_distances_match_brute_force(spark):
    edges = build_mixed_graph()
    sources = ["c3", "r0", "r2", "m4", "m3", "alone", "unknown"]
    candidates = sorted(
        (hops, source, member)
        for source in sources
        for member, hops in compute_hop_distances(source, edges).items()
    )
    nearest = {
        member: (member, hops, source) for hops, source, member in reversed(candidates)
    }
    sources_df = create_df(
        spark, {"member": "string"}, [(source,) for source in sources * 2]
    )
    distances_df = graph.distances(create_df(spark, EDGE_COLUMNS, edges), sources_df)
    assert_rows(distances_df, nearest.values())


def test_long_chain_converges_in_few_contractions(spark, monkeypatch):
    levels = []
    original_merge_targets = graph._merge_targets

    def spy_merge_targets(edges, level):
        levels.append(level)
        return original_merge_targets(edges, level)

    monkeypatch.setattr(graph, "_merge_targets", spy_merge_targets)
    edges_df = create_df(
        spark, EDGE_COLUMNS, build_chain_graph([f"{n:04d}" for n in range(1000)])
    )
    sizes_df = (
        graph.find_clusters(edges_df).groupBy("cluster_id").agg(F.max("cluster_size"))
    )
    assert_rows(sizes_df, [("0000", 1000)])
    assert max(levels) <= 20


def test_queries_traverse_account_chain_into_high_degree_account(spark, tmp_path):
    owners = [f"c{n:02d}" for n in range(12)]
    noon = datetime(2022, 5, 2, 12)
    links = [(account, owner) for owner, account in build_chain_graph(owners)]
    links += [
        ("crowd", owner) for owner in (owners[-1], *(f"m{n}" for n in range(60_000)))
    ]
    requests = [
        {
            "ts": noon,
            "owner_id": owner,
            "key_id": f"key-{owner}",
            "log_date": noon.date(),
        }
        for owner in ("c00", "m7")
    ]
    tables = {
        "account_owners": links,
        "access_keys": [("key-c00", None, None, datetime(2022, 1, 1))],
        "access_log": [tuple(map(request.get, ACCESS_LOG)) for request in requests],
    }
    data_dir = write_tables(tmp_path, tables)

    clusters_df = keys.identity_clusters(spark, data_dir)
    assert_rows(
        clusters_df.groupBy("cluster_id", "cluster_size").count(),
        [("c00", 60_012, 60_012)],
    )
    assert_rows(keys.weekly_active_clusters(spark, data_dir), [(noon.date(), 2, 1, 2)])
    exposure_df = keys.revoked_key_exposure(spark, data_dir).groupBy("hops").count()
    assert_rows(exposure_df, [*((hops, 1) for hops in range(12)), (12, 60_000)])


def test_empty_edges_or_sources_return_no_rows(spark):
    empty_sources_df = create_df(spark, {"member": "string"}, [])
    assert_rows(graph.find_clusters(create_df(spark, EDGE_COLUMNS, [])), [])
    assert_rows(
        graph.distances(
            create_df(spark, EDGE_COLUMNS, build_mixed_graph()), empty_sources_df
        ),
        [],
    )
