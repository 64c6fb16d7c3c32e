"""Test graph algorithms against reference implementations, using a hub, rings and a chain."""

import random
from collections import Counter, defaultdict

import pytest

from riskweave.graph import contagion
from riskweave.graph.communities import detect_communities
from riskweave.graph.components import identity_clusters, link_components
from riskweave.graph.contagion import hops_to_seeds, personalised_pagerank
from riskweave.graph.cores import core_numbers
from tests.support import (
    NEW_YEAR,
    assert_same_rows,
    event,
    make_df,
    id_events,
    written_plans,
)

SEEDS = {"i3", "i17", "i40", "chain0", "alone", "stranger"}

# (member, phone) edges for three members and two phones. Only member b links to both.
FAMILY = ("ax", "bx", "by", "cy")


def ring(prefix: str, num_ids: int, num_mobiles: int) -> set[tuple[str, str]]:
    return {
        (f"{prefix}{i}", f"{prefix}-phone{m}")
        for i in range(num_ids)
        for m in range(num_mobiles)
    }


def chain(length: int) -> set[tuple[str, str]]:
    return {
        (f"chain{n + step}", f"between{n}") for n in range(length) for step in (0, 1)
    }


def sample_edges() -> set[tuple[str, str | None]]:
    rng = random.Random(0)
    # These mobile values collide with ID values but must remain distinct vertices.
    random_edges = {
        (f"i{rng.randrange(90)}", f"i{rng.randrange(120)}") for _ in range(170)
    }
    hub = {(f"i{n}", "hub") for n in range(0, 90, 3)}
    unshared = {("alone", None), ("apart", None), ("i3", None), ("single", "own")}
    return (
        random_edges
        | hub
        | unshared
        | chain(6)
        | ring("r", 5, 4)
        | ring("s", 3, 7)
        | {("r0", "hub")}
    )


def build_adjacency(edges) -> dict[tuple, set[tuple]]:
    neighbours = defaultdict(set)
    for key, mobile in edges:
        neighbours["id", key] |= {("mobile", mobile)} if mobile else set()
        if mobile:
            neighbours["mobile", mobile].add(("id", key))
    return dict(neighbours)


def distances(neighbours, start) -> dict[tuple, int]:
    depths, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbour in neighbours[vertex] - depths.keys():
            depths[neighbour] = depths[vertex] + 1
            queue.append(neighbour)
    return depths


def make_edges_df(spark, edges):
    return make_df(spark, sorted(edges, key=repr), "id string, mobile string")


@pytest.fixture
def seeds(spark):
    return make_df(spark, [(seed,) for seed in SEEDS], "id string")


def test_connected_components_with_long_chain(spark):
    edges = sample_edges() | chain(150)
    neighbours = build_adjacency(edges)
    expected = []
    for key in {key for key, _ in edges}:
        reachable = distances(neighbours, ("id", key))
        ids = [name for side, name in reachable if side == "id"]
        expected.append((key, min(ids), len(ids), len(reachable) - len(ids)))
    assert_same_rows(link_components(make_edges_df(spark, edges)), expected)


def test_identity_clusters_match_only_on_same_attribute(spark):
    events = id_events(
        spark,
        C=[event(NEW_YEAR, deviceid="null")],
        B=[event(NEW_YEAR, deviceid="null"), event(NEW_YEAR, qqnumber="7")],
        D=[event(NEW_YEAR, qqnumber="7", accountemail="")],
        other_kind=[event(NEW_YEAR, deviceid="7", accountemail="")],
        bad_time=[event("x", qqnumber="7"), event(NEW_YEAR)],
        no_events=[event("x", qqnumber="7")],
    )
    singletons = [(key, key, 1) for key in ("other_kind", "bad_time")]
    assert_same_rows(
        identity_clusters(events), [(key, "B", 3) for key in "BCD"] + singletons
    )


def nearest_seeds(edges) -> list[tuple]:
    neighbours = build_adjacency(edges)
    candidates = defaultdict(list)
    for seed in SEEDS.intersection(key for key, _ in edges):
        for vertex, distance in distances(neighbours, ("id", seed)).items():
            candidates[vertex].append((distance // 2, seed))
    return [
        (key, *min(candidates["id", key], default=(None, None))) for key in dict(edges)
    ]


@pytest.mark.parametrize("piece_edges", [6, contagion.MAX_COMPONENT_EDGES])
def test_hops_to_nearest_seed(spark, seeds, piece_edges):
    # The chain has a seed at either end, and a tie in the middle.
    edges = sample_edges() | chain(19) | {("chain19", "far"), ("i40", "far")}
    result_df = hops_to_seeds(make_edges_df(spark, edges), seeds, piece_edges)
    assert_same_rows(result_df, nearest_seeds(edges))


def test_hops_on_long_chain_converge_in_few_iterations(spark, seeds):
    edges = (
        sample_edges()
        | chain(1_000)
        | ring("dense", 30, 20)
        | {("chain1000", "dense-phone0")}
    )
    with written_plans() as plans:
        assert_same_rows(
            hops_to_seeds(make_edges_df(spark, edges), seeds), nearest_seeds(edges)
        )
    assert len(plans) < 40


def test_personalised_pagerank_matches_power_iteration(spark, seeds):
    edges = sample_edges()
    neighbours = {
        vertex: adjacent
        for vertex, adjacent in build_adjacency(edges).items()
        if adjacent
    }
    initial = {
        vertex: float(vertex[1] in SEEDS) for vertex in neighbours if vertex[0] == "id"
    }

    def propagate(vertex_scores):
        contribs = Counter()
        for vertex, score in vertex_scores.items():
            for neighbour in neighbours[vertex]:
                contribs[neighbour] += score / len(neighbours[vertex])
        return contribs

    scores = initial
    for _ in range(10):
        contribs = propagate(propagate(scores))
        scores = {
            vertex: 0.15 * seed + 0.85 * contribs[vertex]
            for vertex, seed in initial.items()
        }
    expected = [(key, score) for (_, key), score in scores.items()]
    assert_same_rows(
        personalised_pagerank(make_edges_df(spark, edges), seeds), expected
    )


@pytest.mark.parametrize("length", [6, 1_000])
def test_core_numbers_match_peeling(spark, length):
    # The first half of the chain connects two rings; the second half is a dangling path.
    ring_links = {("chain0", "r-phone0"), (f"chain{length // 2}", "dense-phone0")}
    edges = sample_edges() | chain(length) | ring("dense", 30, 20) | ring_links
    remaining = {
        vertex: adjacent
        for vertex, adjacent in build_adjacency(edges).items()
        if adjacent
    }
    degrees = {vertex: len(adjacent) for vertex, adjacent in remaining.items()}
    expected, core = [], 0
    while remaining:
        min_degree_vertex = min(remaining, key=lambda vertex: len(remaining[vertex]))
        core = max(core, len(remaining[min_degree_vertex]))
        expected.append((*min_degree_vertex, degrees[min_degree_vertex], core))
        for neighbour in remaining.pop(min_degree_vertex):
            remaining[neighbour].remove(min_degree_vertex)
    with written_plans() as plans:
        assert_same_rows(core_numbers(make_edges_df(spark, edges)), expected)
    assert len(plans) < 80


def test_shared_hub_does_not_merge_ring_communities(spark):
    rings = ring("a", 6, 3) | ring("b", 5, 4) | ring("large", 60, 10)
    hub = {(key, "hub") for key, _ in rings} | {
        (f"passer{n}", "hub") for n in range(40)
    }
    bridge = {("a5", "bridge"), ("b4", "bridge")}
    result_df = detect_communities(
        make_edges_df(spark, rings | hub | bridge | {("alone", None)})
    )
    sizes = {"a": 6, "b": 5, "large": 60}
    expected = [
        (f"{name}{i}", f"{name}0", n) for name, n in sizes.items() for i in range(n)
    ]
    singletons = ["alone", *(f"passer{n}" for n in range(40))]
    assert_same_rows(result_df, expected + [(key, key, 1) for key in singletons])


def test_shared_agent_does_not_merge_family_communities(spark):
    families = [f"f{n:02}" for n in range(30)]
    edges = {
        (f"{f}{member}", f"{f}-{phone}") for f in families for member, phone in FAMILY
    }
    edges |= {("agent", f"{family}-x") for family in families}
    labels = {
        row.id: row.community
        for row in detect_communities(make_edges_df(spark, edges)).collect()
    }
    assert all(labels[f"{f}a"] == labels[f"{f}b"] == labels[f"{f}c"] for f in families)
    assert len(set(labels.values())) == len(families)


def test_agents_of_degree_20_and_21_have_equal_community_sizes(spark):
    families = {
        f"f{degree}-{n:02}": f"agent{degree}"
        for degree in (20, 21)
        for n in range(degree)
    }
    edges = {
        (f"{f}{member}", f"{f}-{phone}") for f in families for member, phone in FAMILY
    }
    edges |= {(agent, f"{family}-x") for family, agent in families.items()}
    sizes = {
        row.id: row.ids
        for row in detect_communities(make_edges_df(spark, edges)).collect()
    }
    assert sizes["agent20"] == sizes["agent21"] and set(sizes.values()) == {3, 4}
