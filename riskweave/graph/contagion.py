"""Proximity of each applicant to known defaulters in the link graph."""

import sys
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.graph.components import find_component_roots
from riskweave.operators.skew import find_hot_keys, split_join
from riskweave.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
)

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most IDs are reached within a few hops, after which the rest splits into small components.
FIRST_SPLIT_LEVEL = 4
MAX_COMPONENT_EDGES = 200_000

# Number of PageRank iterations between checkpoints, which truncate the query plan.
CHECKPOINT_INTERVAL = 5


def get_defaulted_ids(outcomes: DataFrame) -> DataFrame:
    """Return the distinct IDs that have defaulted on any loan."""
    return outcomes.where("defaulted AND id IS NOT NULL").select("id").distinct()


def get_shared_edges(edges: DataFrame) -> DataFrame:
    """Return edges whose mobile is shared by multiple IDs, with the ID count as ``holders``.

    Most mobiles are leaf vertices with a single ID, so the iterative algorithms skip them.
    """
    shared_mobiles = find_hot_keys(edges.dropna(subset="mobile"), ["mobile"], 1)
    return split_join(edges, shared_mobiles.toDF("mobile", "holders"), ["mobile"])


def _expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the mobiles adjacent to the frontier, each with the smallest seed that reaches it."""
    by_mobile = split_join(edges, frontier, ["id"]).groupBy("mobile")
    return by_mobile.agg(F.min("nearest").alias("nearest"))


def _search_component(piece: pa.Table) -> pa.Table:
    """Continue the BFS in memory within one component, starting from its frontier mobiles."""
    ids_by_mobile = defaultdict(list)
    mobiles_by_id = defaultdict(list)
    frontier = set()
    for edge in piece.to_pylist():
        ids_by_mobile[edge["mobile"]].append(edge["id"])
        mobiles_by_id[edge["id"]].append(edge["mobile"])
        if edge["nearest"] is not None:
            frontier.add((1, edge["nearest"], edge["mobile"]))
    queue, visited = sorted(frontier), []
    for hops, nearest, mobile in queue:
        for applicant_id in filter(
            mobiles_by_id.__contains__, ids_by_mobile.pop(mobile, ())
        ):
            visited.append({"id": applicant_id, "further": hops, "nearest": nearest})
            queue += [
                (hops + 1, nearest, next_mobile)
                for next_mobile in mobiles_by_id.pop(applicant_id)
            ]
    return pa.Table.from_pylist(visited)


def _search_small_components(
    unvisited_edges: DataFrame, frontier_mobiles: DataFrame, max_component_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Finish the BFS in small components; return their results and the large components' edges.

    Components without a frontier mobile are unreachable and excluded from both outputs.
    """
    representatives = unvisited_edges.groupBy("mobile").agg(F.min("id").alias("b"))
    star_edges = split_join(unvisited_edges, representatives, ["mobile"]).selectExpr(
        "id AS a", "b"
    )
    edges_with_root = split_join(
        unvisited_edges,
        find_component_roots(star_edges).toDF("id", "root"),
        ["id"],
        "left",
    )
    component_edges = materialize(
        split_join(edges_with_root, frontier_mobiles, ["mobile"], "left").withColumn(
            "root", F.coalesce("root", "id")
        )
    )
    sizes = component_edges.groupBy("root").agg(
        F.count("*").alias("edges"), F.count("nearest").alias("offers")
    )
    reachable_edges = split_join(component_edges, sizes.where("offers > 0"), ["root"])
    small_components = reachable_edges.where(
        F.col("edges") <= max_component_edges
    ).groupBy("root")
    return (
        small_components.applyInArrow(
            _search_component, "id string, further long, nearest string"
        ),
        reachable_edges.where(F.col("edges") > max_component_edges).select(
            "id", "mobile"
        ),
    )


def hops_to_seeds(
    edges: DataFrame, seeds: DataFrame, max_component_edges: int = MAX_COMPONENT_EDGES
) -> DataFrame:
    """Return each ID's distance in ``hops`` to its ``nearest`` seed; ties go to the smallest seed.

    This is a multi-source breadth-first search (BFS). A mobile propagates only the smallest seed
    that reaches it, so a level's cost scales with the edges it visits rather than with ID pairs.
    After 4, 8, 16, ... levels, each unvisited component with at most ``max_component_edges`` edges
    is searched to completion within a single task, so long chains need no extra levels.
    """
    ids = edges.select("id").distinct()
    active_edges = materialize(get_shared_edges(edges).select("id", "mobile"))
    initial_frontier = ids.join(seeds, "id", "left_semi").selectExpr(
        "id", "0 AS hops", "id AS nearest"
    )
    frontier, frontier_size = materialize_with_aggregate(initial_frontier, F.count("*"))
    visited_dfs = [frontier]
    recent_levels = frontier
    hops = 0
    next_split_level = FIRST_SPLIT_LEVEL
    while frontier_size:
        frontier_mobiles = _expand_frontier(active_edges, frontier)
        if hops == next_split_level:
            frontier_mobiles = materialize(frontier_mobiles)
            next_split_level = 2 * hops
            visited = reduce(DataFrame.unionByName, visited_dfs)
            unvisited_edges = materialize(
                split_join(active_edges, visited, ["id"], "left_anti")
            )
            drop_materialized(active_edges)
            local_results, remaining_edges = _search_small_components(
                unvisited_edges, frontier_mobiles, max_component_edges
            )
            visited_dfs.append(
                local_results.selectExpr(
                    "id", f"int({hops} + further) AS hops", "nearest"
                )
            )
            active_edges = materialize(remaining_edges)
        hops += 1
        # The graph is undirected, so any revisited ID must be in one of the last two levels.
        next_frontier, frontier_size = materialize_with_aggregate(
            split_join(active_edges, frontier_mobiles, ["mobile"])
            .select("id", F.lit(hops).alias("hops"), "nearest")
            .unionByName(recent_levels)
            .groupBy("id")
            .agg(F.min("hops").alias("hops"), F.min("nearest").alias("nearest"))
            .where(F.col("hops") == hops),
            F.count("*"),
        )
        recent_levels = frontier.unionByName(next_frontier)
        frontier = next_frontier
        visited_dfs.append(next_frontier)
    return ids.join(reduce(DataFrame.unionByName, visited_dfs), "id", "left")


def personalised_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    num_iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Compute each linked ID's personalised PageRank ``score``, starting each seed at 1.

    In each iteration, an ID splits its score among its mobiles, and each mobile splits its total
    among its IDs. An ID's unshared mobiles only return score to it, so they collapse into one edge.
    """
    edges = edges.dropna(subset="mobile")
    shared_mobiles = find_hot_keys(edges, ["mobile"], 1).toDF("mobile", "holders")
    degrees = (
        edges.groupBy("id")
        .agg(F.count("*").alias("degree"))
        .join(seeds.withColumn("seed", F.lit(1.0)), "id", "left")
        .fillna({"seed": 0.0})
    )
    collapsed_edges = (
        split_join(edges, shared_mobiles, ["mobile"], "left")
        .groupBy("id", "holders", F.expr("IF(holders > 1, mobile, NULL)"))
        .agg(F.min("mobile").alias("mobile"), F.count("*").alias("mobiles"))
    )
    transitions = materialize(
        split_join(collapsed_edges, degrees, ["id"]).selectExpr(
            "id",
            "mobile",
            "seed",
            "mobiles / degree AS out",
            "1 / coalesce(holders, 1) AS back",
        )
    )

    scores = transitions.groupBy("id").agg(F.max("seed").alias("score"))
    next_score = restart_prob * F.max("seed") + (1 - restart_prob) * F.expr(
        "sum(received * back)"
    )
    for iteration in range(1, num_iterations + 1):
        by_mobile = split_join(transitions, scores, ["id"]).groupBy("mobile")
        contributions = split_join(
            transitions,
            by_mobile.agg(F.expr("sum(score * out) AS received")),
            ["mobile"],
        )
        scores = contributions.groupBy("id").agg(next_score.alias("score"))
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            scores = materialize(scores)
    return scores
