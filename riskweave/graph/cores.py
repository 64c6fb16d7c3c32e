"""K-core decomposition: the core number of each ID and mobile in the link graph.

A vertex's core number is the h-index of its neighbours' core numbers. Starting from the degrees
and applying that rule until convergence yields all core numbers (Montresor et al., 2013).
The edges are materialized once. Each iteration rewrites only the vertices' upper bounds, and
recomputes them only for neighbours of vertices whose bound just decreased.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.graph.components import find_component_roots
from riskweave.graph.contagion import get_shared_edges
from riskweave.operators.events import union_sides
from riskweave.operators.skew import split_join
from riskweave.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
)

# A decrease propagates only one hop per iteration, so periodically apply the full cascade at once.
PASSES_PER_CASCADE = 6


def _vertex_key(side: str) -> Column:
    return F.concat(F.lit(f"{side}:"), side)


def _with_neighbour_bound(adjacency: DataFrame, bounds: DataFrame) -> DataFrame:
    neighbour_bounds = bounds.selectExpr("vertex AS neighbour", "bound AS far_bound")
    return split_join(adjacency, neighbour_bounds, ["neighbour"])


def _compute_h_indices(adjacency: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute the h-index of neighbour bounds (``limit``) per ``vertex`` adjacent to a lowered one.

    Edges are pre-aggregated into counts per bound. The number of distinct bounds is less than
    sqrt(2 * edge count), so the collected list stays small even for high-degree vertices.
    """
    h_index = """
        aggregate(
            sort_array(collect_list(struct(bound, edges)), false),
            named_struct('edges', 0L, 'h', 0L),
            (so_far, next) -> named_struct(
                'edges', so_far.edges + next.edges,
                'h', greatest(so_far.h, least(next.bound, so_far.edges + next.edges))
            )
        ).h
    """
    lowered_vertices = bounds.where("lowered").select("vertex")
    affected_vertices = (
        split_join(adjacency, lowered_vertices, ["vertex"])
        .selectExpr("neighbour AS vertex")
        .distinct()
    )
    return (
        _with_neighbour_bound(
            split_join(adjacency, affected_vertices, ["vertex"]), bounds
        )
        .groupBy("vertex", F.col("far_bound").alias("bound"))
        .agg(F.count("*").alias("edges"))
        .groupBy("vertex")
        .agg(F.expr(h_index).alias("limit"))
    )


def _compute_cascade_limits(adjacency: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return ``vertex, limit`` for vertices whose bounds are guaranteed to decrease in a cascade.

    A vertex is *tight* if it has no more supporting neighbours than its bound requires. If its
    bound decreases, so do those of its whole component of tight vertices with the same bound.
    """
    support = F.count_if(F.col("far_bound") >= F.col("bound")).alias("support")
    neighbour_bounds = _with_neighbour_bound(
        split_join(adjacency, bounds.where("bound > 1"), ["vertex"]), bounds
    )
    tight_vertices = materialize(
        neighbour_bounds.groupBy("vertex", "bound")
        .agg(support)
        .where("support <= bound")
    )
    tight_edges = _with_neighbour_bound(
        split_join(adjacency, tight_vertices, ["vertex"]), tight_vertices
    ).where("bound = far_bound")
    components = materialize(
        tight_vertices.join(
            find_component_roots(
                tight_edges.selectExpr("vertex AS a", "neighbour AS b")
            ),
            "vertex",
        )
    )
    cascade_roots = components.where("support < bound").select("root").distinct()
    return split_join(components, cascade_roots, ["root"]).selectExpr(
        "vertex", "bound - 1 AS limit"
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``side, entity, degree, core`` for every vertex with at least one edge."""
    edges = edges.dropna(subset="mobile")
    adjacency = materialize(
        get_shared_edges(edges)
        .select(_vertex_key("id").alias("a"), _vertex_key("mobile").alias("b"))
        .selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)")
    )
    bounds = materialize(
        adjacency.groupBy("vertex").agg(
            F.count("*").alias("bound"), F.lit(True).alias("lowered")
        )
    )
    for iteration in count(1):
        limits = _compute_h_indices(adjacency, bounds)
        if iteration % PASSES_PER_CASCADE == 0:
            limits = limits.union(_compute_cascade_limits(adjacency, bounds))
        next_bounds, lowered_count = materialize_with_aggregate(
            bounds.unionByName(limits, allowMissingColumns=True)
            .groupBy("vertex")
            .agg(F.min("bound").alias("bound"), F.min("limit").alias("limit"))
            .selectExpr(
                "vertex", "least(bound, limit) AS bound", "limit < bound AS lowered"
            ),
            F.count_if("lowered"),
        )
        drop_materialized(bounds)
        bounds = next_bounds
        if not lowered_count:
            break

    def get_vertex_cores(side: str) -> DataFrame:
        degrees = edges.groupBy(side).agg(F.count("*").alias("degree"))
        return degrees.join(
            bounds, _vertex_key(side) == F.col("vertex"), "left"
        ).selectExpr(f"{side} AS entity", "degree", "int(coalesce(bound, 1)) AS core")

    return union_sides(get_vertex_cores)
