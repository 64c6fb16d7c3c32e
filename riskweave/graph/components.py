"""Connected components of IDs that share items, computed by iterative graph contraction.

In each iteration, every vertex merges into the neighbour that comes first in a pseudo-random order.
The graph shrinks by a constant factor per iteration, so even a long referral chain needs only a
logarithmic number of iterations, each on less data than the previous one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.sharing import PERSONAL_KINDS
from riskweave.operators.skew import split_join
from riskweave.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
)


def _remap_vertices(df: DataFrame, vertex_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with the vertex it was merged into, if any."""
    joined = split_join(df, mapping.toDF(vertex_col, "_into"), [vertex_col], "left")
    return joined.withColumn(vertex_col, F.coalesce("_into", vertex_col)).drop("_into")


def _find_local_roots(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` to a ``root`` by taking two steps to the min-hash neighbour or itself."""
    parents = (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (vertex, root)")
        .groupBy("vertex")
        .agg(F.expr("min_by(root, (xxhash64(root), root)) AS root"))
    )
    return _remap_vertices(parents, "root", parents)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``vertex, root`` for the ``a, b`` edge list; connected vertices share a root."""

    def deduplicate_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
        ordered = pairs.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        return materialize_with_aggregate(ordered.distinct(), F.count("*"))

    mappings = []
    current_edges, edge_count = deduplicate_edges(edges)
    while edge_count:
        mappings.append(materialize(_find_local_roots(current_edges)))
        contracted, edge_count = deduplicate_edges(
            _remap_vertices(
                _remap_vertices(current_edges, "a", mappings[-1]), "b", mappings[-1]
            )
        )
        drop_materialized(current_edges)
        current_edges = contracted

    # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
    roots = mappings.pop() if mappings else current_edges.toDF("vertex", "root")
    for mapping in reversed(mappings):
        roots = _remap_vertices(mapping, "root", roots)
    return roots


def find_connected_components(
    id_items: DataFrame, item_cols: Sequence[str]
) -> DataFrame:
    """Return each ``id``'s ``component`` (its smallest ID) with ``ids`` and ``items`` counts.

    ``id_items`` must have distinct rows of ``id`` and ``item_cols``; null items create no edges.
    IDs that share an item are linked to the smallest of them, forming a star rather than a clique.
    """
    non_null_items = id_items.dropna(subset=list(item_cols))
    representatives = non_null_items.groupBy(*item_cols).agg(
        F.min("id").alias("b"), F.count("*").alias("holders")
    )
    star_edges = split_join(
        non_null_items, representatives.where("holders > 1"), item_cols
    ).selectExpr("id AS a", "b")
    item_counts = (
        id_items.selectExpr("id", "0 AS items")
        .unionByName(representatives.selectExpr("b AS id", "1 AS items"))
        .groupBy("id")
        .agg(F.sum("items").alias("items"))
    )
    roots = find_component_roots(star_edges)
    members = materialize(
        _remap_vertices(item_counts.withColumn("root", F.col("id")), "root", roots)
    )
    totals = members.groupBy("root").agg(
        F.min("id").alias("component"),
        F.count("*").alias("ids"),
        F.sum("items").alias("items"),
    )
    return split_join(members.drop("items"), totals, ["root"]).drop("root")


def link_components(edges: DataFrame) -> DataFrame:
    """Return each ID's link graph ``component`` with its ``ids`` and ``mobiles`` counts."""
    return find_connected_components(edges, ["mobile"]).withColumnRenamed(
        "items", "mobiles"
    )


def identity_clusters(id_events: DataFrame) -> DataFrame:
    """Return each ID's ``cluster`` and its size, linking IDs by device, e-mail or chat account."""
    identifiers = materialize(
        id_events.unpivot("entity", list(PERSONAL_KINDS), "kind", "identifier")
        .selectExpr("entity AS id", "kind", "nullif(identifier, '') AS identifier")
        .distinct()
    )
    components = find_connected_components(identifiers, ["kind", "identifier"])
    return components.selectExpr("id", "component AS cluster", "ids")
