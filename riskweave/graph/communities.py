"""Applicant community detection by weighted label propagation over shared mobile numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.graph.contagion import get_shared_edges
from riskweave.operators.skew import split_join
from riskweave.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
)

# Smoothly down-weight IDs with many shared mobiles, such as agents. Weight halves at this degree.
HALF_VOTE_NUMBERS = 8


def _select_top_labels(
    candidates: DataFrame, vertex_col: str, weight_expr: str
) -> DataFrame:
    """Select the ``label`` with the most ``votes`` per vertex, breaking ties by smallest label."""
    return (
        candidates.groupBy(vertex_col, "label")
        .agg(F.expr(f"round(sum({weight_expr}), 9) AS votes"))
        .groupBy(vertex_col)
        .agg(
            F.expr("min_by(label, (-votes, label)) AS label"),
            F.max("votes").alias("votes"),
        )
    )


def detect_communities(edges: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Return each ID's ``community`` (its smallest member ID) and the community size, ``ids``.

    In each iteration, every mobile adopts the highest-weighted label among its IDs, then every ID
    adopts the highest-weighted label among its mobiles. Updating one side at a time prevents label
    oscillation. A mobile with n IDs has weight 1 / sqrt(n - 1), and an ID needs a total weight of
    ``min_support`` to adopt a label. A placeholder number alone therefore links no IDs, which
    splits the giant component, while a ring sharing several numbers is not absorbed through a
    single bridge. Iteration stops when a label assignment repeats.
    """
    shared_edges = get_shared_edges(edges)
    degrees = shared_edges.groupBy("id").agg(F.count("*").alias("numbers"))
    edges_with_degree = materialize(split_join(shared_edges, degrees, ["id"]))
    labels = materialize(
        edges_with_degree.selectExpr("id", "id AS label", "1D AS votes").distinct()
    )
    # Weight each ID's vote by its label's support, so labels spread from strongly linked members.
    vote_expr = f"votes / (1 + pow(numbers / {HALF_VOTE_NUMBERS}, 2))"
    checksums = []
    while len(checksums) == len(set(checksums)):
        mobile_labels = _select_top_labels(
            split_join(edges_with_degree, labels, ["id"]), "mobile", vote_expr
        )
        candidates = split_join(
            edges_with_degree, mobile_labels.drop("votes"), ["mobile"]
        )
        label = F.when(F.col("votes") >= min_support, F.col("label")).otherwise(
            F.col("id")
        )
        id_labels = _select_top_labels(candidates, "id", "1 / sqrt(holders - 1)")
        next_labels, checksum = materialize_with_aggregate(
            id_labels.select("id", label.alias("label"), "votes"),
            F.bit_xor(F.xxhash64("id", "label")),
        )
        drop_materialized(labels)
        labels = next_labels
        checksums.append(checksum)

    members = edges.select("id").distinct().join(labels.drop("votes"), "id", "left")
    members = members.withColumn("label", F.coalesce("label", "id"))
    sizes = members.groupBy("label").agg(
        F.min("id").alias("community"), F.count("*").alias("ids")
    )
    return split_join(members, sizes, ["label"]).drop("label")
