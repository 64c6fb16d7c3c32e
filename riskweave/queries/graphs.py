"""Queries that detect fraud rings and risk contagion in the graph of shared identifiers."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.graph import components, contagion
from riskweave.graph.communities import detect_communities
from riskweave.graph.cores import core_numbers
from riskweave.operators import overlaps, sharing
from riskweave.plans.common import build_edges, load_events
from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import materialize


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build_edges(Inputs.in_folder(spark, data_dir)))


def _load_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    return contagion.get_defaulted_ids(
        Inputs.in_folder(spark, data_dir)["loan_outcomes"]
    )


def applicants_sharing_mobiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of applicants that share at least three linked phone numbers."""
    pairs = overlaps.find_overlapping_sets(
        _load_edges(spark, data_dir).dropna(), min_shared=3
    )
    return pairs.withColumnRenamed("similarity", "overlap")


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other applicants share a phone number with each applicant."""
    return sharing.estimate_two_hop_reach(_load_edges(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of applicants linked by shared phone numbers."""
    return components.link_components(_load_edges(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of IDs linked by shared devices, emails or chat accounts."""
    return components.identity_clusters(
        load_events(Inputs.in_folder(spark, data_dir), "id")
    )


def hops_to_defaulter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hops from each applicant to the nearest defaulter, one per shared phone number."""
    return contagion.hops_to_seeds(
        _load_edges(spark, data_dir), _load_defaulters(spark, data_dir)
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score applicants by personalised PageRank over shared numbers, seeded from defaulters."""
    return contagion.personalised_pagerank(
        _load_edges(spark, data_dir), _load_defaulters(spark, data_dir)
    )


def link_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each applicant and phone number in the link graph."""
    return core_numbers(_load_edges(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of applicants in the link graph, including its giant component."""
    return detect_communities(_load_edges(spark, data_dir))
