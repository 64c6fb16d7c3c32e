"""Queries on the links between applicants and phone numbers."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.times import LOOKBACK_DAYS
from riskweave.operators import links, overlaps, screening, sharing
from riskweave.operators.activity import compute_borrowing_features
from riskweave.operators.events import union_sides
from riskweave.operators.workload import history_sizes, plan_routes
from riskweave.plans import maintenance
from riskweave.plans.common import (
    PREVIEW_ROWS,
    load_applications,
    load_cutoffs,
    build_edges,
    load_events,
    compute_top_links,
)
from riskweave.plans.features import extract_link_graph
from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import materialize
from riskweave.sources.tables import Target


def explode_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ID event and distinct number in its contact list."""
    return links.event_contacts(load_events(Inputs.in_folder(spark, data_dir), "id"))


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ID-to-contact edges with event counts and first and last event times."""
    return links.contact_edges(load_events(Inputs.in_folder(spark, data_dir), "id"))


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's mention count at every cutoff where it increased, regardless of rank."""
    inputs = Inputs.in_folder(spark, data_dir)
    mention_deltas = links.compute_mention_deltas(
        load_cutoffs(inputs), load_events(inputs, "id")
    )
    return mention_deltas.withColumnRenamed("link", "mobile")


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's top 50 linked phone numbers as of application time."""
    return compute_top_links(Inputs.in_folder(spark, data_dir))


def top_links_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 linked phone numbers over the 720 days before each application."""
    return compute_top_links(Inputs.in_folder(spark, data_dir), LOOKBACK_DAYS)


def top_device_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's top 50 linked devices and contacts as of application time."""
    inputs = Inputs.in_folder(spark, data_dir)
    return links.rank_history_links(
        load_cutoffs(inputs), inputs["id_histories"], "deviceid"
    )


def link_routes(spark: SparkSession, data_dir: str, tasks: int = 200) -> DataFrame:
    """Return each applicant's estimated link-ranking cost and route for the given task count."""
    inputs = Inputs.in_folder(spark, data_dir)
    sizes = history_sizes(inputs["id_histories"], "id")
    workloads = materialize(links.estimate_link_workloads(load_cutoffs(inputs), sizes))
    return plan_routes(workloads, tasks=tasks).label(
        workloads.select("id", "cutoffs", "events", "work")
    )


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges between applicants and their top links, without saving them."""
    return build_edges(Inputs.in_folder(spark, data_dir))


def preview_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten edges of the link graph, ordered by ID and mobile."""
    return link_edges(spark, data_dir).orderBy("id", "mobile").limit(PREVIEW_ROWS)


def link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the link graph and the histories of its IDs and mobiles, and return its edges."""
    return extract_link_graph(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    ).edges


def edges_with_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link graph's edges combined with each applicant's declared mobile."""
    inputs = Inputs.in_folder(spark, data_dir)
    return links.with_declared_edges(build_edges(inputs), load_applications(inputs))


def cohort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs and mobiles in the link graph."""
    edges = materialize(link_edges(spark, data_dir))
    return union_sides(lambda side: links.cohort_keys(edges, side))


def cohort_id_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows for the IDs in the link graph."""
    inputs = Inputs.in_folder(spark, data_dir)
    return links.cohort_histories(inputs["id_histories"], build_edges(inputs), "id")


def cohort_mobile_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows for the mobiles in the link graph."""
    inputs = Inputs.in_folder(spark, data_dir)
    return links.cohort_histories(
        inputs["mobile_histories"], build_edges(inputs), "mobile"
    )


def cohort_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the link graph's ID and mobile histories and return row and event counts per key."""
    graph = extract_link_graph(Inputs.in_folder(spark, data_dir), Target.scratch(spark))
    return union_sides(
        lambda side: links.cohort_sizes(graph.cohorts[side].sizes, graph.edges, side)
    )


def declared_mobile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each declared mobile's link to its applicant and count other IDs that used it."""
    inputs = Inputs.in_folder(spark, data_dir)
    return screening.check_declared_mobiles(
        load_applications(inputs),
        load_events(inputs, "id"),
        load_events(inputs, "mobile"),
    )


def multi_partner_borrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lenders each applicant and their linked numbers applied to before the cutoff."""
    inputs = Inputs.in_folder(spark, data_dir)
    return compute_borrowing_features(
        load_cutoffs(inputs),
        compute_top_links(inputs),
        load_events(inputs, "id"),
        load_events(inputs, "mobile"),
    )


def neighbour_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each application's links to other applicants and known defaulters as of the cutoff."""
    inputs = Inputs.in_folder(spark, data_dir)
    return screening.neighbour_defaults(
        load_cutoffs(inputs), compute_top_links(inputs), inputs["loan_outcomes"]
    )


def heavy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter numbers (e.g. placeholders, brokers) with at least 0.1% of all mentions."""
    return sharing.find_heavy_hitter_links(
        load_events(Inputs.in_folder(spark, data_dir), "id")
    )


def similar_contact_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ID pairs whose contact lists have 5+ numbers each and Jaccard similarity >= 0.5."""
    contacts = materialize(contact_edges(spark, data_dir).select("id", "contact"))
    return overlaps.find_similar_sets(contacts, min_similarity=0.5, min_size=5)


def refresh_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the link graph, update it from the feed, and return the changed edges."""
    return maintenance.refresh_link_graph(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )
