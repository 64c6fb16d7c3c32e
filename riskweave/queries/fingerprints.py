"""Queries on signatures, fingerprints, neighbourhoods and activity counts."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import neighbourhoods, screening
from riskweave.operators.activity import get_applicant_activity, count_events_by_window
from riskweave.operators.applications import distinct_cutoffs
from riskweave.operators.events import union_sides
from riskweave.operators.neighbourhoods import OTHER_SIDE
from riskweave.operators.signatures import (
    SignatureRules,
    digit_columns,
    with_fingerprint,
)
from riskweave.plans import maintenance
from riskweave.plans.common import (
    load_applications,
    load_cutoffs,
    build_edges,
    load_events,
    compute_signatures,
    compute_top_links,
)
from riskweave.plans.features import (
    ROLL_UP_COLUMNS,
    Measured,
    Neighbourhoods,
    build_neighbourhoods,
    compute_fingerprints,
    run_offline_features,
)
from riskweave.plans.reruns import Run, replay_runs
from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import materialize
from riskweave.sources.tables import Target

# A year-end run, a rolling one-year run with the first quarter's feed, and a full run.
QUARTERLY_RUNS = (
    Run(cutoffs_before="2024-01-01", takes_feed=False),
    Run(
        cutoffs_from="2023-04-01",
        cutoffs_before="2024-04-01",
        received_before="2024-04-01",
    ),
    Run(),
)


def _materialize_edges(inputs: Inputs) -> DataFrame:
    return materialize(build_edges(inputs))


def _build_fingerprints(
    inputs: Inputs, edges: DataFrame | None, side: str
) -> DataFrame:
    return compute_fingerprints(inputs, side, Measured.whole(inputs, side), edges)


def _materialize_neighbourhoods(inputs: Inputs) -> Neighbourhoods:
    get_edges = cache(lambda: _materialize_edges(inputs))

    def get_fingerprints(side: str) -> DataFrame:
        return _build_fingerprints(
            inputs, get_edges() if side == "mobile" else None, side
        )

    return build_neighbourhoods(
        inputs, Target.scratch(inputs.spark), get_edges, get_fingerprints
    )


def _labelled_edges(inputs: Inputs, edges: DataFrame, side: str) -> DataFrame:
    return neighbourhoods.edge_fingerprints(
        edges, _build_fingerprints(inputs, edges, side), side
    )


def _roll_up(inputs: Inputs, side: str) -> DataFrame:
    edges = _materialize_edges(inputs)
    neighbours = _build_fingerprints(inputs, edges, OTHER_SIDE[side])
    return neighbourhoods.roll_up(edges, neighbours, side).toDF(
        side, "part", ROLL_UP_COLUMNS[side]
    )


def _fingerprints_per_cutoff(inputs: Inputs, side: str) -> DataFrame:
    cutoffs = distinct_cutoffs(load_applications(inputs), side)
    return with_fingerprint(compute_signatures(inputs, cutoffs, side), side)


def id_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each application's ID from the identifiers it used in the preceding two years."""
    inputs = Inputs.in_folder(spark, data_dir)
    signatures = compute_signatures(inputs, load_applications(inputs), "id")
    return with_fingerprint(signatures, "id").select(
        "id", "apply_dt", "signature", "id_hash"
    )


def mobile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each declared mobile that is in the link graph, using a two-year lookback."""
    inputs = Inputs.in_folder(spark, data_dir)
    fingerprints = _build_fingerprints(inputs, compute_top_links(inputs), "mobile")
    return fingerprints.select("mobile", "apply_dt", "signature", "mob_hash")


def id_fingerprints_local_time(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Compute each applicant's signature, treating application dates as local times in ``zone``."""
    inputs = Inputs.in_folder(spark, data_dir)
    return compute_signatures(
        inputs, load_cutoffs(inputs), "id", SignatureRules(zone=zone)
    )


def identifier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's five capped identifier counts as numeric columns."""
    inputs = Inputs.in_folder(spark, data_dir)
    signatures = compute_signatures(inputs, load_cutoffs(inputs), "id")
    return signatures.withColumns(digit_columns()).drop("signature")


def entity_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every applicant ID and declared mobile, linked or not, at each of its cutoffs."""
    inputs = Inputs.in_folder(spark, data_dir)
    columns = ("entity", "cutoff", "signature", "fingerprint")
    return union_sides(
        lambda side: _fingerprints_per_cutoff(inputs, side).toDF(*columns)
    )


def linked_mobile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signatures for each applicant's top linked mobiles as of the application cutoff."""
    inputs = Inputs.in_folder(spark, data_dir)
    top_links = materialize(compute_top_links(inputs).select("id", "cutoff", "mobile"))
    return compute_signatures(inputs, top_links, "mobile")


def edges_with_id_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to every fingerprint of its ID."""
    inputs = Inputs.in_folder(spark, data_dir)
    return _labelled_edges(inputs, _materialize_edges(inputs), "id")


def edges_with_mobile_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge to every fingerprint of its mobile, or null if no application declared it."""
    inputs = Inputs.in_folder(spark, data_dir)
    return _labelled_edges(inputs, _materialize_edges(inputs), "mobile")


def edge_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the fingerprints of both endpoints, in long format."""
    inputs = Inputs.in_folder(spark, data_dir)
    edges = _materialize_edges(inputs)
    labelled = union_sides(lambda side: _labelled_edges(inputs, edges, side))
    return labelled.select("id", "mobile", "side", "fingerprint")


def ids_per_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the linked IDs' fingerprints for each mobile in the link graph, in ordered parts."""
    return _roll_up(Inputs.in_folder(spark, data_dir), "mobile")


def mobiles_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the linked mobiles' fingerprints for each ID in the link graph, in ordered parts."""
    return _roll_up(Inputs.in_folder(spark, data_dir), "id")


def neighbourhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all fingerprints and both roll-ups, and return each vertex's neighbour fingerprints.

    Raises ``ListTooLargeError`` if a list is too large for one row; the error names its saved parts.
    """
    return _materialize_neighbourhoods(Inputs.in_folder(spark, data_dir)).lists()


def neighbourhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each vertex's fingerprint list, to find hubs near the row size limit."""
    parts = _materialize_neighbourhoods(Inputs.in_folder(spark, data_dir)).parts()
    return neighbourhoods.list_sizes(parts)


def neighbourhood_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time neighbour fingerprints for each application, as of its cutoff."""
    inputs = Inputs.in_folder(spark, data_dir)
    applications = load_applications(inputs)
    top_links = materialize(compute_top_links(inputs))

    def roll_up_side_as_of(side: str) -> DataFrame:
        neighbours = _fingerprints_per_cutoff(inputs, OTHER_SIDE[side])
        cutoffs = distinct_cutoffs(applications, side)
        fingerprint_lists = neighbourhoods.roll_up_as_of(
            cutoffs, top_links, neighbours, side
        )
        return fingerprint_lists.withColumnRenamed(side, "entity")

    table = Target.scratch(spark).table("neighbourhoods_as_of")
    return neighbourhoods.merge_list_parts(
        table.replace(union_sides(roll_up_side_as_of)), [table.name]
    )


def offline_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full offline job, save its tables, and return one feature row per application."""
    return run_offline_features(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def rerun_on_new_applications(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = QUARTERLY_RUNS
) -> DataFrame:
    """Update one set of feature tables over successive runs, and return each run's rows."""
    return replay_runs(Inputs.in_folder(spark, data_dir), Target.scratch(spark), runs)


def repeat_application_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each repeat applicant's links and signature with their previous application."""
    inputs = Inputs.in_folder(spark, data_dir)
    return screening.repeat_application_changes(
        load_cutoffs(inputs), load_events(inputs, "id")
    )


def activity_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's tenure and event counts by type for the current and recent months."""
    inputs = Inputs.in_folder(spark, data_dir)
    cutoffs = load_cutoffs(inputs)
    return count_events_by_window(
        cutoffs, get_applicant_activity(cutoffs, load_events(inputs, "id"))
    )


def fingerprint_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return monthly signature snapshots of every known ID."""
    return maintenance.backfill_signatures(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def refresh_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ID signatures, upsert those changed by the feed, and return old and new values."""
    return maintenance.refresh_signatures(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )
