"""Offline feature jobs: link graph, fingerprints and neighbourhoods."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import is_non_empty
from riskweave.operators.applications import distinct_cutoffs
from riskweave.operators.events import union_sides
from riskweave.operators.links import (
    cohort_histories,
    rank_history_links,
    link_edges,
    with_declared_edges,
)
from riskweave.operators.neighbourhoods import (
    MAX_LIST_BYTES,
    OTHER_SIDE,
    roll_up,
    merge_list_parts,
)
from riskweave.operators.signatures import (
    HASH_COLUMNS,
    history_boundary_events,
    look_up_signature,
    with_fingerprint,
)
from riskweave.operators.skew import split_join
from riskweave.operators.workload import history_sizes
from riskweave.plans.common import (
    load_applications,
    preview_lines,
    run_sides_concurrently,
)
from riskweave.session import use_zstd_compression
from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import materialize
from riskweave.sources.tables import CatalogTable, ResumingTarget, Target, open_table

log = logging.getLogger(__name__)

FEATURE_INPUTS = ("applications", "id_histories", "mobile_histories")

EDGE_TABLE = "edges"
COHORT_TABLES = {"id": "cohort_id_histories", "mobile": "cohort_mobile_histories"}
SIZE_TABLES = {"id": "id_history_sizes", "mobile": "mobile_history_sizes"}
FINGERPRINT_TABLES = {"id": "id_fingerprints", "mobile": "mobile_fingerprints"}
ROLL_UP_TABLES = {"id": "mobiles_per_id", "mobile": "ids_per_mobile"}
ROLL_UP_COLUMNS = {"id": "mobs_hash", "mobile": "ids_hash"}
FEATURE_TABLES = (
    EDGE_TABLE,
    *COHORT_TABLES.values(),
    *SIZE_TABLES.values(),
    *FINGERPRINT_TABLES.values(),
    *ROLL_UP_TABLES.values(),
)


@dataclass(frozen=True)
class Measured:
    """History rows and their ``history_sizes`` statistics, used for skew-aware routing."""

    histories: DataFrame
    sizes: DataFrame

    @classmethod
    def whole(cls, inputs: Inputs, side: str) -> "Measured":
        """Wrap a full input history table, computing its sizes without saving them."""
        histories = inputs[f"{side}_histories"]
        return cls(histories, history_sizes(histories, side))


@dataclass(frozen=True)
class LinkGraph:
    """The ``id, mobile`` edges and the saved histories of their vertices, keyed by side."""

    edges: DataFrame
    cohorts: dict[str, Measured]


@dataclass(frozen=True)
class Neighbourhoods:
    """The fingerprints and neighbour fingerprint lists saved in ``target``, keyed by side."""

    target: Target
    fingerprints: dict[str, DataFrame]
    roll_ups: dict[str, DataFrame]

    def parts(self) -> DataFrame:
        """Return all lists in ordered parts, as ``side, entity, part, fingerprints``."""
        return union_sides(
            lambda side: self.roll_ups[side].toDF("entity", "part", "fingerprints")
        )

    def lists(self, max_bytes: int = MAX_LIST_BYTES) -> DataFrame:
        """Return one ``side, entity, fingerprints`` row per list, or raise ``ListTooLargeError``."""
        table_names = [self.target.table(name).name for name in ROLL_UP_TABLES.values()]
        return merge_list_parts(self.parts(), table_names, max_bytes)


def _save_and_preview(
    target: Target, name: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    saved_df = target.build(name, build_fn)
    log.info(
        "%s starts with:\n%s",
        target.table(name).name,
        "\n".join(preview_lines(saved_df)),
    )
    return saved_df


def _save_cohort(
    inputs: Inputs, target: Target, side: str, members: DataFrame
) -> Measured:
    """Save the members' history rows and sizes. This is the only step that scans the input."""
    all_histories, members = inputs[f"{side}_histories"], members.where(
        is_non_empty(side)
    )
    histories = _save_and_preview(
        target,
        COHORT_TABLES[side],
        lambda: cohort_histories(all_histories, members, side),
    )
    sizes = target.build(SIZE_TABLES[side], lambda: history_sizes(histories, side))
    return Measured(histories, sizes)


def _save_graph(
    inputs: Inputs,
    target: Target,
    id_cohort: Measured,
    lookback_days: int | None,
    include_declared: bool,
) -> LinkGraph:
    def compute_edges() -> DataFrame:
        applications = load_applications(inputs)
        ranked = rank_history_links(
            distinct_cutoffs(applications),
            id_cohort.histories,
            lookback_days=lookback_days,
            sizes=id_cohort.sizes,
        )
        history_edges = link_edges(
            applications, ranked.withColumnRenamed("link", "mobile")
        )
        if include_declared:
            return with_declared_edges(history_edges, applications).select(
                "id", "mobile"
            )
        return history_edges

    edges = _save_and_preview(target, EDGE_TABLE, compute_edges)
    mobile_cohort = _save_cohort(inputs, target, "mobile", edges)
    return LinkGraph(edges, {"id": id_cohort, "mobile": mobile_cohort})


def extract_link_graph(
    inputs: Inputs,
    target: Target,
    lookback_days: int | None = None,
    include_declared: bool = False,
) -> LinkGraph:
    """Save each applicant's top-ranked phone links, and both histories filtered to that graph.

    Each history's events are scanned once. Every applicant is in the graph, so their rows are
    extracted first and the links are computed from that extract. Per-key sizes are saved with each
    extract so that this and downstream steps can identify hot keys to spread across tasks.

    ``lookback_days`` excludes older events. ``include_declared`` adds each applicant's declared
    mobile, so that it is fingerprinted even if no history references it.
    """
    inputs.check(*FEATURE_INPUTS)
    id_cohort = _save_cohort(inputs, target, "id", load_applications(inputs))
    return _save_graph(inputs, target, id_cohort, lookback_days, include_declared)


def compute_fingerprints(
    inputs: Inputs, side: str, history_data: Measured, edges: DataFrame | None = None
) -> DataFrame:
    """Return each application with its key's signature and fingerprint from the histories.

    When ``edges`` is provided, the full mobile histories produce the same result as the graph's
    mobile cohort.
    """
    applications = load_applications(inputs)
    keys = applications.select(side)
    if edges is not None and side == "mobile":
        keys = keys.distinct().join(edges.select(side).distinct(), side, "left_semi")
    boundary_events = history_boundary_events(
        history_data.histories, side, keys, sizes=history_data.sizes
    )
    return with_fingerprint(
        look_up_signature(applications, side, boundary_events), side
    )


def build_neighbourhoods(
    inputs: Inputs,
    target: Target,
    get_edges: Callable[[], DataFrame],
    get_fingerprints: Callable[[str], DataFrame],
) -> Neighbourhoods:
    """Save each application's ID and mobile fingerprints, and each vertex's neighbour fingerprints.

    ``get_fingerprints`` returns the ``compute_fingerprints`` output for a side. ``get_edges`` is
    called only afterwards, so IDs can be fingerprinted while the mobile side computes the edges.
    """

    def save_fingerprints(side: str) -> DataFrame:
        columns = (side, "apply_dt", HASH_COLUMNS[side])
        return target.build(
            FINGERPRINT_TABLES[side], lambda: get_fingerprints(side).select(*columns)
        )

    fingerprints = run_sides_concurrently(inputs.spark, save_fingerprints)
    edges = get_edges()

    def save_roll_up(side: str) -> DataFrame:
        neighbours = fingerprints[OTHER_SIDE[side]]
        return target.build(
            ROLL_UP_TABLES[side],
            lambda: roll_up(edges, neighbours, side).toDF(
                side, "part", ROLL_UP_COLUMNS[side]
            ),
        )

    return Neighbourhoods(
        target, fingerprints, run_sides_concurrently(inputs.spark, save_roll_up)
    )


def run_offline_features(
    inputs: Inputs,
    target: Target,
    lookback_days: int | None = None,
    include_declared: bool = False,
) -> DataFrame:
    """Save the seven feature tables and both size tables, and return one row per application row.

    An interrupted job reuses its completed tables on restart, provided that its inputs and
    options are unchanged.
    """
    inputs.check(*FEATURE_INPUTS)
    stamp = f"{inputs.stamp(*FEATURE_INPUTS)} {lookback_days} {include_declared}"
    target = ResumingTarget.of(target, FEATURE_TABLES, stamp)
    get_graph = cache(
        lambda: _save_graph(inputs, target, id_cohort, lookback_days, include_declared)
    )

    def get_fingerprints(side: str) -> DataFrame:
        return compute_fingerprints(
            inputs, side, id_cohort if side == "id" else get_graph().cohorts[side]
        )

    with use_zstd_compression(inputs.spark):
        id_cohort = _save_cohort(inputs, target, "id", load_applications(inputs))
        neighbourhoods = build_neighbourhoods(
            inputs, target, lambda: get_graph().edges, get_fingerprints
        )
    return _build_feature_rows(
        load_applications(inputs).drop("cutoff"), get_graph().edges, neighbourhoods
    )


def _build_feature_rows(
    applications: DataFrame, edges: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Add counts and fingerprints to the applications, joining the long string columns last."""
    counts_by_side = {
        side: roll_up_df.select(
            side, F.size(ROLL_UP_COLUMNS[side]).alias(f"{side}_neighbours")
        )
        for side, roll_up_df in neighbourhoods.roll_ups.items()
    }
    links = edges.selectExpr("id", "int(mobile IS NOT NULL) AS links")
    counts_by_side["id"] = links.unionByName(
        counts_by_side["id"], allowMissingColumns=True
    )
    features = applications
    for side, counts in counts_by_side.items():
        totals = counts.groupBy(side).agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        )
        features = split_join(features, totals, [side], "left")
    count_columns = features.drop(*applications.columns).columns
    for side, fingerprints in neighbourhoods.fingerprints.items():
        features = split_join(
            features, fingerprints.distinct(), [side, "apply_dt"], "left"
        )
    return features.select(
        *applications.columns, *HASH_COLUMNS.values(), *count_columns
    ).fillna(0)


def publish_dates(
    spark: SparkSession,
    source: str,
    target: str,
    uid_column: str = "value",
    date_column: str = "test_date",
    location: str | None = None,
) -> DataFrame:
    """Overwrite the catalog table ``target`` with each ``source`` row's ``uid, date`` as strings.

    The rows are materialized first, so the source and target can be the same table, and a failed
    read leaves the target unchanged. Passing ``location`` creates an external table.
    """
    source_df = (
        open_table(spark, source)
        .read()
        .select(uid_column, date_column)
        .toDF("uid", "date")
    )
    output_df = source_df.selectExpr("string(uid) AS uid", "string(date) AS date")
    return CatalogTable(spark, target, location).replace(materialize(output_df))
