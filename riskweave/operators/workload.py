"""Per-key workload estimation and skew-aware routing for history tables.

Most keys take the *gathered* route: their rows are shuffled once and stay co-located in one
partition for all downstream steps. Hot keys, which would cause straggler tasks, take the *spread*
route and are distributed across all tasks. Skew is measured by event count rather than row count,
since a single row can contain millions of events. All routes produce the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskweave.functions.text import is_non_empty
from riskweave.operators.events import (
    explode_histories,
    pack_histories,
    unpack_histories,
)
from riskweave.operators.skew import split_join
from riskweave.session import shuffle_partitions
from riskweave.sources.schemas import EVENT_ATTRIBUTES
from riskweave.sources.scratch import materialize

GATHERED = "gathered"
SPREAD = "spread"

# Work is measured in events. Keys at or below this threshold never justify a separate route.
TASK_EVENTS = 4_096
# Above that threshold, a key is spread if its work exceeds the average per task divided by this.
KEYS_PER_TASK = 8


def history_sizes(histories: DataFrame, side: str) -> DataFrame:
    """Return ``<side>, history_rows, events, longest_row, book_bytes`` per key, including null.

    ``events`` counts all array elements, valid or not, and ``longest_row`` is the size of the
    key's largest array. ``book_bytes`` is the total byte length of the events' address book text.
    """

    def add_book_bytes(acc: Column, event: Column) -> Column:
        return acc + F.coalesce(F.octet_length(event["contact_mobile"]), F.lit(0))

    def aggregate_metric(
        agg_fn: Callable[[Column], Column], row_metric: Column
    ) -> Column:
        return agg_fn(F.coalesce(row_metric, F.lit(0)).cast("long"))

    event_count = F.array_size(f"{side}_value")
    book_bytes = F.aggregate(f"{side}_value", F.lit(0).cast("long"), add_book_bytes)
    return histories.groupBy(side).agg(
        F.count("*").alias("history_rows"),
        aggregate_metric(F.sum, event_count).alias("events"),
        aggregate_metric(F.max, event_count).alias("longest_row"),
        aggregate_metric(F.sum, book_bytes).alias("book_bytes"),
    )


@dataclass(frozen=True)
class Routes:
    """Route assignments for the keys of a table.

    ``apart`` holds the materialized ``key, route`` rows of non-gathered keys, and ``in_use`` their
    routes. ``peaks`` holds the maximum of each workload metric among the heavy keys.
    """

    key: str
    apart: DataFrame
    in_use: frozenset[str]
    peaks: dict[str, int]

    def select(self, df: DataFrame, route: str) -> DataFrame:
        """Return the rows whose key is assigned to ``route``."""
        if route == GATHERED:
            excluded_keys = self.apart.select(self.key)
            return (
                split_join(df, excluded_keys, [self.key], "left_anti")
                if self.in_use
                else df
            )
        return split_join(df, self.keys(route), [self.key], "left_semi")

    def keys(self, route: str) -> DataFrame:
        """Return the keys assigned to ``route``, which must not be ``GATHERED``."""
        return self.apart.where(F.col("route") == route).select(self.key)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's ``route``."""
        labelled = split_join(df, self.apart, [self.key], "left")
        return labelled.fillna({"route": GATHERED})


def plan_routes(
    workloads: DataFrame, task_events: int = TASK_EVENTS, tasks: int | None = None
) -> Routes:
    """Assign a route to each ``<key>, work, route, ...`` row whose ``route`` is null.

    A key is spread if its work exceeds both ``task_events`` and the average work per task divided
    by ``KEYS_PER_TASK``. Fewer than ``KEYS_PER_TASK`` keys per task are therefore spread,
    regardless of table size. ``tasks`` defaults to the session's shuffle partition count.
    """
    key, _, _, *metric_columns = workloads.columns
    tasks = tasks or shuffle_partitions(workloads.sparkSession)
    work = F.col("work")
    is_unassigned = F.col("route").isNull()
    observation = Observation()
    observed = workloads.observe(
        observation,
        F.collect_set("route").alias("decided"),
        F.sum(F.when(is_unassigned, work)).alias("total"),
        *(
            F.max(F.when(is_unassigned & (work > task_events), F.col(name))).alias(name)
            for name in ("work", *metric_columns)
        ),
    )
    heavy_keys = materialize(
        observed.where(work > task_events).select(key, "work", "route")
    )
    peaks = {name: value or 0 for name, value in observation.get.items()}
    active_routes = set(peaks.pop("decided", None) or ())
    threshold = max(task_events, peaks.pop("total", 0) // (KEYS_PER_TASK * tasks))
    if peaks.get("work", 0) > threshold:
        active_routes.add(SPREAD)
    routed_keys = (
        heavy_keys.where(~is_unassigned | (work > threshold))
        .drop("work")
        .fillna({"route": SPREAD})
    )
    if active_routes and threshold > task_events:
        # Materialize again so that join planning sees the smaller size after filtering.
        routed_keys = materialize(routed_keys)
    return Routes(key, routed_keys, frozenset(active_routes), peaks)


def plan_event_routes(
    sizes: DataFrame,
    side: str,
    task_events: int = TASK_EVENTS,
    tasks: int | None = None,
) -> Routes:
    """Plan routes from ``history_sizes`` output, assuming a constant cost per event."""
    workloads = sizes.where(is_non_empty(side)).selectExpr(
        side, "events AS work", "string(NULL) AS route", "longest_row"
    )
    return plan_routes(workloads, task_events, tasks)


def gathered(
    histories: DataFrame,
    side: str,
    requested_keys: DataFrame | None,
    attributes: Sequence[str] = EVENT_ATTRIBUTES,
) -> DataFrame:
    """Return events joined to the distinct ``requested_keys`` and partitioned by key.

    Downstream grouping or ranking within an entity needs no further shuffle. Only timestamps and
    ``attributes`` are shuffled, and missing attributes become empty strings. Pass ``None`` to
    include all keys.
    """
    packed = pack_histories(histories, side, attributes)
    passthrough_columns = []
    if requested_keys is not None:
        packed = packed.join(requested_keys, side)
        passthrough_columns = requested_keys.drop(side).columns
    num_partitions = shuffle_partitions(histories.sparkSession)
    return unpack_histories(
        packed.repartition(num_partitions, side), side, attributes, *passthrough_columns
    )


def rebalance_events(events: DataFrame) -> DataFrame:
    """Repartition events evenly across all tasks, even if they were exploded from a single row."""
    return events.repartition(shuffle_partitions(events.sparkSession))


def reduce_by_route(
    histories: DataFrame,
    side: str,
    requested_keys: DataFrame | None,
    reduce_fn: Callable[[DataFrame], DataFrame],
    sizes: DataFrame | None = None,
    task_events: int = TASK_EVENTS,
    attributes: Sequence[str] = EVENT_ATTRIBUTES,
    reduce_gathered: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``reduce_fn`` to the events of ``requested_keys[side]``, or of all keys if ``None``.

    ``reduce_fn`` must process each entity independently, using steps that support map-side
    aggregation. Non-skewed entities are shuffled once and stay co-located for every step. Hot
    entities are reduced across all tasks, with a shuffle per step. ``sizes`` is the table's saved
    ``history_sizes`` output, and is computed if omitted.

    ``reduce_fn`` may use only timestamps and ``attributes``, and must treat missing and empty
    attributes the same. ``reduce_gathered`` is an optional faster equivalent for co-located events.
    """
    reduce_gathered = reduce_gathered or reduce_fn
    sizes = history_sizes(histories, side) if sizes is None else sizes
    routes = plan_event_routes(sizes, side, task_events)
    keys = None if requested_keys is None else requested_keys.select(side).distinct()
    if not routes.in_use:
        return reduce_gathered(gathered(histories, side, keys, attributes))

    keys = None if keys is None else materialize(keys)
    gathered_events = gathered(
        routes.select(histories, GATHERED), side, keys, attributes
    )
    hot_keys = F.broadcast(
        routes.keys(SPREAD) if keys is None else routes.select(keys, SPREAD)
    )
    hot_events = explode_histories(histories.join(hot_keys, side, "left_semi"), side)
    # Short rows are already distributed across input partitions, so only long rows need a rebalance.
    if routes.peaks["longest_row"] > task_events:
        hot_events = rebalance_events(hot_events)
    return reduce_gathered(gathered_events).union(reduce_fn(hot_events))
