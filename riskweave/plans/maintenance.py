"""Jobs that keep saved tables up to date as events arrive. All are safe to interrupt and rerun."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.text import is_non_empty
from riskweave.functions.times import month_start, to_epoch
from riskweave.operators.applications import distinct_cutoffs
from riskweave.operators.compaction import (
    compacted,
    find_invalid_events,
    compute_row_stats,
)
from riskweave.operators.events import union_sides, feed_events, explode_histories
from riskweave.operators.feed import (
    EVENTS_PER_HISTORY_ROW,
    feed_status,
    history_growth,
    nest_events,
    find_new_events,
)
from riskweave.operators.links import diff_edges, link_edges, top_mobiles
from riskweave.operators.signatures import (
    look_up_signature,
    compute_signature,
    witnesses,
)
from riskweave.operators.skew import semi_join_keys, split_join
from riskweave.plans.common import (
    load_applications,
    load_cutoffs,
    build_edges,
    load_events,
    run_sides_concurrently,
    compute_signatures,
)
from riskweave.session import use_zstd_compression
from riskweave.sources.inputs import Inputs
from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.schemas import SCHEMAS, SIDE_KEYS
from riskweave.sources.scratch import materialize
from riskweave.sources.tables import (
    ResumingTarget,
    Table,
    Target,
    TargetConflictError,
    empty_dataframe,
)

SNAPSHOT_SCHEMA = "id string, snapshot date, signature string"

# Feeds retained by a refresh are numbered after any feeds already merged into the histories.
_FIRST_RETAINED_FEED = 2**29


def merge_histories(inputs: Inputs, target: Target) -> dict[str, Table]:
    """Append new feed events to the target's copies of the histories, and return them by side.

    The copies are created on the first run and are append-only afterwards. Only missing events
    are appended, so replaying a feed or retrying an interrupted merge creates no duplicates.

    Each copy's marker records the source histories' stamp and the latest feed number. Different
    source histories are rejected: recreating the copy would lose the merged feeds, and reusing it
    would ignore the new source.
    """
    inputs.check("event_feed", "id_histories", "mobile_histories")
    feed = inputs["event_feed"]

    rejected = (
        feed.withColumn("status", feed_status()).where("status != 'ok'").distinct()
    )
    quarantine = _ensure_initialized(
        target.table("feed_quarantine"), rejected, "created"
    )
    quarantine.append(
        rejected.join(quarantine.read(rejected.schema), "event_id", "left_anti")
    )

    def merge_side(side: str) -> Table:
        name = f"{side}_histories"
        table = target.table(f"merged_{name}")
        stamp = inputs.stamp(name, with_library=False)
        if not table.mark():
            table.replace(inputs[name])
            table.set_mark(f"{stamp} 0")
        elif not table.mark().startswith(stamp):
            raise TargetConflictError(f"{table.name} was copied from other {name}")
        feed_number = _get_latest_feed_number(table) + 1
        existing = explode_histories(table.read(SCHEMAS[name]), side)
        table.append(
            nest_events(
                find_new_events(
                    feed_events(feed, side, feed_number), existing, chunked=True
                ),
                side,
            )
        )
        table.set_mark(f"{stamp} {feed_number}")
        return table

    with use_zstd_compression(inputs.spark):
        return run_sides_concurrently(inputs.spark, merge_side)


def _get_latest_feed_number(merged_table: Table) -> int:
    return int(merged_table.mark().split()[1])


def merge_feed(inputs: Inputs, target: Target) -> DataFrame:
    """Append new feed events to saved copies of both history tables, and count them per key."""
    merged_tables = merge_histories(inputs, target)

    def compute_growth(side: str) -> DataFrame:
        histories = merged_tables[side].read(SCHEMAS[f"{side}_histories"])
        return history_growth(
            histories, side, _get_latest_feed_number(merged_tables[side])
        )

    return union_sides(compute_growth)


def _ensure_initialized(table: Table, template_df: DataFrame, marker: str) -> Table:
    """Return the table, initializing it as empty and setting ``marker`` if it has no marker yet."""
    if not table.mark():
        table.replace(template_df.limit(0))
        table.set_mark(marker)
    return table


def compact_histories(
    inputs: Inputs, target: Target, row_events: int = EVENTS_PER_HISTORY_ROW
) -> DataFrame:
    """Compact both histories into a few time-ordered rows per key, and quarantine invalid events.

    The compacted tables produce the same links and fingerprints. Returns statistics for each
    saved row. An interrupted job reuses its completed tables on restart.
    """
    sources = {side: f"{side}_histories" for side in SIDE_KEYS}
    output_tables = [
        *(f"compacted_{name}" for name in sources.values()),
        "history_quarantine",
    ]
    inputs.check(*sources.values())
    if any(inputs.reads(target.table(name)) for name in output_tables):
        raise TargetConflictError("compacted histories can't replace their own inputs")
    target = ResumingTarget.of(
        target, output_tables, f"{inputs.stamp(*sources.values())} {row_events}"
    )

    def compact_side(side: str) -> DataFrame:
        name = sources[side]
        return target.build(
            f"compacted_{name}", lambda: compacted(inputs[name], side, row_events)
        )

    compacted_by_side = run_sides_concurrently(inputs.spark, compact_side)
    invalid_events = union_sides(
        lambda side: find_invalid_events(inputs[sources[side]], side)
    )
    target.build("history_quarantine", lambda: invalid_events)
    return union_sides(
        lambda side: compute_row_stats(compacted_by_side[side], side, row_events)
    )


class _IncrementalRefresh:
    """Track the inputs of a saved table to determine which IDs need recomputing.

    Events from every feed are retained so that later refreshes still include them. The *basis*
    table is a checkpoint of the last completed refresh: its applications, each with the number of
    retained events up to the ID's latest cutoff. Its marker holds the histories' stamp and is
    cleared while the saved table is being updated. Without a checkpoint for the current histories,
    all IDs are recomputed.
    """

    def __init__(self, inputs: Inputs, target: Target, name: str):
        inputs.check("applications", "id_histories", "event_feed")
        self._inputs = inputs
        self._histories = inputs.stamp("id_histories")
        self._log, self._basis, feed_table = (
            target.table(f"{name}_{suffix}") for suffix in ("changes", "basis", "feed")
        )
        self._asked = (
            load_applications(inputs)
            .where(is_non_empty("id"))
            .select("id", "cutoff")
            .distinct()
        )

        feed_number = int(feed_table.mark() or _FIRST_RETAINED_FEED)
        incoming = feed_events(inputs["event_feed"], "id", feed_number)
        _ensure_initialized(feed_table, incoming, str(feed_number))
        feed_table.append(
            materialize(find_new_events(incoming, feed_table.read(incoming.schema)))
        )
        feed_table.set_mark(str(feed_number + 1))
        self._kept = feed_table.read(incoming.schema)

    def start(self, table: KeyedTable, initial_load: Callable[[], DataFrame]) -> None:
        """On the first run, populate the table from the histories only."""
        if table.create_once(initial_load):
            self._save_basis(self._asked.withColumn("events", F.lit(0).cast("long")))

    @contextmanager
    def applying(
        self, table: KeyedTable, find_changes: Callable[..., DataFrame]
    ) -> Iterator[DataFrame]:
        """Yield the affected IDs' changes for the caller to apply, then save the checkpoint.

        ``find_changes`` receives those IDs' applications, events and existing rows. The changes
        are written to the change log before they are applied, so a restart reports the same ones.
        """
        checkpoint = materialize(self._present_basis())
        pending_marker = f"pending {self._histories} {self._inputs.stamp('applications', 'event_feed')}"
        if self._log.mark() != pending_marker:
            affected_ids = materialize(self._affected(checkpoint, table))
            history = semi_join_keys(self._inputs["id_histories"], "id", affected_ids)
            history = materialize(explode_histories(history, "id"))
            new_events = materialize(
                find_new_events(
                    semi_join_keys(self._kept, "entity", affected_ids), history
                )
            )
            applications, existing = (
                semi_join_keys(df, "id", affected_ids)
                for df in (checkpoint, table.read())
            )
            self._log.replace(
                find_changes(
                    applications.drop("events"),
                    history.unionByName(new_events),
                    existing,
                )
            )
            self._log.set_mark(pending_marker)
        if self._basis.mark():
            self._basis.set_mark("")
        yield self._log.read()
        self._save_basis(checkpoint)
        self._log.set_mark("applied")

    def _present_basis(self) -> DataFrame:
        latest_cutoffs = self._asked.groupBy("id").agg(
            to_epoch(F.max("cutoff")).alias("latest")
        )
        event_times = self._kept.selectExpr("entity AS id", "epoch")
        eligible_events = split_join(
            event_times, latest_cutoffs, ["id"], where=F.expr("epoch <= latest")
        )
        event_counts = eligible_events.groupBy("id").agg(F.count("*").alias("events"))
        return split_join(self._asked, event_counts, ["id"], "left").fillna(
            {"events": 0}
        )

    def _affected(self, checkpoint: DataFrame, table: KeyedTable) -> DataFrame:
        if self._basis.mark() != self._histories:
            return checkpoint.select("id").union(table.read().select("id")).distinct()
        combined = checkpoint.unionByName(self._basis.read(checkpoint.schema))
        return (
            combined.groupBy(*checkpoint.columns)
            .count()
            .where("count = 1")
            .select("id")
            .distinct()
        )

    def _save_basis(self, checkpoint: DataFrame) -> None:
        self._basis.replace(checkpoint)
        self._basis.set_mark(self._histories)


def refresh_link_graph(inputs: Inputs, target: Target) -> DataFrame:
    """Incrementally refresh the saved edges, and return those added or removed.

    The initial load uses the histories only. After each refresh, the table holds the edges of the
    current applications, based on the histories and all feeds so far. Only IDs with new events or
    changed cutoffs are recomputed, unless the histories themselves have changed.
    """
    refresh = _IncrementalRefresh(inputs, target, "edge")
    table = KeyedTable(
        target, "current_edges", "id string, mobile string", ["id", "mobile"]
    )
    refresh.start(table, lambda: build_edges(inputs))

    def find_changes(
        applications: DataFrame, events: DataFrame, old_edges: DataFrame
    ) -> DataFrame:
        new_edges = link_edges(
            applications, top_mobiles(distinct_cutoffs(applications), events)
        )
        return diff_edges(old_edges, new_edges)

    with refresh.applying(table, find_changes) as changes:
        added = changes.where("change = 'added'")
        removed = changes.where("change = 'removed'")
        table.merge(added.drop("change"), removed)
    return changes


def refresh_signatures(inputs: Inputs, target: Target) -> DataFrame:
    """Upsert changed ID signatures, and return all signatures with their previous values.

    The table is refreshed as in ``refresh_link_graph``: new applications are inserted and reported
    with a null previous value, and applications no longer in the input are deleted.
    """
    refresh = _IncrementalRefresh(inputs, target, "signature")
    key_columns = ["id", "cutoff"]
    schema = "id string, cutoff timestamp_ntz, signature string"
    table = KeyedTable(target, "current_signatures", schema, key_columns)
    refresh.start(table, lambda: compute_signatures(inputs, load_cutoffs(inputs), "id"))

    def find_changes(
        applications: DataFrame, events: DataFrame, old_df: DataFrame
    ) -> DataFrame:
        new_df = look_up_signature(
            distinct_cutoffs(applications), "id", witnesses(events)
        )
        old_df = old_df.selectExpr(
            *key_columns, "signature AS old_signature", "true AS was_asked"
        )
        joined = new_df.withColumn("is_asked", F.lit(True)).join(
            old_df, key_columns, "full"
        )
        return joined.fillna(False).where(
            "is_asked != was_asked OR NOT signature <=> old_signature"
        )

    with refresh.applying(table, find_changes) as changes:
        upserts = changes.where("is_asked").select(*key_columns, "signature")
        table.merge(upserts, changes.where("NOT is_asked"))
    return (
        table.read()
        .join(
            changes.select(*key_columns, "old_signature", "is_asked"),
            key_columns,
            "left",
        )
        .withColumn("old_signature", F.expr("IF(is_asked, old_signature, signature)"))
        .select(*key_columns, "old_signature", "signature")
        .withColumn("changed", F.expr("signature IS DISTINCT FROM old_signature"))
    )


def backfill_signatures(
    inputs: Inputs,
    target: Target,
    months: Iterable[date] = (),
    months_per_write: int = 12,
) -> DataFrame:
    """Save every known ID's signature as of the first day of each month with applications.

    Months completed by an earlier run on the same inputs are skipped. Passing ``months`` writes or
    overwrites only those partitions and leaves the rest of the table unchanged.
    """
    inputs.check("applications", "id_histories")
    spark = inputs.spark
    schema = StructType.fromDDL(SNAPSHOT_SCHEMA)
    table = target.table("signature_snapshots")
    requested_months = {month.replace(day=1) for month in months}
    stamp = inputs.stamp("applications", "id_histories")
    saved_stamp, *saved_months = table.mark().split(" ")
    if not saved_stamp or (saved_stamp != stamp and not requested_months):
        table.replace(empty_dataframe(spark, schema), "snapshot")
        saved_stamp, saved_months = stamp, []
    completed_months = set(map(date.fromisoformat, saved_months)) - requested_months

    def record_progress() -> None:
        table.set_mark(
            " ".join([saved_stamp, *map(date.isoformat, sorted(completed_months))])
        )

    record_progress()
    if pending_months := sorted(
        requested_months or _application_months(inputs) - completed_months
    ):
        boundary_events = materialize(witnesses(load_events(inputs, "id")))
        for batch in batched(pending_months, months_per_write):
            # Clear requested partitions first: the overwrite below skips months with no rows.
            for month in requested_months.intersection(batch):
                table.empty_partition(schema, "snapshot", month.isoformat())
            table.replace_partitions(
                _build_snapshots(boundary_events, batch), "snapshot"
            )
            completed_months.update(batch)
            record_progress()
    return table.read(schema).select(*schema.names)


def _application_months(inputs: Inputs) -> set[date]:
    months = load_applications(inputs).select(month_start("cutoff")).dropna().distinct()
    return {row[0] for row in months.collect()}


def _build_snapshots(boundary_events: DataFrame, months: Iterable[date]) -> DataFrame:
    snapshot_date = F.explode(
        F.lit([month.isoformat() for month in months]).cast("array<date>")
    )
    snapshot_events = boundary_events.withColumn("snapshot", snapshot_date).withColumn(
        "cutoff", F.col("snapshot").cast("timestamp_ntz")
    )
    # Drop nulls with explode: a filter would be pushed down and evaluate the signature repeatedly.
    non_null_signature = F.explode(F.array_compact(F.array("signature"))).alias(
        "signature"
    )
    return compute_signature(snapshot_events).select(
        F.col("entity").alias("id"), "snapshot", non_null_signature
    )
