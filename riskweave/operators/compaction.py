"""Compaction of fragmented histories into a few time-ordered rows per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.text import null_to_empty
from riskweave.functions.times import event_epoch
from riskweave.operators.debounce import DETAIL_ATTRIBUTES
from riskweave.operators.events import flatten, explode_histories
from riskweave.operators.skew import with_part_number
from riskweave.operators.timeline import with_running_totals
from riskweave.sources.scratch import materialize


def compacted(histories: DataFrame, side: str, events_per_row: int) -> DataFrame:
    """Regroup valid events into history rows of ``events_per_row``, leaving their maps unchanged.

    Events with the same timestamp string stay in one row, which may then exceed that size. Events
    are sorted in debounce order, so debouncing keeps the same events after compaction.
    """
    events = explode_histories(histories, side, "event").select(
        "entity", "eventoccurtime", "tie_order", "event"
    )
    details = (
        null_to_empty(F.col("event")[name]).alias(name) for name in DETAIL_ATTRIBUTES
    )
    entries = F.map_entries("event").alias("entries")
    sort_key = F.struct("eventoccurtime", "tie_order", *details, entries)
    sorted_entries = F.sort_array(F.collect_list(sort_key))["entries"]
    return (
        with_part_number(events, ["entity"], "eventoccurtime", events_per_row)
        .groupBy(F.col("entity").alias(side), "part")
        .agg(
            F.transform(sorted_entries, lambda pairs: F.map_from_entries(pairs)).alias(
                f"{side}_value"
            )
        )
        .drop("part")
    )


def find_invalid_events(histories: DataFrame, side: str) -> DataFrame:
    """Return ``entity, event`` for events that lack a key or a parseable timestamp."""
    return (
        flatten(histories, side, "event").where("NOT valid").select("entity", "event")
    )


def compute_row_stats(
    compacted_histories: DataFrame, side: str, events_per_row: int
) -> DataFrame:
    """Return ``entity, chunk, events, first_epoch, last_epoch`` per row of a ``compacted`` table.

    ``chunk`` is the entity's event count in earlier rows, integer-divided by ``events_per_row``.
    """
    first_time, last_time = (
        F.element_at(f"{side}_value", index)["eventoccurtime"] for index in (1, -1)
    )
    same_second_window = Window.partitionBy("entity", "at").orderBy("time")
    row_stats = materialize(
        compacted_histories.select(
            F.col(side).alias("entity"),
            F.size(f"{side}_value").cast("long").alias("events"),
            first_time.alias("time"),
            event_epoch(first_time).alias("at"),
            event_epoch(last_time).alias("last_epoch"),
        ).withColumn(
            "just_before", F.sum("events").over(same_second_window) - F.col("events")
        )
    )
    event_counts = row_stats.selectExpr("entity", "at", "events AS earlier")
    return with_running_totals(
        row_stats, event_counts, ["entity"], {"earlier": F.sum}
    ).selectExpr(
        "entity",
        f"(coalesce(earlier, 0) + just_before) DIV {events_per_row} AS chunk",
        "events",
        "at AS first_epoch",
        "last_epoch",
    )
