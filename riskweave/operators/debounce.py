"""Debouncing: collapsing a burst of repeated actions into a single event."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.text import null_to_empty
from riskweave.functions.times import SECONDS_PER_DAY
from riskweave.operators.workload import TASK_EVENTS, reduce_by_route

DEBOUNCE_SECONDS = 5 * 60 * 60
SHORTEST_DEBOUNCE_SECONDS = 30 * 60

# An entity's events belong to the same action if these attributes and the UTC day match.
ACTION_ATTRIBUTES = ("partnercode", "eventtype", "idnumber", "accountmobile")
ACTION_KEY = ("entity", *ACTION_ATTRIBUTES, "day")

# Attributes that can differ within a burst; the first event's values are kept.
DETAIL_ATTRIBUTES = ("deviceid", "accountemail", "qqnumber")
DEBOUNCED_ATTRIBUTES = (*ACTION_ATTRIBUTES, *DETAIL_ATTRIBUTES)


def with_action_key(events: DataFrame) -> DataFrame:
    """Add the UTC ``day`` for ``ACTION_KEY`` and replace null attributes with empty strings."""
    filled_cols = {
        name: null_to_empty(name) for name in (*ACTION_ATTRIBUTES, *DETAIL_ATTRIBUTES)
    }
    return events.withColumns(
        {**filled_cols, "day": F.floor(F.col("epoch") / SECONDS_PER_DAY)}
    )


def _validate_gap(gap_seconds: int) -> None:
    if gap_seconds < SHORTEST_DEBOUNCE_SECONDS:
        raise ValueError(f"gap_seconds must be at least {SHORTEST_DEBOUNCE_SECONDS}")


def bursts(
    events: DataFrame, tie_breakers: Sequence[str], gap_seconds: int = DEBOUNCE_SECONDS
) -> DataFrame:
    """Sessionize each action's events into bursts, splitting on gaps over ``gap_seconds``.

    Returns one row per burst with the ``ACTION_KEY`` columns, the first event's ``epoch`` and
    ``tie_breakers``, the ``last_epoch`` and the ``events`` count. Events are ordered by their raw
    timestamp string, then by the tie breakers.

    Each day is bucketed into slots too short to contain a gap, so a slot belongs to one burst and
    only needs its first event, last timestamp and count. This allows a single aggregation with
    small, fixed-size state per action: it combines map-side regardless of the number of repeats,
    and runs unchanged on a stream.
    """
    _validate_gap(gap_seconds)
    slots = range(math.ceil(SECONDS_PER_DAY / (gap_seconds + 1)))
    slotted_events = with_action_key(events).select(
        *ACTION_KEY,
        "epoch",
        F.expr(f"epoch % {SECONDS_PER_DAY} DIV {gap_seconds + 1}").alias("slot"),
        F.struct("epoch", "eventoccurtime", *tie_breakers).alias("event"),
    )
    slot_stats = slotted_events.groupBy(*ACTION_KEY).agg(
        *(F.expr(f"min(event) FILTER (WHERE slot = {i}) AS first_{i}") for i in slots),
        *(F.expr(f"max(epoch) FILTER (WHERE slot = {i}) AS last_{i}") for i in slots),
        *(F.expr(f"count_if(slot = {i}) AS events_{i}") for i in slots),
    )

    # Scan in reverse, merging in the next slot's end time and count if it is in the same burst.
    burst_structs = []
    next_end = F.lit(None)
    next_size = F.lit(0)
    for i in reversed(slots):
        end = F.coalesce(next_end, f"last_{i}")
        size = next_size + F.col(f"events_{i}")
        same_burst = F.expr(
            f"first_{i}.epoch - last_{i - 1} <= {gap_seconds}" if i else "false"
        )
        first = F.when(same_burst, None).otherwise(F.col(f"first_{i}"))
        burst_structs.append(
            F.struct(
                first.alias("first"), end.alias("last_epoch"), size.alias("events")
            )
        )
        next_end = F.when(same_burst, end)
        next_size = F.when(same_burst, size).otherwise(0)

    first_event_cols = (f"first.{name}" for name in ("epoch", *tie_breakers))
    return (
        slot_stats.select(*ACTION_KEY, F.inline(F.array(*burst_structs)))
        .where(F.col("first").isNotNull())
        .select(*ACTION_KEY, *first_event_cols, "last_epoch", "events")
    )


def debounce(
    events: DataFrame, gap_seconds: int = DEBOUNCE_SECONDS, gathered: bool = False
) -> DataFrame:
    """Keep the first event of each burst. Null attributes are returned as empty strings.

    Set ``gathered`` if the events are already partitioned by entity. With no shuffle to
    pre-aggregate for, a single sort gives the same result.
    """
    tie_breakers = ["tie_order", *DETAIL_ATTRIBUTES]
    if gathered:
        _validate_gap(gap_seconds)
        window = Window.partitionBy(*ACTION_KEY).orderBy(
            "epoch", "eventoccurtime", *tie_breakers
        )
        gaps = with_action_key(events).withColumn(
            "gap", F.col("epoch") - F.lag("epoch").over(window)
        )
        first_events = gaps.where(f"gap IS NULL OR gap > {gap_seconds}")
    else:
        first_events = bursts(events, tie_breakers, gap_seconds)
    return first_events.select("entity", "epoch", *DEBOUNCED_ATTRIBUTES)


def debounce_histories(
    histories: DataFrame, side: str, task_events: int = TASK_EVENTS
) -> DataFrame:
    """Apply ``debounce`` directly to nested histories, choosing an execution strategy per key."""
    return reduce_by_route(
        histories,
        side,
        None,
        debounce,
        task_events=task_events,
        attributes=DEBOUNCED_ATTRIBUTES,
        reduce_gathered=partial(debounce, gathered=True),
    )


def gap_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute quantiles of the seconds between an action's consecutive events, per event type.

    Gaps are shorter than a day, so a histogram with one-second bins is both small and exact.
    An action also has at most a day's worth of distinct seconds, bounding each window partition.
    """
    counts_by_second = (
        with_action_key(events)
        .groupBy(*ACTION_KEY, "epoch")
        .agg(F.count("*").alias("events"))
    )
    since_previous = F.col("epoch") - F.lag("epoch").over(
        Window.partitionBy(*ACTION_KEY).orderBy("epoch")
    )
    histogram = (
        counts_by_second.withColumn("since_previous", since_previous)
        .selectExpr(
            "eventtype", "stack(2, since_previous, 1L, 0L, events - 1) AS (seconds, n)"
        )
        .where("seconds IS NOT NULL AND n > 0")
        .groupBy("eventtype", "seconds")
        .agg(F.sum("n").alias("n"))
    )
    event_type_window = Window.partitionBy("eventtype")
    return (
        histogram.withColumn("gaps", F.sum("n").over(event_type_window))
        .withColumn("reached", F.sum("n").over(event_type_window.orderBy("seconds")))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .where("reached * 100 >= gaps * percent")
        .groupBy("eventtype", "percent", "gaps")
        .agg(F.min("seconds").alias("seconds"))
    )
