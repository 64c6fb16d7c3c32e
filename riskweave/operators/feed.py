"""Reconciling the live feed and the two history tables.

Two events are equal if all nine attributes match, treating null, missing and empty as equivalent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.contacts import is_readable
from riskweave.functions.text import is_non_empty, null_to_empty
from riskweave.functions.times import (
    SECONDS_PER_DAY,
    event_epoch,
    format_month,
    to_epoch,
)
from riskweave.operators.dictionaries import get_labels
from riskweave.operators.events import FEED_NUMBER_KEY, FIRST_FEED_ORDER
from riskweave.operators.sieves import bloom_filter
from riskweave.operators.skew import CHUNK, find_hot_keys, with_chunks
from riskweave.sources.lines import PARTNER_FILE
from riskweave.sources.schemas import EVENT_ATTRIBUTES
from riskweave.sources.scratch import materialize

EVENTS_PER_HISTORY_ROW = 1_000
LATE_AFTER_SECONDS = SECONDS_PER_DAY


def _fill_null_attributes(events: DataFrame) -> DataFrame:
    return events.fillna("", EVENT_ATTRIBUTES)


def feed_status() -> Column:
    """Classify a feed row as ``bad_time`` or ``no_key`` if it can't be merged, otherwise ``ok``."""
    return (
        F.when(event_epoch("eventoccurtime").isNull(), "bad_time")
        .when(~is_non_empty("idnumber") & ~is_non_empty("accountmobile"), "no_key")
        .otherwise("ok")
    )


def find_new_events(
    incoming: DataFrame, existing: DataFrame, chunked: bool = False
) -> DataFrame:
    """Return deduplicated ``incoming`` events that are not in ``existing`` for the same entity.

    Duplicates must share an entity and timestamp, so a Bloom filter drops nearly all other existing
    events at scan time. Full events are shuffled once and compared within per-entity chunks. If
    ``chunked``, the ``CHUNK`` column is kept so that ``nest_events`` can avoid another shuffle.
    """
    key_cols = ["entity", *EVENT_ATTRIBUTES]
    extra_cols = [name for name in incoming.columns if name not in key_cols]
    candidates = materialize(
        bloom_filter(existing, incoming, ["entity", "eventoccurtime"]).select(*key_cols)
    )
    combined = incoming.unionByName(
        candidates.withColumn("held", F.lit(True)), allowMissingColumns=True
    )
    hot_keys = materialize(find_hot_keys(combined, ["entity"], EVENTS_PER_HISTORY_ROW))
    event = F.struct(*EVENT_ATTRIBUTES)
    is_existing = F.col("held").isNotNull()
    return (
        with_chunks(
            _fill_null_attributes(combined),
            ["entity"],
            EVENTS_PER_HISTORY_ROW,
            hot_keys,
            EVENT_ATTRIBUTES,
        )
        .groupBy("entity", CHUNK)
        .agg(
            F.collect_set(
                F.when(~is_existing, F.struct(event.alias("event"), *extra_cols))
            ).alias("new"),
            F.collect_set(F.when(is_existing, event)).alias("known"),
        )
        .selectExpr(
            "entity",
            CHUNK,
            "inline(filter(new, n -> NOT array_contains(known, n.event)))",
        )
        .select("entity", "event.*", *extra_cols, *[CHUNK] * chunked)
    )


def nest_events(
    events: DataFrame, side: str, events_per_row: int = EVENTS_PER_HISTORY_ROW
) -> DataFrame:
    """Group distinct feed events into history table rows, splitting hot keys across several rows.

    If the input already has a ``CHUNK`` column, the result has one row per entity and chunk.
    """
    if CHUNK not in events.columns:
        events = with_chunks(events, ["entity"], events_per_row)
    feed_number = (F.col("tie_order") - FIRST_FEED_ORDER).cast("string")
    attributes = F.map_from_arrays(
        F.lit([*EVENT_ATTRIBUTES, FEED_NUMBER_KEY]),
        F.array(*EVENT_ATTRIBUTES, feed_number),
    )
    non_empty_attributes = F.map_filter(
        attributes, lambda _, value: is_non_empty(value)
    )
    return (
        events.groupBy(F.col("entity").alias(side), CHUNK)
        .agg(F.collect_list(non_empty_attributes).alias(f"{side}_value"))
        .drop(CHUNK)
    )


def history_growth(histories: DataFrame, side: str, feed_number: int) -> DataFrame:
    """Count one feed's events and all other events per non-empty key, with the latest timestamp."""
    events_col = f"{side}_value"
    epochs = F.transform(events_col, lambda event: event_epoch(event["eventoccurtime"]))
    added_events = F.filter(
        events_col, lambda event: event[FEED_NUMBER_KEY] == str(feed_number)
    )
    return (
        histories.where(is_non_empty(side))
        .groupBy(F.col(side).alias("entity"))
        .agg(
            F.coalesce(F.sum(F.array_size(events_col)), F.lit(0)).alias("events"),
            F.coalesce(F.sum(F.array_size(added_events)), F.lit(0)).alias("added"),
            F.max(F.array_max(epochs)).alias("last_epoch"),
        )
        .selectExpr(
            "entity",
            "events - added AS events_before",
            "added AS events_added",
            "last_epoch",
        )
    )


def reconcile(id_events: DataFrame, mobile_events: DataFrame) -> DataFrame:
    """Return the (ID, mobile) pairs with events that appear in only one of the history tables."""
    by_id = id_events.selectExpr(
        "entity AS id", "accountmobile AS mobile", "true AS by_id", *EVENT_ATTRIBUTES
    )
    by_mobile = mobile_events.selectExpr(
        "idnumber AS id", "entity AS mobile", "false AS by_id", *EVENT_ATTRIBUTES
    )
    return (
        _fill_null_attributes(by_id.unionByName(by_mobile))
        .where(is_non_empty("id") & is_non_empty("mobile"))
        .groupBy("id", "mobile", *EVENT_ATTRIBUTES)
        .agg(
            F.expr("bool_or(by_id) AS by_id"), F.expr("bool_or(NOT by_id) AS by_mobile")
        )
        .groupBy("id", "mobile")
        .agg(
            F.expr("count_if(NOT by_mobile) AS only_by_id"),
            F.expr("count_if(NOT by_id) AS only_by_mobile"),
            F.expr("count_if(by_id AND by_mobile) AS in_both"),
        )
        .where("only_by_id > 0 OR only_by_mobile > 0")
    )


def compute_partner_quality(feed: DataFrame, dictionary_lines: DataFrame) -> DataFrame:
    """Count redelivered, late and invalid events per partner and month received."""
    epoch = event_epoch("eventoccurtime")
    quality_checks = {
        "bad_time": epoch.isNull(),
        "late": to_epoch("received_at") - epoch > LATE_AFTER_SECONDS,
        "no_id": ~is_non_empty("idnumber"),
        "no_mobile": ~is_non_empty("accountmobile"),
        "bad_contacts": is_non_empty("contact_mobile") & ~is_readable("contact_mobile"),
    }
    events = feed.groupBy(
        "event_id",
        null_to_empty("partnercode").alias("partnercode"),
        format_month("received_at").alias("month"),
        *(check.alias(name) for name, check in quality_checks.items()),
    ).agg(F.count("*").alias("deliveries"))
    partners = get_labels(dictionary_lines, PARTNER_FILE).toDF("partnercode", "partner")
    return (
        events.groupBy("partnercode", "month")
        .agg(
            F.count("*").alias("events"),
            F.expr("sum(deliveries - 1) AS redelivered"),
            *(F.count_if(name).alias(name) for name in quality_checks),
        )
        .join(partners, "partnercode", "left")
        .select(
            "partnercode", "month", "partner", "events", "redelivered", *quality_checks
        )
    )
