"""Tables maintained incrementally from the live event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.contacts import contact_numbers
from riskweave.functions.text import empty_to_null, is_non_empty
from riskweave.functions.times import event_epoch, from_epoch, format_month
from riskweave.operators.debounce import ACTION_KEY, bursts
from riskweave.operators.events import parse_feed_times
from riskweave.operators.feed import feed_status
from riskweave.operators.links import TOP_LINKS, mentions, select_top_links
from riskweave.operators.signatures import IDENTIFIERS, digits
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import SIDE_KEYS
from riskweave.sources.scratch import materialize
from riskweave.streaming.repeats import deduplicate_rows
from riskweave.streaming.sinks import RunningJob, StreamTarget

# A theta sketch of this precision is exact for up to 2^4 distinct values.
SKETCH_BITS = 4


def read_id_event_stream(inputs: Inputs) -> DataFrame:
    """Stream the feed events with a valid timestamp and an ID, using the ID as ``entity``."""
    events = parse_feed_times(inputs.stream("event_feed"))
    return events.where(is_non_empty("idnumber")).withColumn(
        "entity", F.col("idnumber")
    )


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered events by ``event_id``."""
    return deduplicate_rows(feed, ["event_id"])


def _parse_feed(feed: DataFrame) -> DataFrame:
    return feed.withColumns(
        {
            "event_time": from_epoch(event_epoch("eventoccurtime")),
            "id": empty_to_null("idnumber"),
            "mobile": empty_to_null("accountmobile"),
            "contacts": F.sort_array(contact_numbers("contact_mobile")),
        }
    )


def ingest_events(inputs: Inputs, target: StreamTarget) -> RunningJob:
    """Store each event once: parsed and partitioned by month if valid, else quarantined raw."""
    feed = inputs.stream("event_feed").withColumn("status", feed_status())
    valid_events = _parse_feed(deduplicate_events(feed.where("status = 'ok'")))
    valid_events = valid_events.withColumn("event_month", format_month("event_time"))
    invalid_events = deduplicate_events(feed.where("status != 'ok'"))

    def read_events() -> DataFrame:
        stored_events = target.appended("events", valid_events.schema).drop(
            "event_month"
        )
        all_events = stored_events.unionByName(
            _parse_feed(target.appended("event_quarantine", invalid_events.schema))
        )
        return all_events.select(
            "event_id", "event_time", "id", "mobile", "contacts", "status"
        )

    queries = [
        target.append("events", valid_events, "event_month"),
        target.append("event_quarantine", invalid_events),
    ]
    return RunningJob(queries, read_events)


def debounce_events(inputs: Inputs, target: StreamTarget) -> RunningJob:
    """Maintain one row per burst of an action, with its first event, end time and event count.

    A micro-batch rewrites all bursts of each affected action, since a late event can merge two.
    """
    events = read_id_event_stream(inputs).drop("received_at", "contact_mobile")
    action_bursts = bursts(deduplicate_events(events), ["event_id"]).select(
        F.to_json(F.struct(*ACTION_KEY)).alias("action"),
        "event_id",
        F.col("entity").alias("id"),
        F.col("epoch").alias("first_epoch"),
        "last_epoch",
        "events",
    )
    table = target.upsert_table("bursts", action_bursts.schema.toDDL(), ["action"])
    query = target.each_batch("bursts", action_bursts, table.write)
    return RunningJob([query], lambda: table.read().drop("action"))


def top_links(
    inputs: Inputs, target: StreamTarget, limit: int = TOP_LINKS
) -> RunningJob:
    """Maintain each ID's most mentioned phone numbers, with exact counts.

    State holds a count per ID and number. Counts only increase, so it is enough to rerank an ID's
    previous top links together with the numbers mentioned in the current micro-batch.
    """
    required_columns = [
        "event_id",
        "entity",
        "epoch",
        "accountmobile",
        "contact_mobile",
    ]
    mention_counts = (
        mentions(
            deduplicate_events(read_id_event_stream(inputs).select(*required_columns))
        )
        .groupBy("id", "link")
        .agg(F.count("*").alias("mentions"))
    )
    schema_ddl = "id string, mobile string, mentions long, rank int"
    table = target.upsert_table("top_links", schema_ddl, ["id"])

    def rerank_links(updated_counts: DataFrame, batch_id: int) -> None:
        updated_counts = materialize(updated_counts)
        previous_top = table.read(batch_id, of=updated_counts.select("id"))
        candidates = (
            updated_counts.unionByName(
                previous_top.selectExpr("id", "mobile AS link", "mentions")
            )
            .groupBy("id", "link")
            .agg(F.max("mentions").alias("mentions"))
        )
        table.write(
            select_top_links(candidates, ["id"], limit).withColumnRenamed(
                "link", "mobile"
            ),
            batch_id,
        )

    return RunningJob(
        [target.each_batch("top_links", mention_counts, rerank_links)], table.read
    )


def signatures(inputs: Inputs, target: StreamTarget) -> RunningJob:
    """Maintain a signature over all live events, and the latest event time, per ID and mobile.

    An entity's state is five small theta sketches. They are exact up to 16 distinct values (more
    than a signature digit can represent), bounded in size, and partially aggregated before the
    shuffle. Updates are idempotent, so redelivered events need no deduplication state.
    """
    stack_args = ", ".join(f"'{side}', {key}" for side, key in SIDE_KEYS.items())
    events = (
        parse_feed_times(inputs.stream("event_feed"))
        .selectExpr("*", f"stack({len(SIDE_KEYS)}, {stack_args}) AS (side, entity)")
        .where(is_non_empty("entity"))
    )
    entity_keys = ["side", "entity"]
    sketches = (
        F.theta_sketch_agg(empty_to_null(kind), SKETCH_BITS) for kind in IDENTIFIERS
    )
    entity_signatures = events.groupBy(*entity_keys).agg(
        digits(map(F.theta_sketch_estimate, sketches)).alias("signature"),
        F.max("epoch").alias("last_epoch"),
    )
    table = target.upsert_table(
        "signatures", entity_signatures.schema.toDDL(), entity_keys
    )
    return RunningJob(
        [target.each_batch("signatures", entity_signatures, table.write)], table.read
    )
