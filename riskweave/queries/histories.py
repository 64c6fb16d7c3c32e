"""Queries that validate, flatten, debounce and maintain applications and event histories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import LOOKBACK_DAYS, from_epoch, max_age_seconds
from riskweave.operators import debounce, feed, sharing, workload
from riskweave.operators.applications import validate
from riskweave.operators.events import union_sides, flatten
from riskweave.operators.timeline import count_by_age, with_next_cutoff
from riskweave.plans import maintenance
from riskweave.plans.common import load_applications, load_cutoffs, load_events
from riskweave.plans.features import publish_dates
from riskweave.plans.retention import purge_customers
from riskweave.sources.inputs import Inputs, get_input_paths
from riskweave.sources.scratch import materialize, scratch_path
from riskweave.sources.tables import Target

PUBLISHED_TABLE = "riskweave_applicant_dates"


def scan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ID, mobile and date of each application."""
    return normalize_cutoffs(spark, data_dir).drop("cutoff")


def normalize_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with its date parsed into a cutoff timestamp."""
    return load_applications(Inputs.in_folder(spark, data_dir))


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct application with its occurrence count and validation status."""
    return validate(normalize_cutoffs(spark, data_dir))


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish applicants and their dates as a catalog table, then read it back."""
    source_path = get_input_paths(data_dir)["applications"]
    return publish_dates(
        spark, source_path, PUBLISHED_TABLE, location=scratch_path(spark)
    )


def flatten_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both history tables to one row per event, with a validity flag."""
    inputs = Inputs.in_folder(spark, data_dir)
    return union_sides(lambda side: flatten(inputs[f"{side}_histories"], side))


def history_sizes(spark: SparkSession, data_dir: str, tasks: int = 200) -> DataFrame:
    """Return each key's history size and fingerprinting route for the given task count."""
    inputs = Inputs.in_folder(spark, data_dir)

    def compute_sizes_and_routes(side: str) -> DataFrame:
        sizes = materialize(workload.history_sizes(inputs[f"{side}_histories"], side))
        routed_sizes = workload.plan_event_routes(sizes, side, tasks=tasks).label(sizes)
        return routed_sizes.withColumnRenamed(side, "entity")

    return union_sides(compute_sizes_and_routes)


def clean_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ID events with a parseable time, given as both epoch seconds and a timestamp."""
    return load_events(Inputs.in_folder(spark, data_dir), "id").select(
        F.col("entity").alias("id"),
        "seq",
        "eventoccurtime",
        "epoch",
        from_epoch("epoch").alias("event_time"),
    )


def events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each application's link-eligible ID events: those at or before the cutoff."""
    inputs = Inputs.in_folder(spark, data_dir)
    return count_by_age(load_cutoffs(inputs), load_events(inputs, "id"), 0)


def events_in_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each application's ID events within the fingerprint lookback window."""
    inputs = Inputs.in_folder(spark, data_dir)
    return count_by_age(
        load_cutoffs(inputs),
        load_events(inputs, "id"),
        1,
        max_age_seconds(LOOKBACK_DAYS),
    )


def join_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each application to the ID's events since its previous application.

    An application's full history consists of its own rows plus those of the ID's earlier cutoffs,
    so events are not duplicated when an ID applies multiple times.
    """
    inputs = Inputs.in_folder(spark, data_dir)
    cutoffs = materialize(load_cutoffs(inputs))
    events = load_events(inputs, "id").selectExpr(
        "entity AS id", "epoch", "accountmobile", "contact_mobile"
    )
    matched_events = materialize(with_next_cutoff(materialize(events), cutoffs))
    join_keys = ["id", "cutoff"]
    unmatched_cutoffs = cutoffs.join(
        matched_events.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return unmatched_cutoffs.unionByName(matched_events, allowMissingColumns=True)


def action_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ID's events per action key, the grouping key used for debouncing."""
    actions = debounce.with_action_key(
        load_events(Inputs.in_folder(spark, data_dir), "id")
    )
    event_counts = actions.groupBy(*debounce.ACTION_KEY).agg(
        F.count("*").alias("events")
    )
    return event_counts.withColumnRenamed("entity", "id")


def debounce_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce both histories, dropping repeats of an action within five hours."""
    inputs = Inputs.in_folder(spark, data_dir)
    return union_sides(
        lambda side: debounce.debounce_histories(inputs[f"{side}_histories"], side)
    )


def debounce_merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce both histories after merging the feed; existing events win timestamp ties."""
    inputs = Inputs.in_folder(spark, data_dir)
    histories = maintenance.merge_histories(inputs, Target.scratch(spark))
    merged_inputs = inputs.with_tables(
        id_histories=histories["id"], mobile_histories=histories["mobile"]
    )
    return union_sides(
        lambda side: debounce.debounce_histories(
            merged_inputs[f"{side}_histories"], side
        )
    )


def gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the time between repeats of an action, by event type."""
    return debounce.gap_quantiles(load_events(Inputs.in_folder(spark, data_dir), "id"))


def merge_feed_into_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into copies of both history tables and count the events added per key."""
    return maintenance.merge_feed(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def compact_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both histories into time-ordered chunks per key and return per-chunk statistics."""
    return maintenance.compact_histories(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def purge_closed_customers(
    spark: SparkSession, data_dir: str, retention_date: date = date(2023, 7, 1)
) -> DataFrame:
    """Save the PII tables without closed customers past retention and return audit counts."""
    return purge_customers(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark), retention_date
    )


def reconcile_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (ID, mobile) pairs whose events differ between the two history tables."""
    inputs = Inputs.in_folder(spark, data_dir)
    return feed.reconcile(load_events(inputs, "id"), load_events(inputs, "mobile"))


def partner_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, late and invalid feed events per partner and month."""
    inputs = Inputs.in_folder(spark, data_dir)
    return feed.compute_partner_quality(
        inputs["event_feed"], inputs["dictionary_lines"]
    )


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mobiles, devices, emails and chat accounts used by multiple IDs."""
    return sharing.shared_identifiers(
        load_events(Inputs.in_folder(spark, data_dir), "id")
    )


def identifier_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate uncapped distinct identifier counts for each ID and mobile."""
    inputs = Inputs.in_folder(spark, data_dir)
    return union_sides(
        lambda side: sharing.estimate_distinct_identifiers(load_events(inputs, side))
    )


def partner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people per partner, by month and overall, from saved summaries."""
    summaries = sharing.partner_summaries(
        load_events(Inputs.in_folder(spark, data_dir), "id")
    )
    return sharing.partner_reach(
        Target.scratch(spark).save("partner_summaries", summaries)
    )
