"""Queries that run each streaming job over all available input and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import scratch_path
from riskweave.streaming import alerts, decisions, feed
from riskweave.streaming.sinks import RunningJob, StreamTarget


def _run_stream_to_completion(
    job: Callable[[Inputs, StreamTarget], RunningJob],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    return job(
        Inputs.in_folder(spark, data_dir), StreamTarget(spark, scratch_path(spark))
    ).result()


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed feed events, with a reason for any that were quarantined."""
    return _run_stream_to_completion(feed.ingest_events, spark, data_dir)


def debounce_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event and event count of each burst in the live feed."""
    return _run_stream_to_completion(feed.debounce_events, spark, data_dir)


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ID's 50 most mentioned phone numbers in the live feed."""
    return _run_stream_to_completion(feed.top_links, spark, data_dir)


def signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current signature of every ID and mobile in the live feed."""
    return _run_stream_to_completion(feed.signatures, spark, data_dir)


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known IDs that started using a mobile or device not found in their history."""
    return _run_stream_to_completion(alerts.new_links, spark, data_dir)


def borrowing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that requested loans from three or more lenders within a one-day window."""
    return _run_stream_to_completion(alerts.borrowing_alerts, spark, data_dir)


def application_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan requests that applicants made in the week after applying."""
    return _run_stream_to_completion(alerts.application_followups, spark, data_dir)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's links, ID signature and mobile signature, computed on arrival."""
    return _run_stream_to_completion(decisions.application_features, spark, data_dir)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest score and reasons, updated as documents arrive."""
    return _run_stream_to_completion(decisions.latest_scores, spark, data_dir)
