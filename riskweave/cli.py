"""Run a credit-risk job on Spark.

Inputs and the target prefix are catalog names or, if they contain a slash, Parquet paths.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from riskweave.operators.dictionaries import BadNormLineError
from riskweave.operators.neighbourhoods import ListTooLargeError
from riskweave.plans import features, maintenance, reruns, retention, scoring, training
from riskweave.plans.common import PREVIEW_ROWS
from riskweave.queries import (
    documents,
    fingerprints,
    graphs,
    histories,
    links,
    models,
    reports,
)
from riskweave.session import build_session
from riskweave.sources.inputs import Inputs, MissingInputError, get_input_paths
from riskweave.sources.schemas import SCHEMAS, SchemaError
from riskweave.sources.scratch import scratch_scope
from riskweave.sources.tables import DEFAULT_PREFIX, Target, TargetConflictError
from riskweave.streaming import alerts, decisions, feed
from riskweave.streaming.sinks import StreamTarget

log = logging.getLogger(__name__)

USER_ERRORS = (
    BadNormLineError,
    ListTooLargeError,
    MissingInputError,
    SchemaError,
    TargetConflictError,
)

OPTIONS = {
    "lookback_days": {"type": int, "help": "ignore links from events older than this"},
    "include_declared": {
        "action": "store_true",
        "help": "add declared mobiles to the edges",
    },
    "rank_by": {"choices": ("norm", "weight"), "help": "what tokens are ranked by"},
    "extended": {
        "action": "store_true",
        "help": "also explain tenure and partner tokens",
    },
    "strict": {"action": "store_true", "help": "stop on a bad number in the norm file"},
    "months": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "redo just these days' months",
    },
    "row_events": {"type": int, "help": "events per history row"},
    "first_test_day": {"help": "hold out the loans applied for from this day on"},
    "retention_date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "erase those who had repaid before this day and haven't applied since",
    },
}
_GRAPH_OPTIONS = ("lookback_days", "include_declared")
_REASON_OPTIONS = ("rank_by", "extended", "strict")
_SPLIT_OPTIONS = ("first_test_day",)


class BatchJob(NamedTuple):
    """A batch job's function, CLI options, and output table if it doesn't save its own result."""

    run: Callable
    options: Sequence[str] = ()
    result: str | None = None


BATCH_JOBS = {
    "link-graph": BatchJob(features.extract_link_graph, _GRAPH_OPTIONS),
    "offline-features": BatchJob(
        features.run_offline_features, _GRAPH_OPTIONS, "features"
    ),
    "rerun-features": BatchJob(reruns.rerun_features, _GRAPH_OPTIONS, "features"),
    "explain": BatchJob(scoring.explain_documents, _REASON_OPTIONS),
    "score-and-explain": BatchJob(scoring.score_and_explain, _REASON_OPTIONS),
    "build-documents": BatchJob(scoring.build_documents),
    "score-applications": BatchJob(scoring.score_applications, _REASON_OPTIONS),
    "load-norms": BatchJob(scoring.load_norms, ("strict",), "token_norms"),
    "load-codes": BatchJob(scoring.load_codes),
    "export-norms": BatchJob(scoring.export_norms),
    "merge-feed": BatchJob(maintenance.merge_feed, result="merge_counts"),
    "compact-histories": BatchJob(
        maintenance.compact_histories, ("row_events",), "history_rows"
    ),
    "purge-customers": BatchJob(
        retention.purge_customers, ("retention_date",), "purged_records"
    ),
    "refresh-links": BatchJob(maintenance.refresh_link_graph),
    "refresh-signatures": BatchJob(maintenance.refresh_signatures),
    "backfill-signatures": BatchJob(maintenance.backfill_signatures, ("months",)),
    "train-token-classifier": BatchJob(training.train_token_classifier, _SPLIT_OPTIONS),
    "train-scorecard": BatchJob(
        training.train_signature_scorecard, _SPLIT_OPTIONS, "scorecard_scores"
    ),
    "train-history-model": BatchJob(training.train_history_model, _SPLIT_OPTIONS),
    "apply-history-model": BatchJob(training.apply_history_model),
    "calibrate": BatchJob(
        training.calibrate_scores, _SPLIT_OPTIONS, "calibrated_scores"
    ),
    "segment": BatchJob(training.segment_documents, result="segments"),
    "learn-token-vectors": BatchJob(training.learn_token_vectors),
}

STREAMING_JOBS = {
    "stream-ingest": feed.ingest_events,
    "stream-bursts": feed.debounce_events,
    "stream-top-links": feed.top_links,
    "stream-signatures": feed.signatures,
    "stream-new-links": alerts.new_links,
    "stream-borrowing-alerts": alerts.borrowing_alerts,
    "stream-followups": alerts.application_followups,
    "stream-application-features": decisions.application_features,
    "stream-latest-scores": decisions.latest_scores,
}

QUERIES = {
    name: function
    for module in (histories, links, fingerprints, documents, reports, graphs, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group(
        "inputs", "A job opens only the inputs that it needs."
    )
    group.add_argument(
        "--data-dir", help="folder with <input>.parquet for inputs not named below"
    )
    for name in SCHEMAS:
        group.add_argument(_to_cli_flag(name), metavar="TABLE")
    group.add_argument("--norm-file", help="raw text to read in place of --norm-lines")
    group.add_argument(
        "--dictionary-folder", help="raw text in place of --dictionary-lines"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="riskweave", description=__doc__)
    parser.add_argument("--master", help="Spark master, if spark-submit hasn't set one")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    input_parser = _build_input_parser()

    for name, job in BATCH_JOBS.items():
        command = commands.add_parser(
            name, parents=[input_parser], help=_get_job_summary(job.run)
        )
        command.add_argument(
            "--target", default=DEFAULT_PREFIX, help="prefix of the saved tables"
        )
        for option in job.options:
            command.add_argument(
                _to_cli_flag(option), default=argparse.SUPPRESS, **OPTIONS[option]
            )
        command.set_defaults(run=_run_batch, job=job)

    for name, job in STREAMING_JOBS.items():
        command = commands.add_parser(
            name, parents=[input_parser], help=_get_job_summary(job)
        )
        command.add_argument(
            "--folder", required=True, help="where tables and progress are kept"
        )
        command.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and end"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="take in at most this many"
        )
        command.add_argument(
            "--target", help="prefix of a plain table to save the result as"
        )
        command.set_defaults(run=_run_stream, job=job)

    command = commands.add_parser(
        "publish-dates", help=_get_job_summary(features.publish_dates)
    )
    command.add_argument("source")
    command.add_argument("target", help="a catalog table")
    command.add_argument("--uid-column", default="value")
    command.add_argument("--date-column", default="test_date")
    command.set_defaults(run=_publish_dates)

    command = commands.add_parser(
        "query", help="Show or save the result of a ready-made query."
    )
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "--data-dir", required=True, help="folder with <input>.parquet"
    )
    command.add_argument("--target", help="save the result as <TARGET>_<NAME>")
    command.set_defaults(run=_run_query)
    return parser


def _inputs(spark: SparkSession, args: argparse.Namespace, **options) -> Inputs:
    locations = get_input_paths(args.data_dir) if args.data_dir else {}
    locations |= {name: getattr(args, name) for name in SCHEMAS if getattr(args, name)}
    return Inputs(spark, locations, args.norm_file, args.dictionary_folder, **options)


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    target = Target(spark, args.target)
    result = args.job.run(_inputs(spark, args), target, **options)
    if args.job.result:
        target.save(args.job.result, result)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = _inputs(spark, args, files_per_batch=args.files_per_batch)
    result = args.job(inputs, StreamTarget(spark, args.folder, args.interval)).result()
    if args.target:
        Target(spark, args.target).save(args.job.__name__, result)


def _publish_dates(spark: SparkSession, args: argparse.Namespace) -> None:
    features.publish_dates(
        spark, args.source, args.target, args.uid_column, args.date_column
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.data_dir)
    if args.target:
        result = Target(spark, args.target).save(args.name, result)
    result.show(PREVIEW_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 2 on invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskweave").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except USER_ERRORS as error:
        log.error("%s", error)
        return 2
    return 0
