"""Jobs that keep the offline feature tables consistent across successive runs."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.times import parse_cutoff
from riskweave.plans.features import run_offline_features
from riskweave.plans.maintenance import merge_histories
from riskweave.session import use_zstd_compression
from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import scratch_scope
from riskweave.sources.tables import Target


def rerun_features(
    inputs: Inputs,
    target: Target,
    lookback_days: int | None = None,
    include_declared: bool = False,
) -> DataFrame:
    """Merge a feed into the target's histories, then refresh its feature tables.

    The seven resulting tables cover only this run's applications, based on the original histories
    and all feeds so far. Interrupted or repeated runs neither lose nor duplicate data.
    """
    inputs.check("applications")
    merged_tables = merge_histories(inputs, target)
    merged_inputs = inputs.with_tables(
        id_histories=merged_tables["id"], mobile_histories=merged_tables["mobile"]
    )
    return run_offline_features(merged_inputs, target, lookback_days, include_declared)


class Run(NamedTuple):
    """A past run's application cutoff range and feed watermark; ``None`` means unbounded."""

    cutoffs_from: str | None = None
    cutoffs_before: str | None = None
    received_before: str | None = None
    takes_feed: bool = True


def _in_time_range(timestamp: Column, start: str | None, end: str | None) -> Column:
    in_range = F.lit(True)
    if start:
        in_range &= timestamp >= F.lit(start).cast("timestamp_ntz")
    if end:
        in_range &= timestamp < F.lit(end).cast("timestamp_ntz")
    return in_range


def replay_runs(inputs: Inputs, target: Target, runs: Sequence[Run]) -> DataFrame:
    """Replay the runs in order and return their feature rows with a 1-based ``run`` number.

    Each run receives only the feed rows that were not delivered to an earlier run.
    """
    results, was_delivered = [], F.lit(False)
    for run_number, run in enumerate(runs, start=1):
        staging = Target.scratch(inputs.spark)
        in_cutoff_range = _in_time_range(
            parse_cutoff("test_date"), run.cutoffs_from, run.cutoffs_before
        )
        is_received = _in_time_range(
            F.col("received_at"), None, run.received_before
        ) & F.lit(run.takes_feed)
        input_filters = {
            "applications": in_cutoff_range,
            "event_feed": is_received & ~was_delivered,
        }
        was_delivered |= is_received
        with scratch_scope(inputs.spark), use_zstd_compression(inputs.spark):
            for name, predicate in input_filters.items():
                staging.save(name, inputs[name].where(predicate))
            run_inputs = inputs.with_tables(
                **{name: staging.table(name) for name in input_filters}
            )
            features = rerun_features(run_inputs, target).select(
                F.lit(run_number).alias("run"), "*"
            )
            results.append(staging.save("features", features))
    return reduce(DataFrame.union, results)
