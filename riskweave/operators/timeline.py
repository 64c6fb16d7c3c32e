"""Point-in-time lookups over a key's history, without joining every event to every lookup.

A range join costs events × lookups per key, which is quadratic for a placeholder key with
many of both. The operators here cost events + lookups.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.times import to_epoch
from riskweave.operators.skew import (
    find_hot_keys,
    materialize_if_nonempty,
    split_join,
    tiled_join,
)
from riskweave.sources.scratch import materialize

# Column name → ``F.sum``, ``F.min`` or ``F.max``: aggregates that can merge partial results.
Measures = Mapping[str, Callable[[str], Column]]

# Up to this many cutoffs per key, a plain range join is the cheapest strategy.
RANGE_JOIN_CUTOFFS = 64

# Maximum distinct ``at`` values per window partition; about 12 days if they are seconds.
RANGE_BUCKET_WIDTH = 1 << 20


def with_running_totals(
    probes: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    repeated: bool = False,
    stretch: int = RANGE_BUCKET_WIDTH,
) -> DataFrame:
    """Add to each probe row the running totals of its key's deltas strictly before its ``at``.

    Both inputs have ``keys`` and an integer ``at``; ``deltas`` also has the measure columns.
    A total is null if no delta precedes the probe. Deltas are pre-aggregated by key and ``at``.
    Each key's timeline is then split into buckets of width ``stretch`` that are aggregated in
    parallel, each seeded with one row holding the totals of all earlier buckets.

    Set ``repeated`` if many probes can share the same key and ``at``. The probes are then
    deduplicated before the lookup, and the totals are joined back.
    """
    time_keys = [*keys, "at"]
    if repeated:
        distinct_probes = probes.select(*time_keys).distinct()
        totals = with_running_totals(
            distinct_probes, deltas, keys, measures, stretch=stretch
        )
        return split_join(probes, totals, time_keys, "left")

    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]

    def aggregate_preceding(
        partition_by: Sequence[str], *order_by: str | Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: agg_fn(name).over(window) for name, agg_fn in measures.items()}

    timeline = (
        probes.withColumn("_probe", F.lit(True))
        .unionByName(
            deltas.groupBy(*time_keys).agg(*agg_exprs), allowMissingColumns=True
        )
        .withColumn("_stretch", F.floor(F.col("at") / stretch))
    )
    prior_bucket_totals = (
        timeline.groupBy(*keys, "_stretch")
        .agg(*agg_exprs, F.max("_probe").alias("_needed"))
        .withColumns(aggregate_preceding(keys, "_stretch"))
        .where("_needed")
        .dropna(how="all", subset=list(measures))
    )
    return (
        timeline.unionByName(prior_bucket_totals, allowMissingColumns=True)
        .withColumns(aggregate_preceding([*keys, "_stretch"], "at", F.desc("_probe")))
        .where("_probe")
        .select(*probes.columns, *measures)
    )


def with_next_cutoff(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the first ``cutoff`` for each ``id`` at or after ``epoch``, dropping unmatched rows."""
    reversed_cutoffs = cutoffs.select("id", "cutoff", (-to_epoch("cutoff")).alias("at"))
    probes = df.withColumn("at", 1 - F.col("epoch"))
    with_cutoff = with_running_totals(
        probes, reversed_cutoffs, ["id"], {"cutoff": F.min}, repeated=True
    )
    return with_cutoff.dropna(subset="cutoff").drop("at")


def count_by_age(
    cutoffs: DataFrame, id_events: DataFrame, min_age: int, max_age: int | None = None
) -> DataFrame:
    """Count the ``events`` aged ``min_age`` to ``max_age`` seconds per ``id, cutoff``."""
    at = to_epoch("cutoff")
    probes = cutoffs.withColumns({"at": at - min_age + 1, "sign": F.lit(1)})
    if max_age is not None:
        probes = probes.unionByName(
            cutoffs.withColumns({"at": at - max_age, "sign": F.lit(-1)})
        )
    deltas = id_events.selectExpr("entity AS id", "epoch AS at", "1 AS events")
    return (
        with_running_totals(probes, deltas, ["id"], {"events": F.sum})
        .groupBy("id", "cutoff")
        .agg(F.expr("coalesce(sum(sign * events), 0) AS events"))
    )


def first_last_seen_by_block(
    events: DataFrame, keys: Sequence[str], span: int | Column
) -> DataFrame:
    """Return each key's ``first`` and ``last`` epoch in every ``block`` of ``span`` seconds.

    A window of at least ``span`` seconds covers the start or end of every block it overlaps. It
    therefore contains one of a key's events if and only if it contains a first or last event, so
    the other events can be dropped.
    """
    block = F.floor(F.col("epoch") / span).alias("block")
    return events.groupBy(*keys, block).agg(
        F.min("epoch").alias("first"), F.max("epoch").alias("last")
    )


def join_recent_values(
    probes: DataFrame, events: DataFrame, key: str, value_col: str, spans: Sequence[int]
) -> DataFrame:
    """Join each probe to its key's event values in the lookback windows before its ``cutoff``.

    For each ``span``, a value matches if it occurred 1 to ``span`` seconds before the cutoff.
    It is returned once or twice, regardless of its event count. The join is salted because a hot
    key's probes are small in bytes but produce many output rows.
    """
    probes = materialize(probes)
    span, at = F.col("span"), F.col("_at")
    exploded_spans = F.explode(F.lit(list(spans)))
    first_last_seen = first_last_seen_by_block(
        events.withColumn("span", exploded_spans), [key, value_col, "span"], span
    )
    windows = (
        probes.withColumn("_at", to_epoch("cutoff"))
        .withColumn("span", exploded_spans)
        .withColumn(
            "block", F.explode(F.sequence(F.floor(at / span) - 1, F.floor(at / span)))
        )
    )
    in_window = F.col("first").between(at - span, at - 1) | F.col("last").between(
        at - span, at - 1
    )
    matched = tiled_join(
        windows, first_last_seen, [key, "span", "block"], where=in_window
    )
    return matched.select(*probes.columns, "span", value_col)


def split_by_cutoff_count(
    cutoffs: DataFrame, key: str, threshold: int = RANGE_JOIN_CUTOFFS
) -> tuple[DataFrame, DataFrame | None]:
    """Split cutoffs into those of regular keys (at most ``threshold`` cutoffs) and of hot keys.

    The second DataFrame includes each key's cutoff count as ``key_rows``. It is ``None`` if there
    are no hot keys, so callers can skip a second pass over the events.
    """
    hot_keys = materialize_if_nonempty(find_hot_keys(cutoffs, [key], threshold))
    if hot_keys is None:
        return cutoffs, None
    return (
        split_join(cutoffs, hot_keys, [key], "left_anti"),
        materialize(split_join(cutoffs, hot_keys, [key])),
    )
