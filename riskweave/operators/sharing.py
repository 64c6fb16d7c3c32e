"""Identifier usage and sharing statistics, computed exactly or with mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import empty_to_null, is_non_empty, null_to_empty
from riskweave.functions.times import from_epoch, format_month
from riskweave.operators.links import mentions
from riskweave.operators.signatures import COUNT_NAMES, IDENTIFIERS
from riskweave.operators.skew import split_join

# Identifier types that link one person's ID numbers. Excludes phones, which families share.
PERSONAL_KINDS = ("deviceid", "accountemail", "qqnumber")

# HyperLogLog precision: 2^13 registers give a standard error of 1.2%. Small sets use less memory.
SKETCH_BITS = 13

# A hub's sketch is replicated to each of its edges, so use lower precision: 4 KiB, 1.6% error.
REACH_SKETCH_BITS = 12

# With this many counters, a frequent-items sketch's error is at most 0.011% of the total count.
FREQUENT_ITEM_COUNTERS = 24_000
FREQUENT_ITEM_SHARDS = 256


def explode_identifiers(
    events: DataFrame, kinds: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot non-empty ``kinds`` columns to ``kind, identifier`` rows, retaining ``keep_cols``."""
    unpivoted = events.unpivot(list(keep_cols), list(kinds), "kind", "identifier")
    return unpivoted.where(is_non_empty("identifier"))


def shared_identifiers(id_events: DataFrame) -> DataFrame:
    """Return the mobiles, devices, e-mails and chat accounts used by at least two IDs."""
    return (
        explode_identifiers(
            id_events, ("accountmobile", *PERSONAL_KINDS), "entity", "epoch"
        )
        .groupBy("kind", "identifier")
        .agg(
            F.count_distinct("entity").alias("ids"),
            F.count("*").alias("events"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
        )
        .where("ids > 1")
    )


def _hll_sketch(column: str, precision: int = SKETCH_BITS) -> Column:
    return F.hll_sketch_agg(empty_to_null(column), precision)


def estimate_distinct_identifiers(events: DataFrame) -> DataFrame:
    """Estimate the uncapped number of distinct identifiers of each kind per entity."""
    return events.groupBy("entity").agg(
        *(
            F.hll_sketch_estimate(_hll_sketch(attribute)).alias(name)
            for attribute, name in zip(IDENTIFIERS, COUNT_NAMES)
        )
    )


def partner_summaries(id_events: DataFrame) -> DataFrame:
    """Count ``events`` and build an ``id_sketch`` of distinct IDs per partner and month."""
    return id_events.groupBy(
        null_to_empty("partnercode").alias("partnercode"),
        format_month(from_epoch("epoch")).alias("month"),
    ).agg(F.count("*").alias("events"), _hll_sketch("entity").alias("id_sketch"))


def partner_reach(summaries: DataFrame) -> DataFrame:
    """Merge summaries into a cube by partner and month. Null marks a rolled-up dimension."""
    return summaries.cube("partnercode", "month").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("id_sketch")).alias("ids"),
    )


def estimate_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Count each ID's ``mobiles`` and estimate how many other IDs share any of them.

    Joining one bounded-size sketch per mobile avoids enumerating ID pairs.
    """
    edges = edges.dropna(subset="mobile")
    shared_mobiles = (
        edges.groupBy("mobile")
        .agg(
            F.count("*").alias("ids"),
            _hll_sketch("id", REACH_SKETCH_BITS).alias("id_sketch"),
        )
        .where("ids > 1")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("id_sketch")) - 1
    # The exact count lies between the maximum and the sum of the per-mobile counts of other IDs.
    clamped = F.least(
        F.greatest(estimate, F.expr("max(ids - 1)")), F.expr("sum(ids - 1)")
    )
    return (
        split_join(edges, shared_mobiles, ["mobile"], "left")
        .fillna({"ids": 1})
        .groupBy("id")
        .agg(F.count("*").alias("mobiles"), clamped.alias("reach"))
    )


def find_heavy_hitter_links(
    id_events: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find mobiles with at least ``min_share`` of all mentions; may include some just below it.

    Runs in one pass with fixed memory: each task shuffles a frequent-items sketch instead of the
    long tail of mobiles. Sketches are merged in two stages so that no task receives all of them.
    """
    threshold = 0.75 * min_share
    if threshold * FREQUENT_ITEM_COUNTERS < 12:
        raise ValueError(f"min_share {min_share} is too small for the sketch")
    shard_sketches = (
        mentions(id_events)
        .withColumn("shard", F.spark_partition_id() % FREQUENT_ITEM_SHARDS)
        .groupBy("shard")
        .agg(
            F.count("*").alias("total"),
            F.expr(
                f"approx_top_k_accumulate(link, {FREQUENT_ITEM_COUNTERS}) AS sketch"
            ),
        )
    )
    # Without a grouping key, Spark would also run the combine on empty partitions and fail.
    return (
        shard_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {FREQUENT_ITEM_COUNTERS}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)}))", "total"
        )
        .where(F.col("count") >= threshold * F.col("total"))
        .toDF("mobile", "mentions", "total")
    )
