"""Unsupervised anomaly ranking of IDs and mobiles based on their activity.

Each signal is scored by the negative log of its empirical upper-tail probability among entities
of the same side, and the scores are summed (as in Li et al., "ECOD", 2022).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.contacts import contact_numbers
from riskweave.functions.times import SECONDS_PER_DAY
from riskweave.operators.events import is_loan
from riskweave.operators.sharing import explode_identifiers
from riskweave.operators.signatures import COUNT_NAMES, IDENTIFIERS
from riskweave.operators.skew import with_global_position
from riskweave.sources.scratch import materialize

_DISTINCT_SIGNALS = {**dict(zip(IDENTIFIERS, COUNT_NAMES)), "partnercode": "partners"}
SIGNALS = (
    "events",
    "busiest_day",
    "loans_in_a_day",
    "largest_book",
    *_DISTINCT_SIGNALS.values(),
)

# Values are compared in log-scale bins, four per doubling, giving at most 256 bins per signal.
BINS_PER_DOUBLING = 4


def compute_activity_signals(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per ``side, entity``, with a count for each of ``SIGNALS``."""
    entity_keys = ["side", "entity"]
    volumes = (
        events.groupBy(*entity_keys, F.floor(F.col("epoch") / SECONDS_PER_DAY))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_loan()).alias("loans"),
            F.max(F.size(contact_numbers("contact_mobile"))).alias("book"),
        )
        .groupBy(*entity_keys)
        .agg(
            F.sum("events").alias("events"),
            F.max("events").alias("busiest_day"),
            F.max("loans").alias("loans_in_a_day"),
            F.max("book").cast("long").alias("largest_book"),
        )
    )
    distinct_counts = (
        explode_identifiers(events, list(_DISTINCT_SIGNALS), *entity_keys)
        .distinct()
        .groupBy(*entity_keys)
        .agg(
            *(
                F.count_if(F.col("kind") == k).alias(name)
                for k, name in _DISTINCT_SIGNALS.items()
            )
        )
    )
    return volumes.join(distinct_counts, entity_keys, "left").fillna(0)


def rank_anomalies(signals: DataFrame) -> DataFrame:
    """Add each entity's 1-based ``rank``, anomaly ``score`` and top contributor, ``main_signal``."""
    signals = materialize(signals)
    binned = signals.unpivot(
        ["side", "entity"], list(SIGNALS), "signal", "value"
    ).withColumn("bin", F.floor(F.log2(F.col("value") + 1) * BINS_PER_DOUBLING))
    bin_keys = ["side", "signal", "bin"]
    signal_window = Window.partitionBy("side", "signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("bin")))
    bin_scores = (
        binned.groupBy(*bin_keys)
        .count()
        .select(
            *bin_keys,
            F.ln(F.sum("count").over(signal_window) / tail_count).alias("surprise")
        )
    )
    # Safe to broadcast: at most 2 sides * 10 signals * 256 bins.
    scores = (
        binned.join(F.broadcast(bin_scores), bin_keys)
        .groupBy("side", "entity")
        .agg(
            F.round(F.sum("surprise"), 9).alias("score"),
            F.expr(
                "max_by(signal, (surprise, signal)) FILTER (WHERE surprise > 0) AS main_signal"
            ),
        )
    )
    scored = materialize(scores.join(signals, ["side", "entity"]))
    return with_global_position(scored, [F.desc("score"), "side", "entity"]).selectExpr(
        "side", "entity", "position + 1 AS rank", "score", "main_signal", *SIGNALS
    )
