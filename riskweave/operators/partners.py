"""Leave-one-out partner contributions to signatures, without recomputing them for each partner.

Each action belongs to one partner, so excluding a partner never changes how the others' events are
debounced. A single pass can therefore reduce each history to a few *boundary events* that determine
its signature at any cutoff, both with all partners and with any one of them excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.times import LOOKBACK_DAYS, max_age_seconds, to_epoch
from riskweave.operators.debounce import debounce
from riskweave.operators.signatures import DIGIT_CAP, IDENTIFIERS
from riskweave.operators.skew import tiled_join, top_k
from riskweave.operators.timeline import first_last_seen_by_block, with_running_totals
from riskweave.operators.workload import TASK_EVENTS, reduce_by_route
from riskweave.sources.scratch import materialize

# Besides its identifiers, each event emits two markers: that a signature exists, and that its
# partner was active. The latter uses one kind per partner, so top-k pruning never drops a partner.
_ANY_EVENT = "any"
_OWN_EVENT = "own "
_SIGNATURE_KINDS = (*IDENTIFIERS, _ANY_EVENT)


def _select_boundary_events(events: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return the ``id, kind, value, partnercode, epoch`` rows needed at each end of a time block.

    Keeps two partners per value, so one remains if the other is excluded, and nine values per
    partner, enough to saturate the signature digit. Within those limits, 26 rows still leave nine
    distinct values after excluding any one partner.
    """
    kinds = [f"'{name}', {name}" for name in IDENTIFIERS]
    kinds += [
        f"'{_ANY_EVENT}', '{_ANY_EVENT}'",
        f"'{_OWN_EVENT}' || partnercode, partnercode",
    ]
    stack_expr = f"stack({len(kinds)}, {', '.join(kinds)}) AS (kind, value)"
    unpivoted = debounce(events).selectExpr(
        "entity AS id", "partnercode", "epoch", stack_expr
    )

    keys = ["id", "kind", "value", "partnercode"]
    boundaries = first_last_seen_by_block(
        unpivoted.where("value != ''"), keys, lookback_seconds
    ).selectExpr(*keys, "block", "stack(2, 1, first, -1, last) AS (direction, epoch)")
    order_by = [F.col("epoch") * F.col("direction"), "value", "partnercode"]
    for extra_keys, limit in (
        (["value"], 2),
        (["partnercode"], DIGIT_CAP),
        ([], 3 * DIGIT_CAP - 1),
    ):
        boundaries = top_k(
            boundaries,
            ["id", "kind", "block", "direction", *extra_keys],
            order_by,
            limit,
        )
    return boundaries.select(*keys, "epoch").distinct()


def _compute_coverage_terms(
    cutoff_epochs: DataFrame, partner_events: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Return signed terms that sum, per partner, to the ``applications`` with an in-window event.

    Each event covers the cutoffs not already covered by the partner's previous event. These are
    counted as the difference in cutoff rank between the two endpoints of that interval.
    """
    previous_epoch = F.lag("epoch").over(
        Window.partitionBy("id", "partnercode").orderBy("epoch")
    )
    intervals = partner_events.withColumn(
        "since", F.greatest("epoch", previous_epoch + lookback_seconds) + 1
    )
    endpoints = intervals.selectExpr(
        "id",
        "partnercode",
        f"stack(2, since, -1, epoch + {lookback_seconds + 1}, 1) AS (at, sign)",
    )
    ranked = with_running_totals(
        endpoints,
        cutoff_epochs.withColumn("earlier", F.lit(1)),
        ["id"],
        {"earlier": F.sum},
    )
    return ranked.selectExpr("partnercode", "sign * earlier AS applications")


def _affected(
    cutoff_epochs: DataFrame, boundary_events: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Flag whether a signature is ``changed`` or ``lost`` (0 or 1) when a partner is excluded.

    Returns one row per application and partner with a boundary event in its lookback window.
    """

    def build_digits_expr(events_column: str) -> str:
        value_exprs = (
            f"filter({events_column}, w -> w.kind = '{kind}').value"
            for kind in _SIGNATURE_KINDS
        )
        count_exprs = (
            f"least(size(array_distinct({expr})), {DIGIT_CAP})" for expr in value_exprs
        )
        return f"array({', '.join(count_exprs)})"

    events_by_id = boundary_events.groupBy("id").agg(
        F.collect_list(F.struct("epoch", "kind", "value", "partnercode")).alias(
            "witnesses"
        )
    )
    return (
        tiled_join(cutoff_epochs, events_by_id, ["id"])
        .selectExpr(
            f"filter(witnesses, w -> at - w.epoch BETWEEN 1 AND {lookback_seconds}) AS inside"
        )
        .withColumn("digits", F.expr(build_digits_expr("inside")))
        .withColumn("partnercode", F.explode(F.array_distinct("inside.partnercode")))
        .withColumn("rest", F.expr("filter(inside, w -> w.partnercode != partnercode)"))
        .selectExpr(
            "partnercode",
            f"int(digits != {build_digits_expr('rest')}) AS changed",
            "int(size(rest) = 0) AS lost",
        )
    )


def partner_contributions(
    cutoffs: DataFrame,
    id_histories: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    task_events: int = TASK_EVENTS,
) -> DataFrame:
    """Compute ``partnercode, applications, changed, lost`` over the distinct ``id, cutoff`` pairs.

    ``applications`` counts the pairs whose signature uses at least one of the partner's events.
    If that partner were excluded, ``changed`` of them would have a different signature or none,
    and ``lost`` would have none. Events without a partner are never excluded. All counts are
    exact, and the cost scales with events plus applications, regardless of per-ID skew.
    """
    lookback_seconds = max_age_seconds(lookback_days)
    cutoff_epochs = materialize(cutoffs.select("id", to_epoch("cutoff").alias("at")))
    boundary_events = materialize(
        reduce_by_route(
            id_histories,
            "id",
            cutoff_epochs,
            lambda events: _select_boundary_events(events, lookback_seconds),
            task_events=task_events,
        )
    )
    is_partner_marker = F.col("kind").startswith(_OWN_EVENT)
    terms = _compute_coverage_terms(
        cutoff_epochs, boundary_events.where(is_partner_marker), lookback_seconds
    ).unionByName(
        _affected(
            cutoff_epochs, boundary_events.where(~is_partner_marker), lookback_seconds
        ),
        allowMissingColumns=True,
    )
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in terms.columns[1:]
    )
    return terms.groupBy("partnercode").agg(*totals).where("applications > 0")
