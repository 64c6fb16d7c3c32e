"""Point-in-time applicant activity features and the token documents built from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import is_non_empty
from riskweave.functions.times import (
    SECONDS_PER_DAY,
    LOOKBACK_DAYS,
    month_start,
    max_age_seconds,
    to_epoch,
    whole_days,
)
from riskweave.operators.debounce import debounce
from riskweave.operators.events import is_loan
from riskweave.operators.signatures import (
    DIGIT_CAP,
    debounced_boundary_events,
    look_up_signature,
)
from riskweave.operators.skew import semi_join_keys, split_join
from riskweave.operators.timeline import (
    RANGE_JOIN_CUTOFFS,
    join_recent_values,
    split_by_cutoff_count,
    with_running_totals,
)
from riskweave.sources.scratch import materialize

# Lengths of the trailing windows, in 30-day months.
RECENT_MONTHS = (1, 3, 6, 12)
PARTNER_WINDOW_DAYS = (7, 30, 360)
LINKED_PARTNER_WINDOW_DAYS = 30


def _window_starts() -> dict[str, Column]:
    """Return each window's start epoch by column name. All windows end at the cutoff, exclusive."""
    cutoff_epoch = to_epoch("cutoff")
    return {
        "mon0": to_epoch(month_start("cutoff").cast("timestamp_ntz")),
        **{
            f"mon{months}": cutoff_epoch - months * 30 * SECONDS_PER_DAY
            for months in RECENT_MONTHS
        },
        "total": cutoff_epoch - max_age_seconds(LOOKBACK_DAYS),
    }


def get_applicant_activity(cutoffs: DataFrame, id_events: DataFrame) -> DataFrame:
    """Return the debounced events of the IDs present in ``cutoffs``."""
    return debounce(semi_join_keys(id_events, "entity", cutoffs.select("id")))


def count_events_by_window(
    cutoffs: DataFrame,
    activity: DataFrame,
    range_join_cutoffs: int = RANGE_JOIN_CUTOFFS,
) -> DataFrame:
    """Count debounced events in each window, per distinct ``id, cutoff`` and event type.

    ``mon0`` is the cutoff's calendar month, ``monN`` the last N * 30 days and ``total`` the full
    lookback period. ``tenure_days`` is the age of the oldest event in that period.
    """
    events = activity.where(is_non_empty("eventtype")).selectExpr(
        "entity AS id", "epoch", "eventtype"
    )
    regular_cutoffs, skewed_cutoffs = split_by_cutoff_count(
        cutoffs, "id", range_join_cutoffs
    )
    if skewed_cutoffs is None:
        counts = _count_by_range_join(regular_cutoffs, events)
    else:
        events = materialize(events)
        counts = _count_by_range_join(regular_cutoffs, events).unionByName(
            _count_by_running_totals(skewed_cutoffs.select("id", "cutoff"), events)
        )
    tenure = whole_days(to_epoch("cutoff") - F.col("oldest"))
    return counts.withColumn("tenure_days", tenure).drop("oldest")


def _count_by_range_join(cutoffs: DataFrame, events: DataFrame) -> DataFrame:
    starts = _window_starts()
    windows = cutoffs.withColumns({**starts, "at": to_epoch("cutoff")})
    return (
        split_join(
            events, windows, ["id"], where=F.expr("epoch >= total AND epoch < at")
        )
        .groupBy("id", "cutoff", "eventtype")
        .agg(
            *(F.expr(f"count_if(epoch >= {name}) AS {name}") for name in starts),
            F.min("epoch").alias("oldest"),
        )
    )


def _count_by_running_totals(cutoffs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each window's count as events since its start minus events since the cutoff."""
    events = semi_join_keys(events, "id", cutoffs.select("id"))
    starts = _window_starts()
    bounds = {**starts, "end": to_epoch("cutoff")}
    active_types = join_recent_values(
        cutoffs, events, "id", "eventtype", [max_age_seconds(LOOKBACK_DAYS)]
    )
    # Negate timestamps so that the total before a probe covers events at or after the bound.
    probes = (
        materialize(active_types.drop("span").distinct())
        .withColumns({name: 1 - bound for name, bound in bounds.items()})
        .unpivot(["id", "cutoff", "eventtype"], list(bounds), "bound", "at")
    )
    deltas = events.selectExpr(
        "id", "eventtype", "-epoch AS at", "1 AS later", "epoch AS next"
    )
    totals = with_running_totals(
        probes, deltas, ["id", "eventtype"], {"later": F.sum, "next": F.min}
    )

    def count_since(bound: str) -> Column:
        return F.expr(f"sum(IF(bound = '{bound}', coalesce(later, 0), 0))")

    return totals.groupBy("id", "cutoff", "eventtype").agg(
        *((count_since(name) - count_since("end")).alias(name) for name in starts),
        F.min("next").alias("oldest"),
    )


def count_recent_lenders(
    probes: DataFrame, key: str, events: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Count, per ``id, cutoff``, the distinct partners its ``key`` values applied to for a loan.

    Returns a ``partners_<N>d`` column for each N in ``window_days``. All-zero rows are omitted.
    """
    loans = events.where(is_loan() & is_non_empty("partnercode")).withColumnRenamed(
        "entity", key
    )
    recent_partners = join_recent_values(
        probes, loans, key, "partnercode", [n * SECONDS_PER_DAY for n in window_days]
    )
    counts = (
        F.count_if(F.col("span") <= n * SECONDS_PER_DAY).alias(f"partners_{n}d")
        for n in window_days
    )
    return (
        recent_partners.groupBy("id", "cutoff", "partnercode")
        .agg(F.min("span").alias("span"))
        .groupBy("id", "cutoff")
        .agg(*counts)
    )


def compute_borrowing_features(
    cutoffs: DataFrame,
    top_links: DataFrame,
    id_events: DataFrame,
    mobile_events: DataFrame,
) -> DataFrame:
    """Count the lenders each applicant, and their linked mobiles, applied to before the cutoff."""
    applicant_counts = count_recent_lenders(
        cutoffs, "id", id_events, PARTNER_WINDOW_DAYS
    )
    count_col = f"partners_{LINKED_PARTNER_WINDOW_DAYS}d"
    linked_counts = count_recent_lenders(
        top_links.select("id", "cutoff", "mobile"),
        "mobile",
        mobile_events,
        [LINKED_PARTNER_WINDOW_DAYS],
    ).withColumnRenamed(count_col, f"linked_{count_col}")
    join_keys = ["id", "cutoff"]
    return (
        cutoffs.join(applicant_counts, join_keys, "left")
        .join(linked_counts, join_keys, "left")
        .fillna(0)
    )


def token_documents(cutoffs: DataFrame, id_events: DataFrame) -> DataFrame:
    """Build a ``sentence`` per distinct ``id, cutoff`` for the scoring and reason operators.

    Each alphanumeric event type yields a ``<window>_<type>_<count>`` token per recent window, and
    ``<signature>_<type>_<count>`` for the full lookback period. Counts are capped at 9.
    """
    activity = materialize(get_applicant_activity(cutoffs, id_events))
    counts = count_events_by_window(
        cutoffs, activity.where(F.col("eventtype").rlike(r"\A[A-Za-z0-9]+\z"))
    )
    signatures = look_up_signature(cutoffs, "id", debounced_boundary_events(activity))

    def build_token(window: str) -> Column:
        prefix = "signature" if window == "total" else f"'{window}'"
        return F.expr(
            f"concat({prefix}, '_', eventtype, '_', least({window}, {DIGIT_CAP}))"
        )

    type_tokens = F.when(
        F.col("eventtype").isNotNull(), F.array(*map(build_token, _window_starts()))
    )
    sentence = F.concat_ws(
        " ",
        F.sort_array(F.flatten(F.collect_list(type_tokens))),
        F.translate("id", " ,", ""),
        F.col("cutoff").cast("date").cast("string"),
    )
    join_keys = ["id", "cutoff"]
    joined = signatures.join(counts, join_keys, "left")
    return joined.groupBy(*join_keys).agg(sentence.alias("sentence"))
