"""Signatures: five digits that count the identifiers of each kind an entity used recently.

``21100`` means two mobiles, one ID number, one device, no e-mail and no chat account. A
*fingerprint* is ``<entity>_<cutoff>_<signature>``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.times import (
    LOOKBACK_DAYS,
    max_age_seconds,
    to_epoch,
    ceil_epoch_seconds,
    to_local_epoch,
)
from riskweave.operators.debounce import (
    DEBOUNCE_SECONDS,
    DEBOUNCED_ATTRIBUTES,
    debounce,
)
from riskweave.operators.skew import semi_join_keys, split_join, top_k
from riskweave.operators.timeline import first_last_seen_by_block
from riskweave.operators.workload import TASK_EVENTS, reduce_by_route

# The attributes that a signature counts, in the order of its digits.
IDENTIFIERS = ("accountmobile", "idnumber", "deviceid", "accountemail", "qqnumber")
COUNT_NAMES = ("mobiles", "ids", "devices", "emails", "chats")
DIGIT_CAP = 9

# Sentinel fingerprint for an entity that has no signature.
NO_FINGERPRINT = "null"
HASH_COLUMNS = {"id": "id_hash", "mobile": "mob_hash"}


@dataclass(frozen=True)
class SignatureRules:
    """Event selection rules: debounced, within the lookback and strictly before the cutoff.

    ``zone`` is the time zone of the cutoffs. Debouncing always uses UTC days.
    """

    lookback_days: int = LOOKBACK_DAYS
    debounce_seconds: int = DEBOUNCE_SECONDS
    zone: str = "UTC"


STANDARD_RULES = SignatureRules()


def digits(counts: Iterable[Column]) -> Column:
    """Encode counts as one digit each, capped at ``DIGIT_CAP``."""
    return F.concat(
        *(F.least(count, F.lit(DIGIT_CAP)).cast("string") for count in counts)
    )


def digit_columns(signature_col: str = "signature") -> dict[str, Column]:
    """Parse a signature into integer columns keyed by ``COUNT_NAMES``; all 0 if it is null."""
    return {
        name: F.expr(f"coalesce(int(substring({signature_col}, {position}, 1)), 0)")
        for position, name in enumerate(COUNT_NAMES, start=1)
    }


def witnesses(
    events: DataFrame, rules: SignatureRules = STANDARD_RULES, gathered: bool = False
) -> DataFrame:
    """Reduce each entity's history to the boundary events needed for a signature at any cutoff."""
    return debounced_boundary_events(
        debounce(events, rules.debounce_seconds, gathered), rules
    )


def history_boundary_events(
    histories: DataFrame,
    side: str,
    keys_df: DataFrame,
    rules: SignatureRules = STANDARD_RULES,
    sizes: DataFrame | None = None,
    task_events: int = TASK_EVENTS,
) -> DataFrame:
    """Compute ``witnesses`` from nested histories for the keys in ``keys_df[side]``.

    The execution strategy for each key depends on its event count; see ``reduce_by_route``.
    """
    reducer = partial(witnesses, rules=rules)
    single_task_reducer = partial(reducer, gathered=True)
    return reduce_by_route(
        histories,
        side,
        keys_df,
        reducer,
        sizes,
        task_events,
        DEBOUNCED_ATTRIBUTES,
        single_task_reducer,
    )


def debounced_boundary_events(
    debounced: DataFrame, rules: SignatureRules = STANDARD_RULES
) -> DataFrame:
    """Compute the boundary events (``witnesses``) from already debounced events.

    Time is bucketed into blocks of the lookback length, so every lookback window spans a suffix of
    one block and a prefix of the next. Since digits are capped at nine, only the nine first-seen
    and nine last-seen identifiers of each kind in a block can affect the result. This leaves fewer
    than 100 boundary events per block, regardless of input size.
    """
    if rules.zone != "UTC":
        debounced = debounced.withColumn("epoch", to_local_epoch("epoch", rules.zone))
    # Keep events with no identifiers as a separate kind, since they yield the signature ``00000``.
    anonymous_sql = f"IF(concat({', '.join(IDENTIFIERS)}) = '', 'anonymous', '')"
    stack_args = [
        f"{kind}, {value}" for kind, value in enumerate([*IDENTIFIERS, anonymous_sql])
    ]
    unpivoted = debounced.selectExpr(
        "entity",
        "epoch",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, value)",
    ).where("value != ''")
    first_last_seen = first_last_seen_by_block(
        unpivoted, ["entity", "kind", "value"], max_age_seconds(rules.lookback_days)
    ).selectExpr(
        "entity",
        "kind",
        "value",
        "block",
        "stack(2, 1, first, -1, last) AS (direction, epoch)",
    )
    boundary_events = top_k(
        first_last_seen,
        ["entity", "kind", "block", "direction"],
        [F.col("epoch") * F.col("direction"), "value"],
        DIGIT_CAP,
    )
    # An identifier's ``previous`` epoch is enough to deduplicate it, so its value can be dropped.
    with_previous_sql = """
        transform(seen, (this, i) -> named_struct(
            'epoch', this.epoch,
            'kind', this.identifier.kind,
            'previous', IF(get(seen, i - 1).identifier = this.identifier, seen[i - 1].epoch, NULL)
        ))
    """
    return (
        boundary_events.groupBy("entity")
        .agg(
            F.expr(
                "sort_array(collect_set(((kind, value) AS identifier, epoch))) AS seen"
            )
        )
        .selectExpr("entity", f"{with_previous_sql} AS witnesses")
    )


def compute_signature(
    df: DataFrame, rules: SignatureRules = STANDARD_RULES
) -> DataFrame:
    """Replace ``witnesses`` with the ``signature`` as of ``cutoff``; null if the window is empty.

    Each identifier is counted once, at its first boundary event in the lookback window.
    """
    bounds = {
        "_start": to_epoch("cutoff") - max_age_seconds(rules.lookback_days),
        "_end": ceil_epoch_seconds("cutoff"),
    }
    is_first_in_window = (
        "w.epoch >= _start AND w.epoch < _end AND (w.previous >= _start) IS NOT TRUE"
    )
    counts = (
        f"size(_kinds) - size(array_remove(_kinds, {n}))"
        for n in range(len(IDENTIFIERS))
    )
    return (
        df.withColumns(bounds)
        .withColumn(
            "_kinds", F.expr(f"filter(witnesses, w -> {is_first_in_window}).kind")
        )
        .withColumn(
            "signature", F.when(F.size("_kinds") > 0, digits(map(F.expr, counts)))
        )
        .drop(*bounds, "_kinds", "witnesses")
    )


def look_up_signature(
    df: DataFrame,
    key: str,
    boundary_events: DataFrame,
    rules: SignatureRules = STANDARD_RULES,
) -> DataFrame:
    """Add the ``signature`` of each ``key`` as of ``cutoff``, from precomputed boundary events."""
    joined = split_join(
        df, boundary_events.withColumnRenamed("entity", key), [key], "left"
    )
    return compute_signature(joined, rules)


def with_signature(
    df: DataFrame, key: str, events: DataFrame, rules: SignatureRules = STANDARD_RULES
) -> DataFrame:
    """Add the ``signature`` of each ``key`` as of ``cutoff``, returning one row per input row."""
    matched_events = semi_join_keys(events, "entity", df.select(key))
    return look_up_signature(df, key, witnesses(matched_events, rules), rules)


def with_fingerprint(df: DataFrame, side: str) -> DataFrame:
    """Add ``id_hash`` or ``mob_hash`` to rows that have the ``signature`` for ``side``.

    The format is ``<key>_<yyyy-MM-dd HH:mm:ss>_<signature>``, or the string ``null`` if the
    signature is null.
    """
    text = F.concat_ws("_", side, F.col("cutoff").cast("string"), "signature")
    fingerprint = F.when(F.col("signature").isNotNull(), text).otherwise(NO_FINGERPRINT)
    return df.withColumn(HASH_COLUMNS[side], fingerprint)
