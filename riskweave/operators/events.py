"""Flattening the nested history tables and the live feed into event rows.

Most operators take *events*: rows of ``entity`` (the ID or mobile that keys the history),
``seq`` (array position), ``epoch``, the nine attributes and ``tie_order``, the tie breaker for
events with the same timestamp.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import ascii_lower, is_non_empty
from riskweave.functions.times import event_epoch
from riskweave.sources.schemas import EVENT_ATTRIBUTES, SIDE_KEYS

# Feed events are appended after a history's existing events. Merged events store their feed number
# under this map key, which determines their tie order; other events use their array position.
FEED_NUMBER_KEY = "riskweave.feed"
FIRST_FEED_ORDER = 2**30

_EVENT_SEPARATOR = "\x1e"
_VALUE_SEPARATOR = "\x1f"


def _tiebreaker_expr(feed_number_expr: str) -> str:
    feed_order = f"try_add({FIRST_FEED_ORDER}, try_cast({feed_number_expr} AS int))"
    return f"coalesce({feed_order}, seq) AS tie_order"


def flatten(histories: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    """Explode to one row per event; ``valid`` flags those with an entity and a parseable time.

    ``seq`` is always the element's array position. ``extra_cols`` are passed through, and may
    include ``event`` (the raw element) and ``tie_order`` (the tie breaker for equal timestamps).
    """
    tie_order = _tiebreaker_expr(f"event['{FEED_NUMBER_KEY}']")
    attribute_exprs = (f"event['{name}'] AS {name}" for name in EVENT_ATTRIBUTES)
    extra_exprs = (tie_order if name == "tie_order" else name for name in extra_cols)
    events = (
        histories.select("*", F.posexplode(f"{side}_value").alias("seq", "event"))
        .selectExpr(f"{side} AS entity", "seq", *attribute_exprs, *extra_exprs)
        .withColumn("epoch", event_epoch("eventoccurtime"))
    )
    is_valid = is_non_empty("entity") & F.col("epoch").isNotNull()
    return events.select(
        "entity",
        "seq",
        "epoch",
        is_valid.alias("valid"),
        *EVENT_ATTRIBUTES,
        *extra_cols,
    )


def explode_histories(histories: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    """Return the valid events from the ``id`` or ``mobile`` history table."""
    return (
        flatten(histories, side, "tie_order", *extra_cols).where("valid").drop("valid")
    )


def _packed_keys(attributes: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([FEED_NUMBER_KEY, "eventoccurtime", *attributes]))


def pack_histories(
    histories: DataFrame, side: str, attributes: Sequence[str]
) -> DataFrame:
    """Serialize each row's timestamps and ``attributes`` into one string to reduce shuffle cost.

    Rows with a separator or invalid UTF-8 in a value are hex-encoded (``hexed``) to stay lossless.
    """
    keys = _packed_keys(attributes)
    events_col = f"{side}_value"
    packed_col = F.col("packed")

    def serialize_events(encode: Callable[[Column], Column]) -> Column:
        def serialize_event(event: Column) -> Column:
            return F.array_join(
                F.array(*(encode(event[key]) for key in keys)), _VALUE_SEPARATOR, ""
            )

        return F.array_join(F.transform(events_col, serialize_event), _EVENT_SEPARATOR)

    stripped = F.replace(
        F.replace(packed_col, F.lit(_EVENT_SEPARATOR)), F.lit(_VALUE_SEPARATOR)
    )
    separator_count = F.length(packed_col) - F.length(stripped)
    return (
        histories.withColumn("packed", serialize_events(lambda value: value))
        .withColumn(
            "hexed",
            (separator_count >= F.size(events_col) * len(keys))
            | ~F.is_valid_utf8(packed_col),
        )
        .select(
            side,
            "hexed",
            F.when(~F.col("hexed"), packed_col).otherwise(serialize_events(F.hex)),
        )
        .toDF(side, "hexed", "packed")
    )


def unpack_histories(
    packed: DataFrame, side: str, attributes: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Explode ``pack_histories`` rows to valid events; null ``attributes`` become empty strings."""
    value_exprs = {
        key: f"IF(hexed, string(unhex(get(event, {i}))), get(event, {i}))"
        for i, key in enumerate(_packed_keys(attributes))
    }
    tie_order = _tiebreaker_expr(f"nullif({value_exprs.pop(FEED_NUMBER_KEY)}, '')")
    attribute_exprs = (f"{expr} AS {key}" for key, expr in value_exprs.items())
    event_arrays = F.transform(
        F.split("packed", _EVENT_SEPARATOR), lambda e: F.split(e, _VALUE_SEPARATOR)
    )
    return (
        packed.withColumn("lists", event_arrays)
        # An inner explode would add a filter that splits the string again.
        .select("*", F.posexplode_outer("lists").alias("seq", "event"))
        .selectExpr(
            f"{side} AS entity", "seq", *attribute_exprs, tie_order, *extra_cols
        )
        .withColumn("epoch", event_epoch("eventoccurtime"))
        .where(is_non_empty("entity") & F.col("epoch").isNotNull())
    )


def parse_feed_times(feed: DataFrame) -> DataFrame:
    """Parse event timestamps into ``epoch`` and drop feed rows that fail to parse."""
    return feed.withColumn("epoch", event_epoch("eventoccurtime")).dropna(
        subset="epoch"
    )


def feed_events(feed: DataFrame, side: str, feed_number: int) -> DataFrame:
    """Return a feed's valid events for one side; ``seq`` is null as they have no array position."""
    return (
        parse_feed_times(feed)
        .where(is_non_empty(SIDE_KEYS[side]))
        .select(
            F.col(SIDE_KEYS[side]).alias("entity"),
            F.lit(None).cast("int").alias("seq"),
            "epoch",
            *EVENT_ATTRIBUTES,
            F.lit(FIRST_FEED_ORDER + feed_number).alias("tie_order"),
        )
    )


def union_sides(build_side: Callable[[str], DataFrame]) -> DataFrame:
    """Union the results of ``build_side`` for ``id`` and ``mobile``, adding a ``side`` column."""
    id_rows, mobile_rows = (
        build_side(side).select(F.lit(side).alias("side"), "*") for side in SIDE_KEYS
    )
    return id_rows.unionByName(mobile_rows)


def is_loan() -> Column:
    """Check whether an event is a loan request, ignoring case because it varies by partner."""
    return ascii_lower("eventtype") == "loan"
