"""Parsing and arithmetic for event times and cutoffs.

Event times are epoch seconds and cutoffs are TIMESTAMP_NTZ. No conversion here goes through a
timezone-aware timestamp, so results don't depend on the session or system time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.text import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
LOOKBACK_DAYS = 720

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def max_age_seconds(lookback_days: int) -> int:
    """Return the maximum age in seconds that still rounds down to ``lookback_days`` days."""
    return (lookback_days + 1) * SECONDS_PER_DAY - 1


def event_epoch(raw_time: ColumnOrName) -> Column:
    """Parse the first ten characters as epoch seconds; null unless they are ten ASCII digits."""
    raw_time = as_column(raw_time)
    return F.when(
        raw_time.rlike(r"\A[0-9]{10}"), F.substring(raw_time, 1, 10).try_cast("long")
    )


def parse_cutoff(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` (as midnight) or ``yyyy-MM-dd HH:mm:ss``; null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE}( {_TIME})?\z"), text.try_cast("timestamp_ntz")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def to_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds."""
    return (as_column(timestamp) - F.expr(_EPOCH_NTZ)).cast("long")


def ceil_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds, rounding fractional seconds up."""
    seconds = to_epoch(timestamp)
    return seconds + (from_epoch(seconds) < as_column(timestamp)).cast("int")


def from_epoch(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH_NTZ) + F.expr("INTERVAL 1 SECOND") * as_column(epoch)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH_NTZ) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        timestamp
    )


def to_local_epoch(epoch: ColumnOrName, time_zone: str) -> Column:
    """Shift epoch seconds so they are comparable with local-time cutoffs in ``time_zone``."""
    return to_epoch(
        F.convert_timezone(F.lit("UTC"), F.lit(time_zone), from_epoch(epoch))
    )


def whole_days(seconds: ColumnOrName) -> Column:
    """Convert seconds to whole days, rounding down."""
    return F.floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a date or TIMESTAMP_NTZ as ``yyyy-MM``."""
    return F.substring(as_column(timestamp).cast("date").cast("string"), 1, 7)
