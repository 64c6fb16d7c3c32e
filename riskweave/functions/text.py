"""Text helpers. Identifiers compare exactly: nothing is trimmed or case-folded implicitly."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DECIMAL_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def strip_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` would leave tabs and newlines."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_finite(number: Column) -> Column:
    """Return whether a double is finite; false for null, NaN and infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def finite_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; null on invalid input or overflow."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & is_finite(number), number)
