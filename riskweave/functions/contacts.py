"""Parsing for the contact lists that partners send as list literals, such as ``[u'1', "2", 3]``.

The text is parsed with regular expressions and never evaluated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.text import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long contact lists.
_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+["]"""
_ENTRY = rf"(?:u?(?:{_QUOTED})|-?(?:0|[1-9][0-9]*+))"
_LIST = rf"\A\[\s*+(?:{_ENTRY}\s*+(?:,\s*+{_ENTRY}\s*+)*+)?+\]\z"
# Matches every entry, but only all-digit entries populate capture group 2.
_NUMBER_OR_OTHER = rf"""(['"]?)([0-9]++)\1|{_QUOTED}|-[0-9]++"""


def is_readable(contact_text: ColumnOrName) -> Column:
    """Return whether the text is a valid list literal of integers and quoted strings."""
    return as_column(contact_text).rlike(_LIST)


def contact_numbers(contact_text: ColumnOrName) -> Column:
    """Extract a contact list's distinct all-digit entries, or an empty array if it is malformed."""
    entries = F.regexp_extract_all(contact_text, F.lit(_NUMBER_OR_OTHER), 2)
    numbers = F.array_distinct(F.array_remove(entries, ""))
    return F.when(is_readable(contact_text), numbers).otherwise(F.array())
