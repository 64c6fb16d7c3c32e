"""Parsing for the token document format: ``token ... token <ID number> <yyyy-MM-dd>[,notes]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.text import ColumnOrName, empty_to_null
from riskweave.functions.times import format_month, parse_date

# Tokens that upstream systems leave in a sentence but that are not features.
STOP_TOKENS = ("", "\n", ";", "null")

UNKNOWN_MONTH = "unknown"

# Thresholds used to binarize a token's trailing bucket number.
BUCKET_STEPS = (2, 3, 5)
PARTS_PER_TOKEN = 1 + 2 * len(BUCKET_STEPS)


def _strip_notes(sentence: ColumnOrName) -> Column:
    return F.substring_index(sentence, ",", 1)


def _extract_trailer(sentence: ColumnOrName) -> Column:
    return F.split(F.substring_index(_strip_notes(sentence), " ", -2), " ")


def split_body_tokens(sentence: ColumnOrName) -> Column:
    """Return the space-separated tokens before the ID and date, including stop tokens."""
    fields = F.split(_strip_notes(sentence), " ")
    return F.slice(fields, 1, F.greatest(F.size(fields) - 2, F.lit(0)))


def feature_tokens(sentence: ColumnOrName) -> Column:
    """Return the feature tokens in order, including duplicates, or null for a null sentence."""
    tokens = split_body_tokens(sentence)
    for stop_token in STOP_TOKENS:
        tokens = F.array_remove(tokens, stop_token)
    return tokens


def applicant_id(sentence: ColumnOrName) -> Column:
    """Extract the applicant ID from the second-to-last field; null if missing or empty."""
    return empty_to_null(F.try_element_at(_extract_trailer(sentence), F.lit(-2)))


def document_date(sentence: ColumnOrName) -> Column:
    """Parse the last field as a date; null if invalid."""
    return parse_date(F.substring_index(_strip_notes(sentence), " ", -1))


def document_month(sentence: ColumnOrName) -> Column:
    """Return the document's month as ``yyyy-MM``, or ``unknown`` if it has no valid date."""
    return F.coalesce(format_month(document_date(sentence)), F.lit(UNKNOWN_MONTH))


def token_parts(token: ColumnOrName) -> Column:
    """Expand a token into a fixed-length array of subtoken features that related tokens can share.

    The array holds the token itself plus one indicator per bucket threshold for both its stem and
    its event: ``mon3_Loan_2`` shares features with ``mon3_Loan_4`` and ``night_Loan_2``. Models
    trained on these features can generalize to rare or out-of-vocabulary tokens.
    """
    stem = F.regexp_replace(token, r"_[0-9]+\z", "")
    bucket = F.regexp_extract(token, r"_([0-9]+)\z", 1).try_cast("double")
    scopes = {"stem": stem, "event": F.substring_index(stem, "_", -1)}
    shared_features = (
        F.concat_ws(
            " ",
            F.lit(f"{name} {threshold}"),
            scope,
            (bucket >= threshold).cast("string"),
        )
        for name, scope in scopes.items()
        for threshold in BUCKET_STEPS
    )
    return F.array(token, *shared_features)
