"""Lookup tables parsed from the raw lines of the norm file and the label dictionaries.

The files have no header and no quoting. Only lines with exactly two comma-separated fields are
used, and a later line overrides an earlier one with the same first field.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import ascii_lower, finite_number, strip_space
from riskweave.functions.vectors import is_embedding, length
from riskweave.operators.skew import with_global_position
from riskweave.sources.lines import (
    EVENT_CODE_FILE,
    EVENT_LABEL_FILE,
    PARTNER_FILE,
    TIME_WINDOW_FILE,
)

NORM_PLACES = 8

# Fallback label ("other") for a listed event code that has no translation.
OTHER_EVENT_LABEL = "其他"


class BadNormLineError(ValueError):
    """The norm file has a line whose second field is not a finite number."""


def _parse_two_fields(lines: DataFrame, key_col: str, value_col: str) -> DataFrame:
    fields = F.split(strip_space("line"), ",")
    return lines.where(F.size(fields) == 2).withColumns(
        {key_col: F.get(fields, 0), value_col: F.get(fields, 1)}
    )


def _parse_norm_entries(norm_lines: DataFrame) -> DataFrame:
    return _parse_two_fields(norm_lines, "token", "norm").withColumn(
        "norm", finite_number("norm")
    )


def bad_norm_lines(norm_lines: DataFrame) -> DataFrame:
    """Return ``line_no, line`` for two-field lines whose norm is not a finite number."""
    return (
        _parse_norm_entries(norm_lines)
        .where(F.col("norm").isNull())
        .select("line_no", "line")
    )


def token_norms(norm_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return each token's ``norm``. Invalid norms are skipped, or raise an error if ``strict``."""
    if strict and (bad_row := bad_norm_lines(norm_lines).orderBy("line_no").first()):
        raise BadNormLineError(
            f"bad number on line {bad_row.line_no} of the norm file: {bad_row.line!r}"
        )
    valid_entries = _parse_norm_entries(norm_lines).where(F.col("norm").isNotNull())
    return valid_entries.groupBy("token").agg(F.max_by("norm", "line_no").alias("norm"))


def format_norm_lines(token_vectors: DataFrame) -> DataFrame:
    """Format valid vectors as ``token,norm`` lines, skipping tokens that would not round-trip."""
    is_writable = is_embedding("embedding") & ~F.col("token").rlike(r"[,\r\n]|\A\s")
    norm = F.round(length("embedding"), NORM_PLACES).cast("string")
    return token_vectors.where(is_writable).select(
        F.concat_ws(",", "token", norm).alias("line")
    )


def labels(dictionary_lines: DataFrame) -> DataFrame:
    """Return ``file_name, code, label`` from the time-window, event and partner dictionaries."""
    is_label_file = F.col("file_name").isin(
        TIME_WINDOW_FILE, EVENT_LABEL_FILE, PARTNER_FILE
    )
    return (
        _parse_two_fields(dictionary_lines.where(is_label_file), "code", "label")
        .groupBy("file_name", "code")
        .agg(F.max_by("label", "line_no").alias("label"))
    )


def get_labels(dictionary_lines: DataFrame, file_name: str) -> DataFrame:
    """Return ``code, label`` from one dictionary."""
    return (
        labels(dictionary_lines)
        .where(F.col("file_name") == file_name)
        .drop("file_name")
    )


def event_codes(dictionary_lines: DataFrame) -> DataFrame:
    """Return the listed event codes, one per line, including blanks and duplicates."""
    code_lines = dictionary_lines.where(F.col("file_name") == EVENT_CODE_FILE)
    return code_lines.select("line_no", strip_space("line").alias("code"))


def get_ordered_event_codes(dictionary_lines: DataFrame) -> DataFrame:
    """Return ``position, code`` for the event codes, numbered from 1 in file order."""
    indexed_codes = with_global_position(event_codes(dictionary_lines), ["line_no"])
    return indexed_codes.selectExpr("position + 1 AS position", "code")


def event_labels(dictionary_lines: DataFrame) -> DataFrame:
    """Return ``code, label`` for each listed event code and its lowercase form (the join key)."""
    translations = get_labels(dictionary_lines, EVENT_LABEL_FILE).withColumnRenamed(
        "code", "lower"
    )
    return (
        event_codes(dictionary_lines)
        .withColumn("lower", ascii_lower("code"))
        .select("lower", F.explode(F.array("code", "lower")).alias("code"))
        .distinct()
        .join(translations, "lower", "left")
        .select("code", F.coalesce("label", F.lit(OTHER_EVENT_LABEL)).alias("label"))
    )
