"""Reason codes: applicant-facing descriptions of a document's most important tokens."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.dictionaries import event_labels, get_labels
from riskweave.operators.skew import split_join
from riskweave.operators.tokens import (
    DOCUMENT_KEY,
    TOP_TOKENS,
    term_frequencies,
    token_weights,
    top_tokens,
)
from riskweave.sources.lines import PARTNER_FILE, TIME_WINDOW_FILE

REASON_SLOTS = 4


@dataclass(frozen=True)
class ReasonTemplates:
    """Reason templates by token type. An empty template disables reasons for that type.

    In English, the defaults are: accounts linked to the ID; accounts linked to the mobile; events
    this month; events in the last N months; events at a time of day or week; lifetime events.
    """

    linked_to_id: str = "ID关联账号数"
    linked_to_mobile: str = "手机号关联账号数"
    this_month: str = "当月{event}次数"
    recent_months: str = "最近{months}个月{event}次数"
    time_window: str = "{window}时间{event}次数"
    lifetime: str = "用户历史{event}总数"
    tenure: str = ""
    at_partner: str = ""
    at_partner_this_month: str = ""
    at_partner_recent_months: str = ""

    @property
    def names_partners(self) -> bool:
        """Whether any template requires the partner dictionary."""
        return any(
            (self.at_partner, self.at_partner_this_month, self.at_partner_recent_months)
        )


STANDARD_TEMPLATES = ReasonTemplates()

# Adds time since the first event and per-partner counts (lifetime, this month, last N months).
EXTENDED_TEMPLATES = ReasonTemplates(
    tenure="首次{event}距今时长",
    at_partner="在{partner}的{event}次数",
    at_partner_this_month="当月在{partner}的{event}次数",
    at_partner_recent_months="最近{months}个月在{partner}的{event}次数",
)


def with_labels(
    tokens: DataFrame, dictionary_lines: DataFrame, include_partners: bool = True
) -> DataFrame:
    """Add each token's ``parts``, ``window_label``, ``event_label`` and ``partner_label``.

    Tokens are ``<scope>_<event>_<bucket>`` or ``<months>_<partner>_<event>_<bucket>``. A label is
    null if its part is missing or isn't in the dictionary.
    """
    lookups = {
        "window_label": (1, get_labels(dictionary_lines, TIME_WINDOW_FILE)),
        "event_label": (-2, event_labels(dictionary_lines)),
    }
    labelled = tokens.withColumn("parts", F.split("token", "_"))
    if include_partners:
        lookups["partner_label"] = (-3, get_labels(dictionary_lines, PARTNER_FILE))
    else:
        labelled = labelled.withColumn("partner_label", F.lit(None).cast("string"))
    for name, (part_index, dictionary) in lookups.items():
        with_code = labelled.withColumn(
            "_code", F.try_element_at("parts", F.lit(part_index))
        )
        labelled = split_join(
            with_code, dictionary.toDF("_code", name), ["_code"], "left"
        )
    return labelled.drop("_code")


def _render_template(template: str) -> Column:
    fields = {
        "event": "coalesce(event_label, try_element_at(parts, -2))",
        "months": "substring(parts[0], 4)",
        "window": "window_label",
        "partner": "coalesce(nullif(partner_label, ''), try_element_at(parts, -3))",
    }
    segments = [F.lit("")]
    for text, field, _, _ in Formatter().parse(template):
        segments += [F.lit(text), F.expr(fields[field])] if field else [F.lit(text)]
    return F.concat(*segments)


def _reason_expr(templates: ReasonTemplates) -> Column:
    """Build an expression that renders the first matching template for a labelled token."""
    has_nonzero_bucket = "element_at(parts, -1) != '0'"
    is_this_month = f"parts[0] = 'mon0' AND {has_nonzero_bucket}"
    is_recent_months = f"startswith(parts[0], 'mon') AND {has_nonzero_bucket}"
    is_signature = r"parts[0] RLIKE r'\A[0-9+-][0-9]{4}\z'"
    # Partners missing from the dictionary are matched by code format and labelled with the code.
    is_partner = (
        r"partner_label IS NOT NULL OR parts[0] RLIKE r'\A(?!mon)[a-z]+[0-9]+\z'"
    )
    rules = [
        ("< 3", "contains(token, 'id')", templates.linked_to_id),
        ("< 3", "contains(token, 'mob')", templates.linked_to_mobile),
        ("= 3", is_this_month, templates.this_month),
        ("= 3", is_recent_months, templates.recent_months),
        ("= 3", "window_label IS NOT NULL", templates.time_window),
        ("= 3", f"{is_signature} AND event_label IS NOT NULL", templates.lifetime),
        ("= 3", "contains(parts[0], 'tlen')", templates.tenure),
        ("= 3", is_partner, templates.at_partner),
        ("= 4", is_this_month, templates.at_partner_this_month),
        ("= 4", is_recent_months, templates.at_partner_recent_months),
    ]
    matches = (
        F.when(
            F.expr(f"size(parts) {part_count} AND ({condition})"),
            _render_template(template),
        )
        for part_count, condition, template in rules
    )
    return F.coalesce(*matches, F.lit(""))


def decode(
    tokens: DataFrame,
    dictionary_lines: DataFrame,
    templates: ReasonTemplates = STANDARD_TEMPLATES,
) -> DataFrame:
    """Add the ``reason`` for each ``token``, or an empty string if none applies."""
    labelled = with_labels(tokens, dictionary_lines, templates.names_partners)
    return labelled.select(*tokens.columns, _reason_expr(templates).alias("reason"))


@dataclass(frozen=True)
class Explainer:
    """Selects reasons from a document's top ``candidates`` tokens by ``norm`` or ``weight``."""

    norms: DataFrame
    dictionary_lines: DataFrame
    rank_by: str = "norm"
    wording: ReasonTemplates = STANDARD_TEMPLATES
    candidates: int = TOP_TOKENS
    slots: int = REASON_SLOTS

    def _decoded(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        weights = token_weights(
            term_frequencies(documents, keys, keep_empty=True), self.norms
        )
        candidate_tokens = top_tokens(weights, self.rank_by, keys, self.candidates)
        return decode(candidate_tokens, self.dictionary_lines, self.wording)

    def distinct_reasons(
        self, documents: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
    ) -> DataFrame:
        """Return one row per document and ``reason``, with the ``rank`` of its top token."""
        # Filtering after the aggregation keeps Spark from decoding every token twice.
        return (
            self._decoded(documents, keys)
            .groupBy(*keys, "reason")
            .agg(F.expr("min(rank) FILTER (WHERE reason != '') AS rank"))
            .where(F.col("rank").isNotNull())
        )

    def reason_lists(
        self, documents: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
    ) -> DataFrame:
        """Return each document's top ``reasons`` as a possibly empty array in rank order."""
        sorted_reasons = F.sort_array(F.collect_list(F.struct("rank", "reason")))[
            "reason"
        ]
        top_reasons = F.slice(
            F.array_distinct(F.array_remove(sorted_reasons, "")), 1, self.slots
        )
        return (
            self._decoded(documents, keys)
            .groupBy(*keys)
            .agg(top_reasons.alias("reasons"))
        )

    def explain(
        self, documents: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
    ) -> DataFrame:
        """Return each document's ``reasons`` as a ``|``-delimited string of ``slots`` fields."""
        padded = F.concat("reasons", F.array_repeat(F.lit(""), self.slots))
        text = F.array_join(F.slice(padded, 1, self.slots), "|")
        return self.reason_lists(documents, keys).withColumn("reasons", text)
