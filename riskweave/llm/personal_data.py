"""Detect personally identifiable information (PII) with weak supervision and no UDFs.

Regex patterns generate candidate spans. Regex, gazetteer and context labelers vote on each
candidate or abstain. Expectation-maximisation estimates each labeler's accuracy from their
agreement. The resulting soft labels train a logistic regression on shape and context features,
which handles cases where the labelers abstain or disagree (Ratner et al., "Data programming", 2016).

Votes and shape features are discrete, so the corpus aggregates to counts of a bounded number of
combinations, and only those counts are collected to the driver. Spans stay nested in their
document's row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.corpus import bound, doc_id, sanitised_text
from riskweave.sources.scratch import materialize

CONTEXT_CHARACTERS = 40
LABELERS = ("validity", "layout", "boundary", "gazetteer", "context")

_MARKER = "\x01"
_SUM_BLOCK = 128
# Pronouns suggesting that the following text is personal, in English, German, French and Spanish.
_PRONOUNS = "me|my|your|him|his|her|our|mein|meine|mon|votre|mi|su"
_SHAPE_PATTERNS = {
    "value": (r"\A.{0,9}\z", r".{18}", " ", r"(.)\1{3}"),
    "before": (
        r"(\A|\n)\z",
        r"[:=] ?\z",
        rf"(?iu)\b({_PRONOUNS})\b",
        r"[0-9]\W{1,3}\z",
    ),
}
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
_TOLERANCE = 1e-6

# Common given names and surnames in English, German, French and Spanish.
_NAMES = """Anna Carlos Carmen David Elizabeth Emma Hans James Jane Jean Jennifer John José Juan
    Julia Laura Linda Maria Marie Mary Michael Paul Peter Pierre Robert Sarah Sophie Thomas William
    Brown Dubois Fischer García Johnson Jones López Martin Miller Müller Schmidt Smith Williams"""
# Capitalised words that precede a name, and words that indicate a place or an organisation.
_NAME_PREFIXES = "Ask Call Contact Dear Dr From Hello Hi Miss Mr Mrs Ms Prof The To"
_NAME_STOPWORDS = (
    "Avenue Bank City Company Inc License Road States Street University Version"
)
_STREET_SUFFIXES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Way"
# Words indicating that the following number is usually not PII.
_IMPERSONAL_CUES = (
    "build chapter invoice isbn model order release section serial sku version"
)


def _build_word_pattern(words: str) -> str:
    return rf"\b(?:{'|'.join(words.split())})\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


class PiiType(NamedTuple):
    """A PII type and the rules its labelers apply.

    Every match of ``pattern`` is a candidate and must contain a match of ``hint``, a cheaper
    prefilter. If ``certain`` is set, valid candidates are reported regardless of classifier score.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    layout: str
    listed: str
    unlisted: str
    cues: str
    certain: bool = False


# Possessive quantifiers and matching only from the start of a run keep matching time linear.
PII_TYPES = (
    PiiType(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid=F.isnotnull,
        layout=r"[A-Za-z].*\.[A-Za-z]{2,12}",
        listed=r"(?i)\.(com|org|net|edu|gov|de|fr|es|uk)\z",
        unlisted=r"(?i)\A(no-?reply|info|support)@|\.(png|jpe?g|gif)\z",
        cues="contact correo courriel email mail mailto write",
        certain=True,
    ),
    PiiType(
        "ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        valid=_make_regex_validator(
            r"(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|\z)){4}"
        ),
        layout=r"[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}",
        listed=r"\A(10|172|192)\.",
        unlisted=r"\A(0|127|255)\.",
        cues="address client host ip login server",
        certain=True,
    ),
    PiiType(
        "card",
        hint="[0-9]",
        # Match full digit runs of at least card length; otherwise every number would be a candidate.
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        valid=_is_card,
        layout=r"[0-9]{15,16}|[0-9]{4}([ -])([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        listed=r"\A(4|5[1-5]|2[2-7]|3[47]|6011|65).{11}",
        unlisted=r"\A([01789]|.{0,12}\z|.{24})",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        certain=True,
    ),
    PiiType(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        layout=r"\+[0-9]{1,3}([ .-]?(\([0-9]{1,4}\)|[0-9]{2,4})){2,5}",
        listed=r"\A\+(1|7|3[1349]|4[149]|5[25]|61|8[16]|91)",
        unlisted=r"\A(\+0|.{0,7}\z)",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
        certain=True,
    ),
    PiiType(
        "local_phone",
        hint="[0-9]",
        pattern=r"(?=[(0-9])(?<![0-9][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        valid=_make_regex_validator(r"\(?[2-9].*"),
        layout=r"\(...\) ...-....|...([.-])...\1....",
        listed=r"\A\(?(202|212|213|305|312|415|617|646|718)",
        unlisted=r"\A\(?8(00|33|44|55|66|77|88)",
        cues="call cell fax mobile phone tel",
    ),
    PiiType(
        "national_id",
        hint="[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        valid=_make_regex_validator("(?!000|666|9)...-(?!00)..-(?!0000)...."),
        layout="[0-7].*",
        listed="(?!)",
        unlisted="123-45-6789|111-11-1111",
        cues="id security social ssn tax",
    ),
    PiiType(
        "address",
        hint="[0-9]",
        pattern=rf"(?<![0-9])[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_build_word_pattern(_STREET_SUFFIXES)}",
        valid=_make_regex_validator("[1-9].*"),
        layout=r"[0-9]{1,4}( \S+){2,3}",
        listed=_build_word_pattern("Church High Main Maple Oak Park Station"),
        unlisted=_build_word_pattern("Downing Pennsylvania Wall"),
        cues="address at deliver home lives ship",
    ),
    PiiType(
        "name",
        hint=r"\p{Lu}",
        pattern=rf"(?=\p{{Lu}})(?!{_build_word_pattern(_NAME_PREFIXES)}).\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)++",
        valid=lambda value: value.rlike(_build_word_pattern(_NAMES)),
        layout="(?!)",
        listed=rf"{_build_word_pattern(_NAMES)} {_build_word_pattern(_NAMES)}",
        unlisted=_build_word_pattern(_NAME_STOPWORDS),
        cues="dear dr herr frau madame miss monsieur mr mrs ms name prof señor señora signed",
    ),
)


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums in blocks, because each append copies the array."""

    def running_sums(start: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(running_sums(F.lit(0), totals), 1, F.size(blocks))
        sums = F.zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(running_sums(offset, block), 2, _SUM_BLOCK),
        )
        return F.flatten(sums)

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _SUM_BLOCK)
        )

    return bound(bound(numbers, split_into_blocks), scan_blocks)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _label_candidate(pii_type: PiiType, span: Column) -> Column:
    """Build a candidate whose ``evidence`` holds the ``LABELERS`` votes, then the shape features."""
    value = span["value"]
    before = span["before"]
    always_false = F.lit(False)
    is_valid = pii_type.valid(value)
    is_inside_word = before.rlike(r"[\p{L}\p{N}_]\z") | span["after"].rlike(
        r"[\p{L}\p{N}_]"
    )
    has_pii_cue, has_impersonal_cue = (
        before.rlike(rf"(?iu){_build_word_pattern(cues)}\W*(\w+\W+){{0,{max_gap}}}\z")
        for cues, max_gap in ((pii_type.cues, 2), (_IMPERSONAL_CUES, 1))
    )
    # Order and serial numbers often look like PII, so after an impersonal cue the validity and
    # layout labelers abstain on well-formed values.
    votes = [
        _vote(is_valid & ~has_impersonal_cue, ~is_valid),
        _vote(
            _make_regex_validator(pii_type.layout)(value) & ~has_impersonal_cue,
            always_false,
        ),
        _vote(always_false, is_inside_word),
        _vote(value.rlike(pii_type.listed), value.rlike(pii_type.unlisted)),
        _vote(has_pii_cue, has_impersonal_cue),
    ]
    shape_features = [
        span[field].rlike(pattern).cast("int")
        for field in _SHAPE_PATTERNS
        for pattern in _SHAPE_PATTERNS[field]
    ]
    return F.struct(
        F.lit(pii_type.name).alias("kind"),
        *(span[name].cast("long").alias(name) for name in ("start", "end")),
        (is_valid if pii_type.certain else always_false).alias("certain"),
        F.array(*votes, *shape_features).alias("evidence"),
    )


def _extract_candidates(pii_type: PiiType, text: Column) -> Column:
    """Extract and label the matches of one PII type.

    Splitting the text at match boundaries yields their offsets and contexts in a single pass.
    """

    def label_matches(parts: Column, end_offsets: Column) -> Column:
        def build_span(index: Column) -> Column:
            return F.struct(
                end_offsets[index - 1].alias("start"),
                end_offsets[index].alias("end"),
                F.right(parts[index - 1], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                parts[index].alias("value"),
                F.left(parts[index + 1], F.lit(1)).alias("after"),
            )

        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(parts) - 1), lambda index: index % 2 == 1
        )
        return F.transform(
            F.transform(match_indices, build_span),
            lambda span: _label_candidate(pii_type, span),
        )

    def build_candidates(parts: Column) -> Column:
        end_offsets = _prefix_sums(F.transform(parts, lambda part: F.length(part)))
        return bound(end_offsets, lambda offsets: label_matches(parts, offsets))

    return bound(
        F.split(
            F.regexp_replace(text, pii_type.pattern, f"{_MARKER}$0{_MARKER}"), _MARKER
        ),
        build_candidates,
    )


def candidate_spans(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Return ``doc_id, candidates`` per row: all labelled matches, ordered by kind, then start."""
    hint_columns = {
        hint: f"hint_{i}"
        for i, hint in enumerate(dict.fromkeys(t.hint for t in pii_types))
    }
    text = F.col("text")
    candidate_arrays = [
        F.when(F.col(hint_columns[pii_type.hint]), _extract_candidates(pii_type, text))
        for pii_type in pii_types
    ]
    return (
        docs.select(
            doc_id(),
            F.replace(sanitised_text(), F.lit(_MARKER), F.lit("\x02")).alias("text"),
        )
        .withColumns({name: text.rlike(hint) for hint, name in hint_columns.items()})
        .select(
            "doc_id",
            F.flatten(F.array_compact(F.array(*candidate_arrays))).alias("candidates"),
        )
    )


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and a classifier over ``evidence`` for one PII type."""

    accuracies: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, evidence: np.ndarray, counts: np.ndarray) -> "SpanModel":
        """Fit the label model and classifier on distinct ``evidence`` rows, weighted by ``counts``.

        The regression uses only shape features, because the labels are derived from the votes and
        including them would leak the target. The final classifier adds the log odds of the votes
        to those of the shape features.
        """
        votes, shape_features = np.hsplit(evidence, [len(LABELERS)])
        accuracies = _estimate_accuracies(votes, counts)
        vote_weights = np.log(accuracies / (1 - accuracies))
        features = np.column_stack([shape_features, np.ones(len(shape_features))])
        *shape_weights, bias = _fit_logistic_regression(
            features, _sigmoid(votes @ vote_weights), counts
        )
        return cls(
            accuracies, np.concatenate([vote_weights, shape_weights]), float(bias)
        )

    def probability(self, evidence: Column) -> Column:
        """Return the probability that a candidate with this evidence is PII."""
        terms = F.zip_with(
            evidence, F.lit(self.weights.tolist()), lambda x, weight: x * weight
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(self.bias), lambda acc, x: acc + x))
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies with expectation-maximisation, iterating until convergence."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    while True:
        soft_labels = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))[:, None]
        expected_correct = counts @ (
            (votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels)
        )
        updated = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        updated = np.clip(updated, 0.5, 0.999)
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Minimise expected log loss by Newton's method, with a unit Gaussian prior on the weights."""
    weights = np.zeros(features.shape[1])
    prior_precision = np.eye(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ weights)
        gradient = (counts * (probabilities - targets)) @ features + weights
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities)) @ features
            + prior_precision
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            return weights


def fit_span_models(candidates: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per kind in the output of ``candidate_spans``, using all of its candidates."""
    evidence_counts = (
        candidates.select(F.inline("candidates"))
        .groupBy("kind", "evidence")
        .count()
        .collect()
    )
    rows_by_kind = {}
    for kind, evidence, count in sorted(evidence_counts):
        rows_by_kind.setdefault(kind, []).append([*evidence, count])
    matrices = {kind: np.array(rows, float) for kind, rows in rows_by_kind.items()}
    return {
        kind: SpanModel.fit(matrix[:, :-1], matrix[:, -1])
        for kind, matrix in matrices.items()
    }


def find_personal_data(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id, spans`` per row, with PII spans in ``pii_types`` order and then by start.

    Each span has ``kind, start, end, certain, probability``, with offsets in code points. Valid
    email addresses, IP addresses, card numbers and international phone numbers are ``certain`` and
    always reported. Other candidates are reported if their probability is at least ``threshold``.
    Spans of the same kind never overlap.

    Null or empty texts have no spans, and there is no limit on text length. Rows with a null or
    duplicate ``doc_id`` are scanned normally. Extra columns are ignored, and empty input produces
    empty output.
    """
    candidates = materialize(candidate_spans(docs, pii_types))
    models = fit_span_models(candidates)

    def score_span(span: Column) -> Column:
        probability = F.lit(0.0)
        for kind, model in models.items():
            kind_probability = model.probability(span.evidence)
            probability = F.when(span.kind == kind, kind_probability).otherwise(
                probability
            )
        return span.withField("probability", probability).dropFields("evidence")

    scored = F.transform("candidates", score_span)
    spans = F.filter(
        scored, lambda span: span.certain | (span.probability >= threshold)
    )
    return candidates.select("doc_id", spans.alias("spans"))
