"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from riskweave.llm.personal_data import SpanModel, find_personal_data
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, physical_plan, written_plans

PIECES = [
    *[
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0142",
        "10.0.0.255",
        "1.2.3.256",
    ],
    *["a@b.c", "25", "0007", *"_@..-  +(0x😀\x01٣"],
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_regex_reference_without_python_udfs(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(1_500)]
    texts += ["1 " * 50_000, "a@" + "b." * 20_000, "é a@b.cd " * 3_000]
    docs = [*enumerate(texts), *EDGE_CASE_ROWS]
    with written_plans() as plans:
        result_df = find_personal_data(documents(spark, docs))
    rule_spans = [
        (n, [span[:3] for span in spans if span.certain])
        for n, spans in result_df.collect()
    ]
    assert_same_rows(rule_spans, [(n, brute_force_pii_spans(text)) for n, text in docs])
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, physical_plan(result_df)])
    )


def test_classifier_detects_spans_from_context(spark):
    expected = {
        "Please call me on (212) 555-0142 today": [("local_phone", "(212) 555-0142")],
        "My SSN is 078-05-1120.": [("national_id", "078-05-1120")],
        "Dear Maria Schmidt, welcome": [("name", "Maria Schmidt")],
        "she lives at 12 Maple Street now": [("address", "12 Maple Street")],
        "visa card 4111 1111 1111 1112": [("card", "4111 1111 1111 1112")],
        "order 9876543210987655 was sent in 2024": [],
        "serial 000-12-3456 and model 123-456-7890": [],
        "Licensed under the Apache License, Version 2.0. Kato Nima went": [],
    }
    texts = list(expected)
    actual = {
        texts[n]: [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in find_personal_data(documents(spark, enumerate(texts))).collect()
    }
    assert actual == expected


def test_classifier_precision_and_recall_on_synthetic_pii(spark):
    rng = random.Random(1)

    def random_digits(mask):
        return re.sub("#", lambda _: str(rng.randint(2, 7)), mask)

    def random_name():
        first_name = rng.choice(["Anna", "Peter", "Sophie", "Jorun", "Tavish"])
        return f"{first_name} {rng.choice(['Miller', 'García', 'Okonde', 'Lindqvar'])}"

    # Each kind maps to (value generator, PII templates, non-PII templates).
    cases = {
        "local_phone": (
            lambda: random_digits("###-###-####"),
            [
                "call me on {}",
                "my phone: {}",
                "you can reach me at {}",
                "her cell is {}",
            ],
            ["part model {}", "see invoice {}", "sku {} in stock"],
        ),
        "national_id": (
            lambda: random_digits("###-##-####"),
            ["my ssn is {}", "his social security {}", "your number: {}"],
            ["serial {}", "order {} shipped"],
        ),
        "name": (
            random_name,
            ["Dear {}, thanks", "signed {}", "my name is {}", "ask my friend {} today"],
            ["at the {} Bank", "the {} University"],
        ),
    }
    texts, expected = [], set()
    for kind, (make_value, pii_templates, non_pii_templates) in [*cases.items()] * 200:
        value = make_value()
        template = rng.choice(pii_templates + non_pii_templates)
        if template in pii_templates:
            expected.add((len(texts), kind, value))
        texts.append(template.format(value))
    detected = {
        (n, span.kind, texts[n][span.start : span.end])
        for n, spans in find_personal_data(documents(spark, enumerate(texts))).collect()
        for span in spans
    }
    precision, recall = (
        len(detected & expected) / len(spans) for spans in (detected, expected)
    )
    print("PII", precision, recall)
    assert precision >= 0.9 and recall >= 0.8


def test_span_model_recovers_labelling_accuracies_and_generalises():
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.55]
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((len(labels), 5)) < accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    shape_feature = rng.random(labels.shape) < np.where(labels > 0, 0.9, 0.1)
    features = np.hstack([votes, shape_feature])
    model = SpanModel.fit(*np.unique(features, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    all_abstained = ~votes.any(axis=1)
    predictions = np.sign(features[all_abstained] @ model.weights + model.bias)
    assert np.mean(predictions == labels[all_abstained, 0]) > 0.8


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
