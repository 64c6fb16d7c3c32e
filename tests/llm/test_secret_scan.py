"""Tests for secret scanning. All credentials are synthetic."""

import random
import re
from functools import reduce
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskweave.llm.automaton import build_anchored_dfa
from riskweave.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    Rule,
    Scanner,
    find_secrets,
)
from riskweave.llm.spans import redact
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows

RULES = BASE_RULES + FORMAT_RULES
EXAMPLES = {
    "assign": "API_Key' = 'abc.12",
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 12,
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "1-" * 5,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": "eyJx.eyJy.z",
    "bearer": "Bearer " + "x" * 20,
    "url_login": "://user:word@",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxx\n-----END RSA PRIVATE KEY-----",
}
PIECES = [
    *EXAMPLES.values(),
    *[
        "token",
        "PassWd",
        "secret",
        "apikey",
        "toKen",
        ":",
        "=",
        " ",
        " ",
        '"',
        "AKIA",
        "A1" * 4,
    ],
    *["0123abcd", "0123abcd", "abc", "é", "😀", "\n"],
]


def brute_force_secret_spans(text, rules=RULES):
    matches = [
        (match.start(), rule_idx, match.end())
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if re.fullmatch(rule.confirm or rule.pattern, match[0], re.ASCII)
    ]
    return [
        (rules[rule_idx].kind, start, end) for start, rule_idx, end in sorted(matches)
    ]


def test_spans_match_python_regex(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(2_000)]
    texts += [
        "token: token: abcdefgh",
        "é" * 300_000 + " token=" + "f" * 5_000,
        *EXAMPLES.values(),
    ]
    docs = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert_same_rows(
        find_secrets(documents(spark, docs)),
        [(n, brute_force_secret_spans(t)) for n, t in docs],
    )
    assert all(
        brute_force_secret_spans(text) == [(kind, 0, len(text))]
        for kind, text in EXAMPLES.items()
    )


def test_custom_rules_do_not_match_across_documents():
    rules = [Rule("a", "a[^b]*b"), Rule("b", "(?i)(xy){2,3}"), Rule("c", "c.+c")]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "b", "c", "xy", "XY", "\n", "é"], k=9))
        for _ in range(999)
    ]
    assert Scanner(rules).spans(pa.array(texts)) == [
        brute_force_secret_spans(text, rules) for text in texts
    ]


def test_dfa_is_minimal():
    assert len(build_anchored_dfa(["(a|b)*abb"]).moves) == 5
    assert len(build_anchored_dfa(["a+|aa+|aaa*"]).moves) == 3


def random_pattern(rng, depth):
    if not depth:
        return rng.choice(
            r"a B . \. \d \W \n \x61 []a] [^]a] [\]-a] [(|)] \( { }".split()
        )
    templates = "%s%s %s|%s (%s)*%s (?i:%s)+%s (?s-i:%s)?%s (?:%s){2}%s (%s){,2}%s (%s){1,}%s".split()
    return rng.choice(templates) % tuple(
        random_pattern(rng, rng.randrange(depth)) for _ in range(2)
    )


def test_dfa_matches_python_regex_on_random_patterns():
    rng = random.Random(2)
    texts = [
        bytes(text)
        for size in (1, 2, 3)
        for text in product(b"aAbB1.]({}\n", repeat=size)
    ]
    for _ in range(150):
        pattern = rng.choice(["%s", "(?i)%s", "(?s)(?P<key>%s)"]) % random_pattern(
            rng, 3
        )
        (transitions, accepts), regex = build_anchored_dfa([pattern]), re.compile(
            pattern.encode()
        )
        accepted = [
            text for text in texts if accepts[reduce(transitions.item, text, 0)]
        ]
        assert accepted == list(filter(regex.fullmatch, texts)), pattern


@pytest.mark.parametrize(
    "pattern", r"a* a| ^a a$ \ba (a)\1 a(?=b) (?<!a)b a+? a{2}? a++ (?x)a (a [a".split()
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        build_anchored_dfa([pattern])


def test_overlapping_secrets_are_redacted_once(spark):
    docs_df = documents(
        spark, [(1, f"é token={EXAMPLES['hex']} or {EXAMPLES['access']}."), (2, None)]
    )
    spans_df = find_secrets(docs_df).join(docs_df.select("doc_id", "text"), "doc_id")
    redacted_df = spans_df.select(redact(F.col("text"), F.col("spans")))
    assert_same_rows(redacted_df, [("é <assign> or <access>.",), (None,)])


def test_empty_table(spark):
    assert find_secrets(documents(spark, []), BASE_RULES).isEmpty()
