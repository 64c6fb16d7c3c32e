import random
import re

import pytest

from riskweave.llm import corpus
from riskweave.llm.decontamination import (
    MAX_FILTER_BITS,
    contamination_report,
    decontaminate,
    find_leaks,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    check_and_select_id_text,
    random_text,
    shingle_set,
)
from tests.support import assert_same_rows, make_df

ITEM_COLUMNS = "item_id long, text string"


def make_contaminated_corpus():
    rng = random.Random(0)
    items = [
        (n, random_text(rng, size))
        for n, size in enumerate([5, 14, 20, 21, 37, 60, 300])
    ]
    docs = [(n, random_text(rng, 200)) for n in range(20)]
    for item_id, item in items:
        words = item.split()
        passages = [
            item,
            item.upper().replace(" ", ",\n") + "###",
            " ".join(words[: len(words) * 9 // 10]),
            " ".join(words[: len(words) // 2]),
        ]
        for variant, passage in enumerate(passages):
            prefix = random_text(rng, 30_000 if variant == 0 else rng.randrange(50))
            docs.append(
                (
                    100 + 10 * item_id + variant,
                    f"{prefix} {passage} {random_text(rng, item_id)}",
                )
            )
    docs += [
        (200, f"{items[1][1]} {items[2][1]}"),
        (None, items[3][1]),
        (0, items[4][1]),
    ]
    edge_case_items = [
        items[1],
        (None, items[2][1]),
        (10, None),
        (11, ""),
        (12, "One!"),
        (13, "row"),
    ]
    edge_case_items += [(14, "Who wrote Moby Dick?"), (15, "row comes twice")]
    docs += [
        (201, "tell me who wrote moby dick, please"),
        (202, "who wrote about moby dick"),
    ]
    return docs + EDGE_CASE_ROWS, items + edge_case_items


def containments(text, items):
    def tokenize(value):
        return re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", (value or "").lower())

    doc_shingles = {width: shingle_set(tokenize(text), width) for width in (4, 5)}
    scores = {}
    for item_id, item in items:
        width = 4 if len(tokenize(item)) == 4 else 5
        if item_shingles := shingle_set(tokenize(item), width):
            scores[item_id] = len(doc_shingles[width] & item_shingles) / len(
                item_shingles
            )
    return {item_id: score for item_id, score in scores.items() if score >= 0.8}


@pytest.mark.parametrize("filter_bits", [64, MAX_FILTER_BITS])
def test_leaks_match_brute_force_even_with_saturated_filter(spark, filter_bits):
    docs, items = make_contaminated_corpus()
    expected = {
        (n, *match) for n, text in docs for match in containments(text, items).items()
    }
    benchmark_df = make_df(spark, items, ITEM_COLUMNS)
    leaks_df = find_leaks(
        documents(spark, docs), benchmark_df, max_filter_bits=filter_bits
    )
    assert_same_rows(leaks_df, expected)
    assert {(9004, 12, 1.0), (201, 14, 1.0)} < expected and any(
        score < 1 for *_, score in expected
    )


def test_report_scores_each_row_independently(spark):
    docs, items = make_contaminated_corpus()
    doc_scores = [(n, containments(text, items).values()) for n, text in docs]
    expected = [
        (n, bool(scores), len(scores), max(scores, default=0.0))
        for n, scores in doc_scores
    ]
    report_df = contamination_report(
        documents(spark, docs), make_df(spark, items, ITEM_COLUMNS)
    )
    assert_same_rows(report_df, expected)


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_drops_only_contaminated_rows(spark, as_if_large, monkeypatch, broadcast_rows):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    docs, items = make_contaminated_corpus()
    input_df = documents(spark, docs)
    result_df = decontaminate(input_df, make_df(spark, items, ITEM_COLUMNS))
    expected = [(n, text) for n, text in docs if not containments(text, items)]
    assert_same_rows(check_and_select_id_text(result_df, input_df), expected)


def test_detects_passage_at_threshold_at_any_offset(spark):
    rng = random.Random(1)
    item = random_text(rng, 24)
    passage = " ".join(item.split()[:20])
    texts = [
        f"{random_text(rng, offset)} {passage} x {random_text(rng, 90)}"
        for offset in range(400)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), make_df(spark, [(0, item)], ITEM_COLUMNS)
    )
    assert_same_rows(leaks_df, [(doc_id, 0, 16 / 20) for doc_id in range(400)])


def test_empty_tables(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    empty_benchmark_df = make_df(spark, [], ITEM_COLUMNS)
    report_df = contamination_report(docs_df, empty_benchmark_df)
    assert_same_rows(report_df, [(n, False, 0, 0.0) for n, _ in EDGE_CASE_ROWS])
    assert find_leaks(
        documents(spark, []), make_df(spark, [(1, "a")], ITEM_COLUMNS)
    ).isEmpty()
