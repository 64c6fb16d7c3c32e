"""Test spelling variants against a brute-force pairwise comparison. All words are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskweave.llm import spelling
from riskweave.llm.fm_index import WordIndex
from riskweave.llm.spelling import frequent_words, group_variants, word_occurrences
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, make_df

COUNT_COLUMNS = "word string, n long"


def is_near(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variants(counts: dict[str, int], find_neighbours=None) -> list[tuple]:
    find_neighbours = find_neighbours or (
        lambda word: [other for other in counts if is_near(word, other)]
    )
    neighbours = {word: find_neighbours(word) for word in counts}
    parents = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.text("ab\x00é😀", min_size=1, max_size=6), min_size=1), st.integers(1, 4)
)
def test_index_finds_each_pair_once_for_any_window_width(vocabulary, width):
    words = list(vocabulary)
    windows = [
        (word_idx, start, min(start + width, len(word)))
        for word_idx, word in enumerate(words)
        for start in range(0, len(word), width)
    ]
    pairs = WordIndex(words).one_error(*np.array(windows).T)
    expected = [
        (a, b) for a in words for b in words if is_near(a, b) and len(b) <= len(a)
    ]
    assert sorted((words[a], words[b]) for a, b in pairs.T) == sorted(expected)


@pytest.mark.parametrize("sizes", [(), (200, 30)], ids=["usual", "crowded"])
def test_variants_match_brute_force(spark, sizes):
    rng = random.Random(1)
    letters, weights = "abcÿ😀", [9, 6, 2, 1, 1]
    words = {
        "".join(rng.choices(letters, weights, k=rng.randint(1, 9))) for _ in range(900)
    }
    words |= {"z" * 700, "z" * 701, "z" * 350 + "y" + "z" * 350, "alone"}
    counts = {word: 2 ** rng.randrange(8) for word in sorted(words)}
    variants_df = group_variants(
        make_df(spark, counts.items(), COUNT_COLUMNS), 2, *sizes
    )
    assert_same_rows(variants_df, reference_variants(counts))


def test_handles_long_chains_ties_and_edge_case_rows(spark):
    chain = {"b" * n + "a" * (20 - n): 2**n for n in range(21)}
    tied = {"katom": 3, "katoé": 6, "kato😀": 6, "kato\uffff": 6, "kato": 5}
    edge_cases = [
        ("katom", 0),
        ("katom", None),
        (None, 9),
        ("", 9),
        ("twice", 1),
        ("twice", 2),
    ]
    vocabulary_df = documents(
        spark, [*chain.items(), *tied.items(), *edge_cases], COUNT_COLUMNS
    )
    expected = reference_variants(chain | tied | {"twice": 3})
    assert ("katom", "katoé", "katoé", 3, 4, 6) in expected and expected[0][
        2
    ] == "b" * 20
    assert_same_rows(group_variants(vocabulary_df), expected)


def test_splits_skewed_groups_with_shared_prefix(spark):
    words = [("sharedhalf" + "".join(suffix), 1) for suffix in product("ab", repeat=10)]
    assignments_df, _ = spelling._build_group_assignments(
        make_df(spark, words, COUNT_COLUMNS), 1_000
    )
    group_sizes_df = assignments_df.groupBy("group").agg(
        F.sum(F.length("word")).alias("letters")
    )
    assert group_sizes_df.agg(F.max("letters")).first()[0] <= 1_000
    assert assignments_df.count() == 2 * len(words)


def test_extracts_latin_words_from_full_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "KATOM-katom1Katom ÉCOLE École ÉCOLE×Āécole"),
        (2, "twice " * 50_000),
    ]
    occurrences_df = word_occurrences(documents(spark, rows))
    assert_same_rows(frequent_words(occurrences_df), [("katom", 3), ("twice", 50_002)])
    assert_same_rows(
        frequent_words(occurrences_df.where("doc_id = 1"), min_count=1),
        [("katom", 3), ("École", 2), ("École×", 1), ("école", 1)],
    )


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert (
        group_variants(frequent_words(word_occurrences(documents(spark, [])))).collect()
        == []
    )
    with pytest.raises(ValueError, match="above 1"):
        group_variants(make_df(spark, [], COUNT_COLUMNS), ratio=1)
