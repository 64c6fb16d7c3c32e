"""Test overlap joins, itemset mining and nearest-neighbour search against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskweave.operators.itemsets import mine_risky_itemsets
from riskweave.operators.nearest import find_nearest_loans
from riskweave.operators.overlaps import find_overlapping_sets, find_similar_sets
from tests.support import assert_same_rows, make_df


def sample_sets() -> dict[str, set[str]]:
    """Generate sets of mostly frequent items, a group of near-duplicates and one very large set."""
    rng = random.Random(0)
    hubs = [f"hub{n}" for n in range(25)]
    sets = {
        f"s{n}": {
            "everyone",
            *rng.sample(hubs, rng.randint(1, 5)),
            f"rare{rng.randrange(90)}",
        }
        for n in range(150)
    }
    sets |= {
        f"ring{n}": set(rng.sample("abcdefghijkl", rng.randint(6, 12)))
        for n in range(15)
    }
    return sets | {
        "huge": {*hubs, *(f"rare{n}" for n in range(300))},
        "tiny": {"everyone"},
    }


def all_pairs(sets):
    for a, b in combinations(sorted(sets), 2):
        yield a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(
            sets[a] | sets[b]
        )


def members(spark, sets):
    rows = [(key, item) for key, items in sets.items() for item in items]
    return make_df(spark, rows, "id string, item string")


def test_overlap_join_when_large_buckets_are_split(spark):
    sets = sample_sets()
    expected = [pair for pair in all_pairs(sets) if pair[2] >= 3]
    assert_same_rows(find_overlapping_sets(members(spark, sets), 3, crowd=3), expected)


def test_jaccard_join_when_large_buckets_are_split(spark):
    sets = sample_sets()
    eligible_sets = {key: items for key, items in sets.items() if len(items) >= 5}
    expected = [pair for pair in all_pairs(eligible_sets) if pair[3] >= 0.5]
    assert_same_rows(find_similar_sets(members(spark, sets), 0.5, 5, crowd=3), expected)


def test_risky_itemsets_match_brute_force(spark):
    rng = random.Random(0)
    baskets = [
        rng.choices("abcdefghijklmnopA", k=rng.randrange(9)) for _ in range(1_200)
    ]
    baskets += [list("abz")] * 30
    loans = [
        (b, rng.random() < (0.8 if {"a", "b"} <= set(b) else 0.12)) for b in baskets
    ]
    support, defaults = Counter(), Counter()
    for basket, defaulted in loans:
        for size in (1, 2, 3):
            for tokens in combinations(sorted(set(basket)), size):
                support[tokens] += 1
                defaults[tokens] += defaulted
    total_defaults = sum(defaulted for _, defaulted in loans)
    expected = [
        (
            " ".join(tokens),
            n,
            defaults[tokens],
            defaults[tokens] / n / (total_defaults / len(loans)),
        )
        for tokens, n in support.items()
        if n >= 5 and 200 * n >= len(loans)
        if defaults[tokens] * len(loans) >= 2 * total_defaults * n
    ]
    assert {tokens.count(" ") for tokens, *_ in expected} == {0, 1, 2}
    rows = [
        (n, " ".join([*basket, "null ID date"]) if basket else None, defaulted)
        for n, (basket, defaulted) in enumerate(loans)
    ]
    schema = "doc_id long, sentence string, defaulted boolean"
    result_df = mine_risky_itemsets(make_df(spark, rows, schema))
    assert_same_rows(result_df, expected)


def search(spark, vectors: np.ndarray, labelled_ids, **options):
    return find_nearest_loans(
        make_df(
            spark, enumerate(vectors.tolist()), "doc_id long, vector array<double>"
        ),
        make_df(
            spark,
            [(n, n % 2 == 0) for n in labelled_ids],
            "doc_id long, defaulted boolean",
        ),
        **options,
    ).collect()


def test_nearest_loans_have_high_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9_000, 16))
    vectors[:3_000] = vectors[0]
    labelled_ids = np.array([n for n in range(len(vectors)) if n % 7])
    rows = search(spark, vectors, labelled_ids.tolist(), tile_rows=150)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = unit_vectors[labelled_ids]
    fifth_best = [
        np.sort((candidates @ query)[labelled_ids != n])[-5]
        for n, query in enumerate(unit_vectors)
    ]
    assert Counter(row.doc_id for row in set(rows)) == dict.fromkeys(
        range(len(vectors)), 5
    )
    for row in rows:
        assert row.neighbour_id % 7 and row.neighbour_id != row.doc_id
        assert row.defaulted == (row.neighbour_id % 2 == 0)
        assert (
            abs(
                row.similarity
                - unit_vectors[row.doc_id] @ unit_vectors[row.neighbour_id]
            )
            < 1e-12
        )
    hits = [
        row.similarity >= fifth_best[row.doc_id] - 1e-6
        for row in rows
        if row.doc_id >= 3_000
    ]
    assert np.mean(hits) > 0.9


def test_nearest_loans_probe_count_scales_with_cell_count(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(40_000, 16))
    with caplog.at_level("INFO", "riskweave.operators.nearest"):
        rows = search(spark, vectors, range(len(vectors)))
    num_probes, num_cells = next(
        r.args for r in caplog.records if r.name.endswith("nearest")
    )
    assert num_cells > 500 and 12 < num_probes < num_cells / 10

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    fifth_best = np.partition(unit_vectors[:500] @ unit_vectors.T, -6)[:, -6]
    hits = [
        row.similarity >= fifth_best[row.doc_id] - 1e-6
        for row in rows
        if row.doc_id < 500
    ]
    assert len(hits) == 5 * 500 and np.mean(hits) > 0.9


def test_nearest_loans_with_few_candidates_and_a_zero_vector(spark):
    vectors = np.vstack([np.eye(16)[:3] + 1, np.zeros(16)])
    rows = search(spark, vectors, [0, 1, 3])
    assert sorted(row[:2] for row in rows) == [(0, 1), (1, 0), (2, 0), (2, 1)]
    assert [row.similarity for row in rows] == pytest.approx([18 / 19] * 4)
