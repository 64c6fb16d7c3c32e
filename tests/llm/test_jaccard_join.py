import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskweave.llm import jaccard_join
from riskweave.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    check_and_select_id_text,
    random_words,
    random_text,
    shingle_set,
    split_words,
)
from tests.support import assert_same_rows


def make_corpus():
    """Build near-duplicates of varied lengths, prefixes, exact duplicates and texts sharing a passage."""
    rng = random.Random(0)
    texts = []
    for size, num_copies in [
        *((size, 7) for size in (2, 6, 12, 25, 45, 80, 150, 400)),
        (90, 60),
    ]:
        original = random_words(rng, size)
        for _ in range(num_copies):
            words = list(original)
            for _ in range(rng.randrange(2 + size // 40)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(2)] = random_words(
                    rng, rng.randrange(2)
                )
            texts.append(" ".join(words))
    prefix_words = random_words(rng, 140)
    passage = random_text(rng, 60)
    texts += [
        " ".join(prefix_words[:size]) for size in [*range(1, 40), *range(40, 140, 7)]
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(2, 30))}" for _ in range(30)]
    texts += [
        (long_text := random_text(rng, 20_000)),
        f"{long_text} more",
        *[texts[30].upper()] * 40,
    ]
    return list(enumerate(rng.sample(texts, len(texts)), start=-5)) + EDGE_CASE_ROWS


def brute_force_jaccard_join(docs, width, threshold):
    shingles = {
        n: shingle_set(split_words(text), width) for n, text in docs if n is not None
    }

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            str(threshold)
        )

    neighbours = {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }
    class_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (n := stack.pop()) not in class_ids:
                class_ids[n] = root
                stack += neighbours[n]
    return [(n, len(shingles[n]), class_ids[n], len(neighbours[n])) for n in shingles]


@pytest.mark.parametrize(
    "width, threshold, tile_sets", [(3, 0.9, 8), (1, 0.6, 512), (2, 0.7, 2)]
)
def test_classes_and_links_match_brute_force(spark, width, threshold, tile_sets):
    docs = make_corpus()
    classes_df = similarity_classes(documents(spark, docs), width, threshold, tile_sets)
    assert_same_rows(classes_df, brute_force_jaccard_join(docs, width, threshold))


@pytest.mark.parametrize("width, threshold, tile_sets", [(5, 0.8, 512), (3, 0.9, 2)])
def test_deduplication_keeps_one_row_per_class(spark, width, threshold, tile_sets):
    docs = make_corpus()
    canonical_ids = {
        n
        for n, _, class_id, _ in brute_force_jaccard_join(docs, width, threshold)
        if n == class_id
    }
    input_df = documents(spark, [*docs, (9004, None)])
    expected = {(n, text) for n, text in docs if n in canonical_ids or n is None}
    deduped_df = drop_near_duplicates(input_df, width, threshold, tile_sets)
    assert_same_rows(check_and_select_id_text(deduped_df, input_df), expected)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of pairwise comparisons in each tile built during the test."""
    comparison_counts = []
    original_tiles = jaccard_join._tiles

    def spy_tiles(assignments_df, members_df):
        tiles_df = original_tiles(assignments_df, members_df)
        pair_count = F.expr(
            "count_if(own_row = tile_row) * count_if(own_column = tile_column) AS n"
        )
        tile_counts_df = tiles_df.groupBy(
            "block", "part", "tile_row", "tile_column"
        ).agg(pair_count)
        comparison_counts.extend(tile.n for tile in tile_counts_df.collect())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    return comparison_counts


def test_counts_links_in_dense_cluster_without_comparing_all_pairs(spark, compared):
    num_copies = 8000
    original = [f"w{n}" for n in range(130)]

    def make_variant(tag, *positions):
        return " ".join(
            f"{tag}-{pos}" if pos in positions else w for pos, w in enumerate(original)
        )

    docs = [(n, make_variant(n, 5 + n % 120)) for n in range(num_copies)]
    # The first outlier matches only the copies that were edited next to one of its own edits.
    docs += [
        (-1, make_variant("near", 20, 80)),
        (-2, make_variant("far", 10, 30, 50, 70)),
    ]
    shingles = {n: shingle_set(split_words(text), 3) for n, text in docs}
    matches = {
        n
        for n in range(num_copies)
        if 10 * len(shingles[n] & shingles[-1]) >= 9 * len(shingles[n] | shingles[-1])
    }
    assert 0 < len(matches) < num_copies
    expected = [
        (n, 128, -1, num_copies - 1 + (n in matches)) for n in range(num_copies)
    ]
    classes_df = similarity_classes(documents(spark, docs), 3, 0.9, tile_sets=64)
    assert_same_rows(
        classes_df, [*expected, (-1, 128, -1, len(matches)), (-2, 128, -2, 0)]
    )
    assert 0 < sum(compared) < 50 * num_copies


def test_deduplicates_dense_cluster_without_comparing_all_pairs(spark, compared):
    num_copies = 1000
    original = random_text(random.Random(1), 100)
    input_df = documents(spark, [(n, f"{original} {n}") for n in range(num_copies)])
    assert_same_rows(
        drop_near_duplicates(input_df, tile_sets=16).select("doc_id"), [(0,)]
    )
    assert 0 < sum(compared) < 50 * num_copies


def test_empty_table(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()
