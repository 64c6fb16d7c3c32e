import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from riskweave.llm.vector_search import (
    PivotTable,
    _TopKSearch,
    top_k_inner_products,
    quantise,
)
from tests.llm.samples import documents
from tests.support import assert_same_rows


def search(spark, rows, **options):
    vectors_df = documents(spark, rows, "vec_id long, embedding array<double>")
    vectors_df = vectors_df.withColumn("vector", quantise(F.col("embedding")))
    return top_k_inner_products(vectors_df, F.col("vec_id") % 10 == 0, **options)


def brute_force_nearest_neighbours(vectors, every=10):
    quantised = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in vectors.items()
    }
    for query_id in (n for n in quantised if n % every == 0):
        scores = {
            n: sum(a * b for a, b in zip(quantised[query_id], quantised[n]))
            for n in quantised
        }
        top_ids = sorted(quantised.keys() - {query_id}, key=lambda n: (-scores[n], n))[
            :10
        ]
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        )


def test_top_scores_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 6)) * rng.choice([0.01, 1, 900], (400, 1))
    vectors[::3], vectors[10] = vectors[0], 0
    valid = dict(enumerate(vectors.tolist(), start=-20)) | {500: [1.5], 510: []}
    valid |= {
        511: [3e6, 0.0],
        512: [1e8, *[0.0] * 5, 1e30],
        513: [-1e8, *[0.0] * 6, 1e200],
    }
    invalid = [None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    edge_cases = [
        *zip(range(600, 700, 10), invalid),
        (None, [1.0]),
        (500, [1.5]),
        (500, [2.0]),
    ]
    assert_same_rows(
        search(spark, [*valid.items(), *edge_cases], block_rows=30),
        brute_force_nearest_neighbours(valid),
    )


def test_overflow_raises_only_for_top_k_scores(spark):
    vectors = {n: [1.0, n / 8] for n in range(12)} | {12: [3e6, 0.0], 13: [-1e30, 0.0]}
    actual = search(spark, vectors.items()).collect()
    assert_same_rows(actual, brute_force_nearest_neighbours(vectors))
    assert (0, 1, 12, 3_145_728_000_000) in actual
    with pytest.raises(
        SparkRuntimeException, match="inner product of 0 and 1 overflows"
    ):
        search(spark, [(0, [1.0]), (1, [1e30])]).collect()


def test_queries_prune_most_blocks_of_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    clustered = rng.normal(size=(24, 16)).repeat(40, axis=0) + rng.normal(
        0, 0.02, (960, 16)
    )
    vectors = dict(enumerate(clustered.tolist()))
    probe_counts = []
    original_method = _TopKSearch.promising

    def count_probes(*args):
        candidates_df = original_method(*args)
        probe_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(_TopKSearch, "promising", count_probes)
    assert_same_rows(
        search(spark, vectors.items(), pivots=24, block_rows=20),
        brute_force_nearest_neighbours(vectors),
    )
    num_queries, num_blocks = 96, 48
    assert 0 < sum(probe_counts) < 0.1 * num_queries * num_blocks


def test_pivots_prune_most_candidates_of_clustered_vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    vectors = (
        1024 * (centres.repeat(100, axis=0) + rng.normal(0, 0.02, (4_000, 32)))
    ).astype(int)
    distances = np.linalg.norm(vectors[:, None] - vectors[::100], axis=2)
    table = PivotTable(np.arange(len(vectors)), vectors, distances)
    query_ids = range(7, len(vectors), 100)
    for query_id in query_ids:
        ids, _ = table.best(query_id, vectors[query_id], distances[query_id], 10)
        ranked_ids = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
        assert ids.tolist() == ranked_ids[ranked_ids != query_id][:10].tolist()
    assert table.scored < 0.1 * len(query_ids) * len(vectors)


def test_handles_small_and_empty_inputs(spark):
    assert_same_rows(search(spark, [(0, [1.0]), (1, [-1.0])]), [(0, 1, 1, -(1 << 20))])
    assert search(spark, [(0, [1.0])]).isEmpty()
    assert search(spark, []).isEmpty()
