import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from riskweave.llm.arrays import Lists
from riskweave.llm.hidden_markov import Chain, score_texts, train_markov_model
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows

SEQUENCES = [[0, 2, 1, 1], [3], [1, 0, 3, 2, 2], [2, 2]]


def random_chain():
    rng = np.random.default_rng(0)
    unigram = rng.dirichlet(np.ones(4))
    return Chain.from_counts(20 * rng.random((3 + 1 + 4, 3)), unigram), unigram


def as_lists(sequences):
    return Lists.of_sizes(
        np.concatenate(sequences), [len(symbols) for symbols in sequences]
    )


def path_weights(chain, symbols):
    return {
        path: chain.start[path[0]]
        * math.prod(chain.transitions[transition] for transition in pairwise(path))
        * chain.lifts[symbols, path].prod()
        for path in product(range(3), repeat=len(symbols))
    }


@pytest.mark.parametrize("stretch", [1, 2, 3, 512])
def test_forward_recursion_sums_over_all_paths(stretch):
    chain, _ = random_chain()
    expected = [
        math.log10(sum(path_weights(chain, symbols).values())) for symbols in SEQUENCES
    ]
    assert chain.log10_lifts(as_lists(SEQUENCES), stretch) == pytest.approx(
        expected, abs=1e-12
    )


def test_sequence_probabilities_sum_to_one():
    chain, unigram = random_chain()
    all_sequences = np.array(list(product(range(4), repeat=4)))
    lifts = 10 ** chain.log10_lifts(as_lists(all_sequences))
    assert lifts @ unigram[all_sequences].prod(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("stretch", [1, 2, 3, 512])
def test_expected_counts_match_weighted_sum_over_paths(stretch):
    chain, _ = random_chain()
    expected = np.zeros((3 + 1 + 4, 3))
    for symbols in SEQUENCES:
        weights = path_weights(chain, symbols)
        for path, weight in weights.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (row_indices, path * 2), weight / sum(weights.values()))
    actual, _ = chain.expected_counts(as_lists(SEQUENCES), stretch)
    assert actual == pytest.approx(expected, abs=1e-5)


def test_chunking_long_texts_preserves_counts_and_scores():
    rng = np.random.default_rng(1)
    # Rare state changes and similar emissions create long-range dependencies across chunk boundaries.
    transitions = 0.999 * np.eye(3) + rng.dirichlet(np.ones(3), 3) / 1000
    chain = Chain(
        np.array([0.8, 0.1, 0.1]), transitions, rng.uniform(0.97, 1.03, (4, 3))
    )
    texts = as_lists(
        [rng.integers(4, size=size) for size in (5_000, 7, 512, 513, 1_024, 2_100)]
    )
    assert chain.log10_lifts(texts) == pytest.approx(
        chain.log10_lifts(texts, 10**6), abs=1e-9
    )
    for chunked, unchunked in zip(
        chain.expected_counts(texts), chain.expected_counts(texts, 10**6)
    ):
        assert chunked == pytest.approx(unchunked, rel=1e-3)


def test_unigram_counts_are_exact_and_hmm_beats_baseline_on_held_out_texts(spark):
    rng = random.Random(0)
    train_rows = [
        (0, random_text(rng, 700, lang).title())
        for lang in SYLLABLES
        for _ in range(12)
    ]
    train_rows += EDGE_CASE_ROWS
    held_out = [
        random_text(rng, 300, "aa"),
        random_text(rng, 300, "bb"),
        random_text(rng, 60_000, "aa"),
    ]
    concatenated = " ".join(held_out[:2])
    held_out += [concatenated, " ".join(rng.sample(concatenated.split(), 600))]
    model = train_markov_model(
        documents(spark, train_rows), states=6, symbols=300, held_tokens=400
    )
    docs = [*enumerate(held_out), *EDGE_CASE_ROWS]
    scored_rows = score_texts(documents(spark, docs), model).collect()

    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert_same_rows([row[:4] for row in scored_rows], expected)
    assert (
        len(model.vocabulary.tokens) <= 400 < model.vocabulary.distinct == len(counts)
    )

    gains = {
        row.doc_id: (row.score - row.base_score) / row.n_tokens for row in scored_rows
    }
    assert min(gains[n] for n in range(4)) > 0.1 and gains[4] < 0
    assert list(model.gains) == sorted(model.gains)


def test_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = train_markov_model(empty_df)
    assert score_texts(empty_df, model).isEmpty()
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
