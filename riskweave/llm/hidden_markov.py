"""Score texts with a hidden Markov language model.

A state's emission probability is the token's unigram probability times a learned *lift*. Frequent
tokens have their own lifts and all others share one, so the parameter count is fixed while the
vocabulary covers the whole corpus. Unigram counts stay in a DataFrame: those of the most frequent
tokens are sent to the tasks and the rest are joined, which keeps hot keys out of the join.

Training uses Baum-Welch. Each task sums the expected counts for its partition, Spark aggregates
them, and the totals give the updated parameters (Rabiner, Proceedings of the IEEE, 1989).

Each time step is vectorised across many sequences, and long texts are split into *chunks*. The
chunks' transfer matrices are chained first, which gives each chunk the forward and backward
vectors of the whole text, so neither counts nor likelihoods depend on the chunk boundaries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import Lists, Words, sizes_to_offsets, concat_ranges
from riskweave.llm.corpus import (
    Columns,
    doc_id,
    map_batches,
    map_partitions,
    sanitised_text,
)
from riskweave.operators.skew import hash_sample, split_join
from riskweave.sources.scratch import materialize

log = logging.getLogger(__name__)

PSEUDOCOUNT = 0.1
MAX_SYMBOLS = (1 << 16) - 1
CHUNK_TOKENS = 512

_END_TOKEN = 0
_MIN_SYMBOL_COUNT = 5
_SELF_TRANSITION_WEIGHT = 0.9
_COUNT_BYTES = 1 << 23
_SCORE_BYTES = 1 << 23


class Lanes(NamedTuple):
    """A packed, time-major sequence layout in which each time step is one slice of ``places``.

    Each sequence occupies one lane. ``order`` maps lanes to sequences, longest first, and ``lasts``
    holds the packed index of each lane's last element.
    """

    places: np.ndarray
    steps: list[slice]
    order: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray) -> "Lanes":
        """Build the layout for the contiguous, non-empty sequences delimited by ``offsets``."""
        sizes = np.diff(offsets)
        num_active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        order = np.argsort(-sizes, kind="stable")
        step_offsets = sizes_to_offsets(num_active)
        positions = offsets[order][concat_ranges(0, num_active)] + np.repeat(
            np.arange(len(num_active)), num_active
        )
        steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        return cls(
            positions,
            steps,
            order,
            step_offsets[sizes[order] - 1] + np.arange(len(order)),
        )


class SequenceChunks(NamedTuple):
    """Bounded-length sequence chunks packed into ``lanes``, with their boundary vectors.

    ``entering[state, lane]`` is the probability of a chunk's first state given all earlier symbols.
    ``ahead`` is proportional to the probability of all later symbols given the state immediately
    after the chunk.
    """

    lanes: Lanes
    entering: np.ndarray
    ahead: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray


class Chain(NamedTuple):
    """HMM parameters: ``start[state]``, ``transitions[from, to]`` and ``lifts[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    lifts: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, unigram: np.ndarray) -> "Chain":
        """Run the M-step, smoothing emissions towards the unigram by one pseudocount per symbol."""
        states = counts.shape[1]
        transitions = counts[: states + 1] + 1 / states
        emissions = counts[states + 1 :]
        transitions /= transitions.sum(axis=1, keepdims=True)
        lifts = (emissions / unigram[:, None] + len(unigram)) / (
            emissions.sum(axis=0) + len(unigram)
        )
        return cls(transitions[0], transitions[1:], lifts)

    def _transfers(self, sequences: Lists) -> np.ndarray:
        """Compute each sequence's transfer matrix: its summed path weights, up to a scale factor.

        The result is indexed by ``[sequence, first state, state after the last symbol]``.
        """
        lanes = Lanes.of(sequences.offsets)
        states = len(self.start)
        symbols = sequences.values[lanes.places]
        transfers = np.empty((states, states, len(lanes.order)), self.lifts.dtype)
        products = np.broadcast_to(
            np.eye(states, dtype=transfers.dtype)[..., None], transfers.shape
        )
        for step in lanes.steps:
            num_active = step.stop - step.start
            transfers[..., num_active : products.shape[2]] = products[..., num_active:]
            products = products[..., :num_active]
            step_lifts = self.lifts.take(symbols[step], axis=0).T.copy()
            step_lifts /= products.sum(axis=(0, 1))
            joint = (products * step_lifts[:, None]).reshape(states, -1)
            products = (self.transitions.T @ joint).reshape(states, states, num_active)
        transfers[..., : products.shape[2]] = products
        return transfers.T[np.argsort(lanes.order)]

    def _stretches(self, sequences: Lists, chunk_size: int) -> SequenceChunks:
        """Split sequences into chunks and propagate forward and backward vectors between them."""
        chunk_counts = -(-sequences.sizes // chunk_size)
        chunk_indices = concat_ranges(0, chunk_counts)
        total_chunks = np.repeat(chunk_counts, chunk_counts)
        starts = (
            np.repeat(sequences.offsets[:-1], chunk_counts) + chunk_indices * chunk_size
        )
        chunks = Lists(sequences.values, np.append(starts, len(sequences.values)))
        forward = np.tile(self.start, (len(starts), 1))
        backward = np.ones_like(forward)

        def propagate(vectors: np.ndarray, matrices: np.ndarray) -> np.ndarray:
            products = np.einsum("ni,nij->nj", vectors, matrices)
            return products / products.sum(axis=1, keepdims=True)

        if len(linked := np.flatnonzero(total_chunks > 1)):
            transfers = self._transfers(chunks.take(linked))
            chunk_layout = Lanes.of(sizes_to_offsets(chunk_counts[chunk_counts > 1]))
            later_chunks = [
                chunk_layout.places[step] for step in chunk_layout.steps[1:]
            ]
            for idx in later_chunks:
                forward[linked[idx]] = propagate(
                    forward[linked[idx - 1]], transfers[idx - 1]
                )
            for idx in reversed(later_chunks):
                backward[linked[idx - 1]] = propagate(
                    backward[linked[idx]], transfers[idx].swapaxes(1, 2)
                )
        lanes = Lanes.of(chunks.offsets)
        chunk_fields = (
            forward,
            backward,
            chunk_indices == 0,
            chunk_indices == total_chunks - 1,
        )
        return SequenceChunks(lanes, *(field[lanes.order].T for field in chunk_fields))

    def log10_lifts(
        self, sequences: Lists, chunk_size: int = CHUNK_TOKENS
    ) -> np.ndarray:
        """Compute each sequence's log10 likelihood ratio to the unigram (forward algorithm)."""
        lanes, initial_probs, *_ = self._stretches(sequences, chunk_size)
        symbols = sequences.values[lanes.places]
        scales = np.empty(len(lanes.places))
        ones = np.ones(len(self.start))
        predicted = initial_probs.T
        for step in lanes.steps:
            joint = self.lifts.take(symbols[step], axis=0)
            joint *= predicted[: len(joint)]
            scales[step] = joint @ ones
            predicted = joint @ self.transitions / scales[step, None]
        log_scales = np.empty_like(scales)
        log_scales[lanes.places] = np.log10(scales)
        return sequences.reduce(log_scales)

    def expected_counts(
        self, sequences: Lists, chunk_size: int = CHUNK_TOKENS
    ) -> tuple[np.ndarray, float]:
        """Run the E-step, returning counts in the ``from_counts`` layout and the total log lift."""
        start, transitions, lifts = chain_f32 = Chain(
            *(param.astype(np.float32) for param in self)
        )
        lanes, predicted, end_backward, is_first, is_last = chain_f32._stretches(
            sequences, chunk_size
        )
        symbols = sequences.values[lanes.places].astype(np.intp)
        # Lay out each step's arrays as [state, lane] to keep NumPy's inner loops long.
        posteriors = np.empty((len(start), len(symbols)), np.float32)
        scales = np.empty_like(posteriors[0])
        scaled_lifts = []
        for step in lanes.steps:
            step_lifts = lifts.take(symbols[step], axis=0).T.copy()
            joint = step_lifts * predicted[:, : step.stop - step.start]
            scales[step] = scale = 1 / joint.sum(axis=0)
            scaled_lifts.append(step_lifts * scale)
            predicted = transitions.T @ np.multiply(
                joint, scale, out=posteriors[:, step]
            )

        end_forward = posteriors[:, lanes.lasts]
        backward = transitions @ end_backward
        evidence = (end_forward * backward).sum(axis=0)
        backward /= evidence
        posteriors[:, lanes.lasts] *= backward
        transition_weights = (
            end_forward[:, ~is_last] @ (end_backward / evidence)[:, ~is_last].T
        ).astype(float)
        for prev_step in reversed(lanes.steps[:-1]):
            weighted_backward = scaled_lifts.pop()
            num_active = weighted_backward.shape[1]
            weighted_backward *= backward[:, :num_active]
            prev_posteriors = posteriors[
                :, prev_step.start : prev_step.start + num_active
            ]
            transition_weights += prev_posteriors @ weighted_backward.T
            prev_posteriors *= np.matmul(
                transitions, weighted_backward, out=backward[:, :num_active]
            )

        emission_counts = np.zeros(lifts.T.shape, np.float32)
        for state_counts, state_posteriors in zip(emission_counts, posteriors):
            np.add.at(state_counts, symbols, state_posteriors)
        start_counts = posteriors[:, lanes.steps[0]][:, is_first].sum(axis=1)
        counts = np.vstack(
            [start_counts, transition_weights * transitions, emission_counts.T]
        )
        return counts, -np.log(scales).sum(dtype=float)


class Vocabulary(NamedTuple):
    """The most frequent tokens and their counts. The first ``symbols`` have their own lifts."""

    tokens: pd.Index
    counts: np.ndarray
    symbols: int
    total: int
    distinct: int

    @property
    def mass(self) -> float:
        """The sum of all smoothed counts, including one pseudocount for unseen tokens."""
        return self.total + PSEUDOCOUNT * (self.distinct + 1)

    def unigram(self) -> np.ndarray:
        """Return each symbol's unigram probability. The last symbol represents all other tokens."""
        symbol_counts = self.counts[: self.symbols]
        other_mass = (
            self.total
            - symbol_counts.sum()
            + PSEUDOCOUNT * (self.distinct - self.symbols + 1)
        )
        return np.append(symbol_counts + PSEUDOCOUNT, other_mass) / self.mass

    def symbols_of(self, ranks: np.ndarray) -> np.ndarray:
        """Map indices into ``tokens`` to symbol ids. An index of -1 means out of vocabulary."""
        return np.where(
            ranks < 0, self.symbols, np.minimum(ranks, self.symbols)
        ).astype(np.uint16)


@dataclass(frozen=True)
class MarkovModel:
    """A trained model: all ``token, n`` counts, the frequent-token vocabulary and HMM parameters.

    ``gains`` holds each iteration's training log-likelihood above the unigram's, in nats per token.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    chain: Chain
    gains: tuple[float, ...]


def hash_tokens(texts: pa.Array) -> Lists:
    """Hash each text's words, with A-Z lower-cased, and append an end token."""
    words = Words.of(texts).hashes()
    return Lists.of_sizes(
        np.insert(words.values, words.offsets[1:], _END_TOKEN), words.sizes + 1
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        return pa.array(hash_tokens(batch["text"]).values).value_counts().flatten()

    partial_counts = map_batches(texts, count_batch, "token long, n long", _COUNT_BYTES)
    return materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))


def _build_vocabulary(counts: DataFrame, symbols: int, held_tokens: int) -> Vocabulary:
    """Collect whole frequency buckets, most frequent first, up to ``held_tokens`` tokens."""
    bucket = F.floor(8 * F.log2("n"))
    histogram = sorted(
        counts.groupBy(bucket).agg(F.count("*"), F.sum("n")).collect(), reverse=True
    )
    bucket_ids, sizes, totals = np.array(histogram, np.int64).reshape(-1, 3).T
    cutoff = bucket_ids[np.cumsum(sizes) > held_tokens].max(initial=-1)
    frequent = counts.where(bucket > int(cutoff)).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
    tokens = pd.Index(frequent["token"].to_numpy())
    token_counts = frequent["n"].to_numpy()
    num_symbols = min(symbols, np.count_nonzero(token_counts >= _MIN_SYMBOL_COUNT))
    return Vocabulary(
        tokens, token_counts, num_symbols, int(totals.sum()), int(sizes.sum())
    )


def _encode_sequences(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each training text as a single sequence of symbol ids."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokens = hash_tokens(batch["text"])
        symbols = vocabulary.symbols_of(vocabulary.tokens.get_indexer(tokens.values))
        return [Lists(symbols, tokens.offsets).to_binary()]

    return materialize(map_batches(texts, encode_batch, "symbols binary"))


def _init_chain(sequences: DataFrame, unigram: np.ndarray, states: int) -> Chain:
    """Initialise an HMM that favours self-transitions, seeding each state from one sampled text."""
    sample = hash_sample(sequences, 4 * states, "symbols").collect()
    seeds = sorted(
        dict.fromkeys(bytes(row[0]) for row in sample), key=len, reverse=True
    )
    lifts = np.ones((len(unigram), states))
    for state, seed in enumerate(seeds[:states]):
        symbol_counts = np.bincount(
            np.frombuffer(seed, np.uint16), minlength=len(unigram)
        )
        lifts[:, state] = (1 + symbol_counts / symbol_counts.sum() / unigram) / 2
    transitions = (
        _SELF_TRANSITION_WEIGHT * np.eye(states)
        + (1 - _SELF_TRANSITION_WEIGHT) / states
    )
    return Chain(np.full(states, 1 / states), transitions, lifts)


def _compute_expected_counts(
    sequences: DataFrame, chain: Chain
) -> tuple[np.ndarray, float]:
    """Run one E-step over all sequences, aggregating the log lift as an extra row of counts."""
    state_cols = [f"state_{state}" for state in range(len(chain.start))]
    shape = (len(state_cols) + len(chain.lifts) + 2, len(state_cols))

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for batch in batches:
            counts, log_lift = chain.expected_counts(
                Lists.from_binary(batch["symbols"], np.uint16)
            )
            sums[:-1] += counts
            sums[-1, 0] += log_lift
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield nonzero_rows, *sums[nonzero_rows].T

    schema = "line long, " + ", ".join(f"{name} double" for name in state_cols)
    totals = (
        map_partitions(sequences, accumulate_counts, schema)
        .groupBy("line")
        .sum(*state_cols)
        .toArrow()
    )
    sums = np.zeros(shape)
    sums[totals["line"].to_numpy()] = np.column_stack(totals.columns[1:])
    return sums[:-1], sums[-1, 0]


def train_markov_model(
    docs: DataFrame,
    states: int = 12,
    symbols: int = 1 << 15,
    held_tokens: int = 1 << 18,
    tolerance: float = 0.01,
) -> MarkovModel:
    """Train a hidden Markov model on all tokens in the ``text`` column.

    Training stops once an iteration improves by less than ``tolerance`` nats per token.

    Every token gets its own unigram probability from its full count. The ``symbols`` most frequent
    tokens also learn their own per-state lifts; the rest share one set of lifts, as do tokens seen
    fewer than five times. ``held_tokens`` limits how many counts are collected and sent to tasks.

    Each text is one sequence, regardless of length. A null or empty text is just the end token,
    duplicate rows are each counted, and other columns are ignored. With empty input, the model
    treats every token as unseen.
    """
    if symbols > min(MAX_SYMBOLS, held_tokens) or tolerance <= 0:
        raise ValueError(
            "symbols must fit 16 bits and held_tokens, and tolerance must be positive"
        )
    texts = docs.select(sanitised_text())
    counts = _count_tokens(texts)
    vocabulary = _build_vocabulary(counts, symbols, held_tokens)
    sequences = _encode_sequences(texts, vocabulary)
    unigram = vocabulary.unigram()
    chain = _init_chain(sequences, unigram, states)
    gains = []
    while len(gains) < 2 or gains[-1] - gains[-2] >= tolerance:
        expected_counts, log_lift = _compute_expected_counts(sequences, chain)
        chain = Chain.from_counts(expected_counts, unigram)
        gains.append(log_lift / max(vocabulary.total, 1))
        log.info("pass %d: %.4f nats a token above the unigram", len(gains), gains[-1])
    return MarkovModel(counts, vocabulary, chain, tuple(gains))


def score_texts(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the exact log10 probability of the text and its end token under the model, and
    ``base_score`` is the same under the smoothed unigram. ``n_known`` counts tokens seen in
    training. A null or empty text is just the end token, and the cost per token is roughly
    independent of text length. Rows with a null or duplicate ``doc_id`` are scored normally, extra
    columns are ignored, and empty input returns an empty result.
    """
    vocabulary, chain = model.vocabulary, model.chain

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens = hash_tokens(batch["text"])
        ranks = vocabulary.tokens.get_indexer(tokens.values)
        log_counts = np.append(np.log10(vocabulary.counts + PSEUDOCOUNT), 0)[ranks]
        log_lifts = chain.log10_lifts(
            Lists(vocabulary.symbols_of(ranks), tokens.offsets)
        )
        rare_tokens = tokens.where(ranks < 0).to_arrow()
        return (
            batch["doc_id"],
            tokens.sizes,
            tokens.reduce(log_counts),
            log_lifts,
            rare_tokens,
        )

    scored = materialize(
        map_batches(
            docs.select(doc_id(), sanitised_text()),
            score_batch,
            "doc_id long, n_tokens long, held_logs double, lift double, rare array<long>",
            _SCORE_BYTES,
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rare_token_stats = (
        split_join(
            scored.select("row", F.explode("rare").alias("token")),
            model.counts,
            ["token"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("seen"),
            F.sum(F.log10(F.col("n") + PSEUDOCOUNT)).alias("logs"),
        )
    )
    num_unseen = F.col("n_rare") - F.col("seen")
    log_count_sum = (
        F.col("held_logs") + F.col("logs") + num_unseen * math.log10(PSEUDOCOUNT)
    )
    base_score = log_count_sum - F.col("n_tokens") * math.log10(vocabulary.mass)
    return (
        scored.withColumn("n_rare", F.size("rare"))
        .join(rare_token_stats, "row", "left")
        .fillna(0, ["seen", "logs"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - num_unseen).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("lift")).alias("score"),
        )
    )
