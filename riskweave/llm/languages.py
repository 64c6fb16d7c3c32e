"""Language identification for documents that may mix several languages.

Each word is assumed to come from one language and is scored by the likelihood of its byte 4-grams.
Expectation-maximisation estimates a document's language proportions, and a language is selected
only if it raises the likelihood by more than a penalty (after Lui, Lau and Baldwin, TACL 2014).

An additional *background* component is uniform over all n-grams. It is selected by the same
criterion, and absorbs gibberish and words in scripts that no trained language uses.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import (
    ALPHABETIC,
    SPACE,
    Lists,
    Words,
    sizes_to_offsets,
    concat_ranges,
)
from riskweave.llm.corpus import (
    Columns,
    doc_id,
    map_batches,
    map_partitions,
    version,
    sanitised_text,
    drop_rejected,
)

UNDETERMINED = "und"

BUCKET_BITS = 17
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
# Each letter appears in up to four n-grams, so down-weight them to limit overcounting.
_GRAM_WEIGHT = 0.5
_POOLED_SHARE = 0.01
_UNIFORM_LOG_PROB = -BUCKET_BITS * np.log(2)
_TOLERANCE = 1e-3
# A language with fewer expected words than this in the unpenalised fit can't offset its penalty.
_MIN_WORDS = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model with ``log_likelihoods[language, bucket]`` for each of ``languages``."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def evidence(self, texts: pa.Array) -> "_Evidence":
        """Compute each word's relative likelihood per language, with the background last."""
        ngrams, word_counts = _hash_ngrams(texts)
        language_scores = [
            ngrams.reduce(row.take(ngrams.values)) for row in self.log_likelihoods
        ]
        log_probs = np.stack(
            [*language_scores, ngrams.sizes * _UNIFORM_LOG_PROB], dtype=np.float32
        )
        likelihoods = np.exp(
            np.maximum(_GRAM_WEIGHT * (log_probs - log_probs.max(axis=0)), -30)
        )
        return _Evidence(likelihoods, word_counts)

    def proportions(
        self, texts: pa.Array, penalty: float
    ) -> tuple[np.ndarray, pa.Array]:
        """Return ``[language, text]`` shares, excluding background, and each text's top language.

        A text assigned entirely to the background is still labelled with its most likely language.
        """
        shares = np.zeros((len(self.languages), len(texts)))
        top_indices = np.full(len(texts), -1)
        has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            evidence = self.evidence(texts).of(has_letters)
            monolingual_scores = evidence.totals(np.log(evidence.likelihoods))
            shares[:, has_letters] = mixtures = _select_mixtures(
                evidence, monolingual_scores, penalty
            )[:-1]
            top_indices[has_letters] = np.where(
                mixtures.any(axis=0), mixtures, monolingual_scores[:-1]
            ).argmax(axis=0)
        return shares, pa.array([UNDETERMINED, *self.languages]).take(top_indices + 1)


@dataclass(frozen=True)
class _Evidence:
    """``likelihoods[language, word]`` for consecutive documents with word counts in ``sizes``."""

    likelihoods: np.ndarray
    sizes: np.ndarray

    def of(self, selection: np.ndarray) -> "_Evidence":
        word_indices = concat_ranges(
            sizes_to_offsets(self.sizes)[:-1][selection], self.sizes[selection]
        )
        return _Evidence(
            self.likelihoods.take(word_indices, axis=1), self.sizes[selection]
        )

    def weighted(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), self.sizes, axis=1
        )

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            per_word, sizes_to_offsets(self.sizes)[:-1], axis=-1
        ).astype(float)

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self.totals(np.log(self.weighted(shares).sum(axis=0)))


def _hash_ngrams(texts: pa.Array) -> tuple[Lists, np.ndarray]:
    """Return each word's space-padded n-gram buckets, one per byte, and each text's word count."""
    words = Words.of(pc.utf8_lower(texts), ALPHABETIC)
    data = np.frombuffer(words.data + b"  ", np.uint8)
    prev = data[:-3]
    current = data[1:-2]
    next1 = data[2:-1]
    next2 = np.where(next1 == SPACE, next1, data[3:])
    ngrams = (
        np.stack([prev, current, next1, next2], axis=1)
        .view("<u4")
        .ravel()[current != SPACE]
    )
    buckets = (ngrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)).astype(np.intp)
    return Lists.of_sizes(buckets, words.ends - words.starts), np.diff(words.offsets)


def _fit_mixtures(evidence: _Evidence, allowed: np.ndarray) -> np.ndarray:
    """Fit proportions of the ``allowed`` languages by EM, checking convergence per document."""
    shares = allowed / allowed.sum(axis=0)
    active = np.arange(shares.shape[1])
    while len(active):
        joint = evidence.weighted(shares[:, active])
        expected_counts = evidence.totals(joint / joint.sum(axis=0))
        updated = expected_counts / expected_counts.sum(axis=0)
        unconverged = np.abs(updated - shares[:, active]).max(axis=0) > _TOLERANCE
        shares[:, active] = updated
        active = active[unconverged]
        evidence = evidence.of(unconverged)
    return shares


def _select_mixtures(
    evidence: _Evidence, monolingual_scores: np.ndarray, penalty: float
) -> np.ndarray:
    """Select languages stepwise by penalised likelihood, starting from each document's best one.

    ``monolingual_scores`` holds each document's log-likelihood under each single language.
    """
    best = np.eye(len(monolingual_scores))[:, monolingual_scores.argmax(axis=0)]
    best_score = monolingual_scores.max(axis=0)
    penalties = penalty * np.log1p(evidence.sizes)
    unrestricted = _fit_mixtures(evidence, np.ones_like(monolingual_scores))
    upper_bound = evidence.log_likelihood(unrestricted)
    plausible = unrestricted * evidence.sizes > _MIN_WORDS
    improved = np.ones(len(penalties), bool)
    while improved.any():
        active = improved
        improved = np.zeros_like(improved)
        for language in range(len(monolingual_scores)):
            n_selected = np.count_nonzero(best, axis=0)
            can_add = plausible[language] & (
                upper_bound - n_selected * penalties > best_score
            )
            indices = np.flatnonzero(
                active & np.where(best[language] > 0, n_selected > 2, can_add)
            )
            if len(indices):
                subset = evidence.of(indices)
                allowed = best[:, indices] > 0
                allowed[language] ^= True
                shares = _fit_mixtures(subset, allowed)
                score = (
                    subset.log_likelihood(shares)
                    - (allowed.sum(axis=0) - 1) * penalties[indices]
                )
                better = score > best_score[indices]
                best[:, indices[better]], best_score[indices[better]] = (
                    shares[:, better],
                    score[better],
                )
                improved[indices[better]] = True
    return best


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on ``text`` n-gram counts per ``lang``, ignoring rows that lack either value.

    Counts are pre-aggregated per partition, and only the totals per language and bucket are
    collected. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    n_languages = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique():
                ngrams, _ = _hash_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                counts[lang.as_py()] += np.bincount(
                    ngrams.values, minlength=1 << BUCKET_BITS
                )
        for lang, bucket_counts in counts.items():
            buckets = np.flatnonzero(bucket_counts)
            yield pa.repeat(lang, len(buckets)), buckets, bucket_counts[buckets]

    totals = (
        map_partitions(
            labelled.select("lang", sanitised_text()),
            count_ngrams,
            "lang string, at long, n long",
        )
        .groupBy("lang", "at")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[pc.index_in(totals["lang"], languages), totals["at"]] = totals["n"]
    language_probs = counts / counts.sum(axis=1, keepdims=True)
    pooled_probs = (language_probs.sum(axis=0) + 0.5**BUCKET_BITS) / (
        len(languages) + 1
    )
    smoothed = (1 - _POOLED_SHARE) * language_probs + _POOLED_SHARE * pooled_probs
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed).astype(np.float32)
    )


def _predict_languages(
    docs: DataFrame, model: LanguageModel, penalty: float
) -> DataFrame:
    def predict_batch(batch: pa.RecordBatch) -> Columns:
        shares, top_languages = model.proportions(batch["text"], penalty)
        languages, rows = np.nonzero(shares)
        order = np.lexsort((-shares[languages, rows], rows))
        components = pa.StructArray.from_arrays(
            [
                pa.array(model.languages, pa.string()).take(languages),
                shares[languages, rows],
            ],
            ["lang", "share"],
        )
        mixtures = Lists.of_sizes(
            components.take(order), np.count_nonzero(shares, axis=0)
        )
        scores = shares.max(axis=0, initial=0)
        return (
            batch["doc_id"],
            batch["version"],
            top_languages,
            scores,
            mixtures.to_arrow(),
        )

    schema = (
        "doc_id long, version long, lang_pred string, score double,"
        " languages array<struct<lang: string, share: double>>"
    )
    return map_batches(
        docs.select(doc_id(), version(), sanitised_text()), predict_batch, schema
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, languages`` for each row, based only on its full text.

    ``languages`` lists the selected languages and their word shares, ordered by descending share
    and then name; ``lang_pred`` and ``score`` come from the first entry. Each additional language
    must add ``penalty * ln(1 + words)`` to the log-likelihood. Words that match no trained language
    count towards no share; if no words match, the list is empty, ``score`` is 0 and ``lang_pred``
    is the closest language.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Text length is unlimited. Null or duplicate ``doc_id`` values get no
    special handling, other columns are ignored, and empty input gives empty output.
    """
    return _predict_languages(docs, model, penalty).select(
        "doc_id", "lang_pred", "score", "languages"
    )


def filter_by_language_share(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5, penalty: float = 2.0
) -> DataFrame:
    """Keep the rows of ``docs`` in which one language has at least ``min_share`` of the words.

    Drops gibberish, unknown scripts, null texts and texts without letters. A model with no
    languages drops only the last two. Duplicate rows are kept or dropped together, a null
    ``doc_id`` has no effect, and all columns are preserved.
    """
    docs_with_letters = docs.where(F.col("text").rlike(_LETTER))
    if not model.languages:
        return docs_with_letters
    rejected = _predict_languages(docs_with_letters, model, penalty).where(
        F.col("score") < min_share
    )
    return drop_rejected(
        docs_with_letters, rejected.select("doc_id", "version").distinct()
    )
