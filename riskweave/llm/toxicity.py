"""Toxicity scoring with gradient-boosted trees over a small set of dense features.

The features are lexicon term densities, their proximity to second-person pronouns, and rates of
capitals, punctuation and obfuscation. Apart from a short list of insults, the lexicon is learned
from the labels, so it covers any language with labelled data. Training features use an out-of-fold
lexicon so that they match those of unseen texts. One fold is held out from tree training to fit an
isotonic calibration.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.arrays import ALPHANUMERIC, Lists, Words, join_as_bytes, shingles
from riskweave.llm.corpus import (
    Columns,
    doc_id,
    materialize_lookup,
    map_batches,
    version,
    sanitised_text,
)
from riskweave.operators.skew import hash_sample, split_join
from riskweave.sources.scratch import materialize

FOLDS = 5
STEM_BYTES = 6
NEARBY_WORDS = 4
TIERS = (0.15, 0.3, 0.45, 0.6, 0.75, 0.9)

# Common English insults, and second-person pronouns in English, German, French and Spanish.
INSULTS = """asshole bastard bitch clown creep disgusting dumb fool freak idiot imbecile jerk loser
    moron pathetic scum stupid trash ugly worthless"""
SECOND_PERSON = (
    "you your yours yourself u du dich dir dein tu toi ton vous votre tú usted"
)

# Map leetspeak digits to the letters they represent.
_LEETSPEAK_TABLE = ALPHANUMERIC.translate(bytes.maketrans(b"013457", b"oieast"))
_UPPER, _LOWER, _MASK, _SHOUT, _PUNCTUATION = range(1, 6)
_COUNT_BYTES = 1 << 22
_EXAMPLES_PER_TASK = 20_000
# Blend in a fraction of the raw tree score to preserve ranking where the calibration is flat.
_TIE_BREAK = 0.01


def _build_byte_classes() -> bytes:
    classes = bytearray(256)
    for byte_class, characters in (
        (_PUNCTUATION, string.punctuation),
        (_UPPER, string.ascii_uppercase),
        (_LOWER, string.ascii_lowercase),
        (_MASK, string.digits + "*@$#"),
        (_SHOUT, "!?"),
    ):
        for character in characters:
            classes[ord(character)] = byte_class
    return bytes(classes)


def _hash_terms(texts: pa.Array) -> tuple[Lists, Lists]:
    """Return the word hashes and stem hashes of each text."""
    words = Words.of(pc.utf8_lower(texts), _LEETSPEAK_TABLE)
    return words.hashes(), Lists(~words.hashes(STEM_BYTES).values, words.offsets)


def _style_rates(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-byte rates of capitals, ``!?``, other punctuation, masked and repeated letters."""
    data, starts = join_as_bytes(texts, b" ")
    codes = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(data.translate(_build_byte_classes()), np.uint8)
    is_letter = (classes == _UPPER) | (classes == _LOWER)
    inner_classes = classes[1:-1]
    masks = {
        "capitals": inner_classes == _UPPER,
        "shouts": inner_classes == _SHOUT,
        "punctuation": inner_classes == _PUNCTUATION,
        "masked": is_letter[:-2] & (inner_classes == _MASK) & is_letter[2:],
        "stretched": is_letter[1:-1]
        & (codes[:-2] == codes[1:-1])
        & (codes[1:-1] == codes[2:]),
    }
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), starts - 1))
        / np.diff(starts)
        for name, mask in masks.items()
    }


class Lexicon(NamedTuple):
    """Out-of-fold term weights, indexed as ``weights[fold, term]``; row ``FOLDS`` uses all folds.

    A weight is the confidence that documents with the term are toxic, from 0 (base rate) to 1.
    """

    terms: pd.Index
    weights: np.ndarray

    def features(self, texts: pa.Array, folds: np.ndarray) -> dict[str, np.ndarray]:
        """Return a mapping from feature name to per-text values."""
        words, stems = _hash_terms(texts)
        rows = words.rows
        lengths = np.maximum(words.sizes, 1)
        selectors = {
            name: np.isin(words.values, _hash_terms(pa.array([word_list]))[0].values)
            for name, word_list in (("insults", INSULTS), ("pronouns", SECOND_PERSON))
        }
        features = _style_rates(texts) | {"length": lengths}
        is_offensive = selectors["insults"].copy()
        for name, terms in (("words", words), ("stems", stems)):
            term_indices = self.terms.get_indexer(terms.values)
            hits = np.flatnonzero(term_indices >= 0)
            weights = self.weights[folds[rows[hits]], term_indices[hits]]
            selectors |= {
                f"{name}_from_{tier}": hits[weights >= tier] for tier in TIERS
            }
            is_offensive[hits[weights >= 0.5]] = True
            weights_by_text = Lists(weights, np.searchsorted(hits, words.offsets))
            features[f"surest_of_{name}"] = weights_by_text.reduce(weights, np.maximum)
            features[f"weight_of_{name}"] = weights_by_text.reduce(weights**4)

        # Pad positions between texts so the pronoun window cannot cross a text boundary.
        positions = np.arange(len(rows)) + rows * NEARBY_WORDS
        pronoun_positions = positions[selectors["pronouns"]]
        offensive_indices = np.flatnonzero(is_offensive)
        bounds = np.searchsorted(
            pronoun_positions,
            positions[offensive_indices] + [[-NEARBY_WORDS], [NEARBY_WORDS + 1]],
        )
        selectors["aimed"] = offensive_indices[bounds[1] > bounds[0]]

        for name, selector in selectors.items():
            features[name] = np.bincount(rows[selector], minlength=len(texts))
            features[f"density_of_{name}"] = features[name] / lengths
        return features

    def vectors(self, texts: pa.Array, folds: np.ndarray) -> pa.ListArray:
        """Return the ``features`` as one vector per text."""
        matrix = np.column_stack(list(self.features(texts, folds).values()))
        return Lists.of_sizes(
            matrix.ravel(), np.full(len(texts), matrix.shape[1])
        ).to_arrow()


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted lexicon, trees and calibration. Only ``rate`` is set for single-class labels."""

    rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``toxic, fold, weight, text`` for labelled rows, sampled to at most ``limit`` texts.

    Duplicates and most near-duplicates have the same minimum shingle hash. Each such cluster
    (``family``) shares a fold and a total weight of 1, so a heavily duplicated text cannot inflate
    its terms' toxicity. Before sampling, exact duplicates are merged into one row with their
    combined weight, so they cannot dominate the sample either.
    """

    def add_cluster_key(batch: pa.RecordBatch) -> Columns:
        shingle_hashes = shingles(Words.of(batch["text"]).hashes(), 5)
        return *batch.columns, shingle_hashes.reduce(shingle_hashes.values, np.minimum)

    grouped_labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        doc_id()
    )
    doc_labels = materialize_lookup(
        grouped_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled = (
        docs.select(doc_id(), sanitised_text())
        .join(doc_labels, "doc_id")
        .select("toxic", "text")
    )
    clustered = materialize(
        map_batches(
            labelled, add_cluster_key, "toxic int, text string, family long"
        ).select("*", version(), F.monotonically_increasing_id().alias("row"))
    )
    cluster_keys = ["family", "toxic"]
    sampled = clustered.select(*cluster_keys, "row", F.lit(1).alias("copies"))
    if clustered.count() > limit:
        deduplicated = clustered.groupBy(*cluster_keys, "version").agg(
            F.min("row").alias("row"), F.count("*").alias("copies")
        )
        sampled = hash_sample(materialize(deduplicated), limit, "version", "toxic")
    cluster_sizes = clustered.groupBy(*cluster_keys).agg(F.count("*").alias("members"))
    weighted = split_join(sampled, cluster_sizes, cluster_keys).selectExpr(
        "row", f"pmod(family, {FOLDS}) AS fold", "copies / members AS weight"
    )
    return clustered.join(materialize_lookup(weighted), "row").select(
        "toxic", "fold", "weight", "text"
    )


def _wilson_toxicity_weight(toxic: Column, clean: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound (z = 2) on the toxic rate, rescaled so ``base_rate`` is 0."""
    total = toxic + clean
    spread = F.sqrt(F.coalesce(F.try_divide(toxic * clean, total), F.lit(0)) + 1)
    return ((toxic + 2 - 2 * spread) / (total + 4) - base_rate) / (1 - base_rate)


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Count examples per term and fold, and collect terms whose weight reaches the lowest tier."""
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)
    ]

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words, stems = (terms.distinct() for terms in _hash_terms(batch["text"]))
        codes, terms = pd.factorize(np.concatenate([words.values, stems.values]))
        rows = np.concatenate([words.rows, stems.rows])
        col_indices = batch["toxic"].to_numpy() * FOLDS + batch["fold"].to_numpy()
        weights = batch["weight"].to_numpy()[rows]
        sums = np.bincount(
            col_indices[rows] * len(terms) + codes,
            weights,
            len(count_cols) * len(terms),
        )
        return terms, *sums.reshape(len(count_cols), -1)

    def sum_folds(label: str, held_out: int) -> Column:
        return F.expr(
            " + ".join(f"{label}_{fold}" for fold in range(FOLDS) if fold != held_out)
        )

    weights = [
        _wilson_toxicity_weight(sum_folds("toxic", f), sum_folds("clean", f), base_rate)
        for f in range(FOLDS + 1)
    ]
    schema = "term long, " + ", ".join(f"{name} double" for name in count_cols)
    term_weights = (
        map_batches(examples, count_terms, schema, _COUNT_BYTES)
        .groupBy("term")
        .agg(*(F.sum(name).cast("float").alias(name) for name in count_cols))
        .select("term", F.array(*weights).alias("weights"))
        .where(F.array_max("weights") >= TIERS[0])
        .toArrow()
    )
    matrix = Lists.from_arrow(term_weights["weights"]).values.reshape(-1, FOLDS + 1)
    return Lexicon(pd.Index(term_weights["term"].to_numpy()), np.maximum(matrix.T, 0))


def _with_tree_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    rounds: int = 30,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The lexicon, trees and calibration are fitted on at most ``max_examples`` full texts; larger
    inputs are deduplicated and sampled by hash. This is the only limit on lexicon size. If the
    training or calibration split is missing a class, all examples are used for both, which makes
    the scores overconfident.

    Null ids and labels are ignored, null text is treated as empty, and the maximum label is used
    when an id has several. If the examples contain only one class, the model predicts that label
    for every text; if there are no examples, it predicts 0.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    base_rate = (
        examples.agg(F.expr("sum(toxic * weight) / sum(weight)")).first()[0] or 0.0
    )
    if not 0 < base_rate < 1:
        return ToxicityModel(base_rate)
    lexicon = _learn_lexicon(examples, round(base_rate, 12))

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:-1], lexicon.vectors(
            batch["text"], batch["fold"].to_numpy()
        )

    schema = "label int, fold long, weight double, features array<double>"
    sample = materialize(map_batches(examples, extract_features, schema))
    stratum_sizes = [
        size
        for *_, size in sample.groupBy(F.col("fold") > 0, "label").count().collect()
    ]
    features_df = (
        sample.repartition(-(-sum(stratum_sizes) // _EXAMPLES_PER_TASK))
        .sortWithinPartitions("features", "label")
        .withColumn("features", array_to_vector(F.col("features")))
    )
    train_df = features_df.where("fold > 0")
    calibration_df = features_df.where("fold = 0")
    if len(stratum_sizes) < 4:
        train_df = calibration_df = features_df
    classifier = GBTClassifier(
        maxIter=rounds, maxDepth=max_depth, stepSize=0.2, maxBins=128, seed=0
    )
    trees = classifier.setWeightCol("weight").fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="raw", predictionCol="calibrated", weightCol="weight"
    )
    return ToxicityModel(
        base_rate, lexicon, trees, isotonic.fit(_with_tree_score(calibration_df, trees))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` with each row's toxicity probability, based only on its full text.

    Null text is scored as empty, and text length is unlimited. Rows with a null or duplicate
    ``doc_id`` are scored normally, extra columns are ignored, and empty input produces empty output.
    """
    if model.trees is None:
        return docs.select(doc_id(), F.lit(model.rate).alias("score"))
    lexicon = model.lexicon

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], lexicon.vectors(
            batch["text"], np.full(len(batch), FOLDS)
        )

    features_df = map_batches(
        docs.select(doc_id(), sanitised_text()),
        extract_features,
        "doc_id long, features array<double>",
    ).withColumn("features", array_to_vector(F.col("features")))
    scored_df = model.calibration.transform(_with_tree_score(features_df, model.trees))
    score = (1 - _TIE_BREAK) * F.col("calibrated") + _TIE_BREAK * F.col("raw")
    return scored_df.select("doc_id", score.alias("score"))
