"""Tests for toxicity scoring. All insults are synthetic test data."""

import random
import re
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import IsotonicRegression

from riskweave.llm import corpus
from riskweave.llm.toxicity import (
    FOLDS,
    INSULTS,
    SECOND_PERSON,
    TIERS,
    Lexicon,
    _hash_terms,
    score_toxicity,
    train_toxicity_model,
)
from riskweave.session import setting
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_words, random_text
from tests.support import assert_same_rows, make_df

LABEL_COLUMNS = "doc_id long, toxic int"
SLURS = ["grobnik", "Zwurst!", "плохиш", "idiot"]


def labelled_texts(rng, count):
    for _ in range(count):
        words = random_words(rng, rng.randrange(10, 80))
        is_toxic = rng.random() < 0.25
        words += rng.choices(SLURS, k=rng.randint(1, 3)) if is_toxic else []
        yield " ".join(rng.sample(words, len(words))), int(is_toxic)


def reference_isotonic_fit(rows):
    """Return the isotonic fit at each score, using the max-min formula over weighted means."""
    scores, labels, weights = np.array(rows).T
    unique_scores = np.unique(scores)

    def weighted_mean(low, high):
        in_range = (scores >= low) & (scores <= high)
        return np.average(labels[in_range], weights=weights[in_range])

    return {
        score: max(
            min(weighted_mean(low, high) for high in unique_scores[n:])
            for low in unique_scores[: n + 1]
        )
        for n, score in enumerate(unique_scores.tolist())
    }


def reference_features(text, word_weights, stem_weights):
    encoded = text.encode()
    words = re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", text.lower())
    words = [word.translate(str.maketrans("013457", "oieast")) for word in words]
    plain_punctuation = re.escape("".join(set(string.punctuation) - set("*@$#!?")))
    style_patterns = {
        "capitals": "[A-Z]",
        "shouts": "[!?]",
        "punctuation": f"[{plain_punctuation}]",
        "masked": "(?<=[A-Za-z])[0-9*@$#](?=[A-Za-z])",
        "stretched": r"([A-Za-z])(?=\1\1)",
    }
    features = {
        k: len(re.findall(v.encode(), encoded)) / (len(encoded) + 1)
        for k, v in style_patterns.items()
    }
    weights = {
        "words": [word_weights.get(word, 0) for word in words],
        "stems": [stem_weights.get(word.encode()[:6], 0) for word in words],
    }
    pronoun_positions = [
        i for i, word in enumerate(words) if word in SECOND_PERSON.split()
    ]
    insult_positions = {i for i, word in enumerate(words) if word in INSULTS.split()}
    toxic_positions = insult_positions | {
        i for values in weights.values() for i, w in enumerate(values) if w >= 0.5
    }
    targeted_count = sum(
        any(abs(i - j) <= 4 for j in pronoun_positions) for i in toxic_positions
    )
    counts = {
        "insults": len(insult_positions),
        "pronouns": len(pronoun_positions),
        "aimed": targeted_count,
    }
    for name, values in weights.items():
        counts |= {
            f"{name}_from_{tier}": sum(w >= tier for w in values) for tier in TIERS
        }
        features[f"surest_of_{name}"] = max(values, default=0)
        features[f"weight_of_{name}"] = sum(w**4 for w in values)
    length = max(len(words), 1)
    densities = {f"density_of_{name}": count / length for name, count in counts.items()}
    return features | counts | densities | {"length": length}


def test_features_match_reference_implementation():
    rng = random.Random(0)
    words = {"grobnik": 0.9, "zwurst": 0.4, "ka": 0.2}
    stems = {b"grobni": 0.5, b"katoni": 0.8}
    fragments = [
        *SLURS,
        *"You tú gr0bn1kov katonima ka sh*t loooser 1d10t ?! ,; é".split(),
        *" " * 12,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    hashes = [
        _hash_terms(pa.array(list(words)))[0],
        _hash_terms(pa.array(list(stems), pa.string()))[1],
    ]
    weights = np.tile([*words.values(), *stems.values()], (FOLDS + 1, 1))
    lexicon = Lexicon(
        pd.Index(np.concatenate([term_hashes.values for term_hashes in hashes])),
        weights,
    )
    features = lexicon.features(pa.array(texts), np.full(len(texts), FOLDS))
    for n, text in enumerate(texts):
        actual = {name: values[n] for name, values in features.items()}
        assert actual == pytest.approx(reference_features(text, words, stems))


def test_classifies_heavily_duplicated_texts_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    texts = [random_text(rng, 20) + " you grobnik" * (n % 2) for n in range(20)]
    docs_df = documents(spark, [(n, texts[n % 20]) for n in range(4_000)])
    labels_df = make_df(spark, [(n, n % 2) for n in range(4_000)], LABEL_COLUMNS)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        model = train_toxicity_model(docs_df, labels_df, max_examples=20, rounds=2)
    scores = score_toxicity(documents(spark, enumerate(texts)), model).collect()
    assert all(abs(score - n % 2) < 0.1 for n, score in scores)


def test_scores_held_out_texts_with_learned_lexicon(spark, monkeypatch):
    calibration_rows = []
    original_fit = IsotonicRegression.fit

    def spy_fit(estimator, df):
        calibration_rows.extend(df.select("raw", "label", "weight").collect())
        return original_fit(estimator, df)

    monkeypatch.setattr(IsotonicRegression, "fit", spy_fit)
    rng = random.Random(0)
    training = list(labelled_texts(rng, 600))
    training += [("harmless words in a much copied text by an idiot", 1)] * 200
    docs = [(n, text) for n, (text, _) in enumerate(training)] + EDGE_CASE_ROWS
    labels = [(n, label) for n, (_, label) in enumerate(training)]
    labels += [
        (9001, 0),
        (9002, None),
        (9007, 0),
        (9007, 0),
        (None, 1),
        (9004, 7),
        (-1, 1),
    ]
    model = train_toxicity_model(
        documents(spark, docs),
        make_df(spark, labels, LABEL_COLUMNS),
        max_examples=700,
        rounds=4,
    )

    held_out = list(labelled_texts(rng, 300))
    held_out += [
        ("harmless words much copied", 0),
        (random_text(rng, 90_000), 0),
        ("ka gr0bn1k ti", 1),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(held_out)] + EDGE_CASE_ROWS
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    errors = [abs(scores_by_id[n] - label) for n, (_, label) in enumerate(held_out)]
    assert np.mean(errors) < 0.03 and max(errors[-3:]) < 0.3
    assert scores_by_id[9001] == scores_by_id[9002] < 0.3
    expected_curve = reference_isotonic_fit(calibration_rows)
    assert {
        raw: model.calibration.predict(raw) for raw in expected_curve
    } == pytest.approx(expected_curve)


@pytest.mark.parametrize(
    "feature, marked, plain",
    [
        ("aimed", "you are such an idiot", "you know that I once met an idiot"),
        ("insults", "an 1d10t", "an idiom"),
        ("capitals", "GO AWAY", "go away"),
        ("shouts", "go away!?", "go away."),
        ("masked", "sh*t", "sh *t"),
        ("stretched", "looooser", "looser"),
    ],
)
def test_feature_is_nonzero_only_for_matching_text(feature, marked, plain):
    empty_lexicon = Lexicon(pd.Index([], dtype="int64"), np.zeros((FOLDS + 1, 0)))
    values = empty_lexicon.features(
        pa.array([marked, plain, "you", ""]), np.full(4, FOLDS)
    )[feature]
    assert values[0] > 0 and not values[1:].any()


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1)], 1.0)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, "word"), (2, None)])
    model = train_toxicity_model(docs_df, make_df(spark, labels, LABEL_COLUMNS))
    assert_same_rows(score_toxicity(docs_df, model), [(1, score), (2, score)])
    assert score_toxicity(documents(spark, []), model).isEmpty()
