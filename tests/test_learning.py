import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.learning.calibration import calibrated, fit_isotonic_curve
from riskweave.learning.history_features import HISTORY_FEATURES, with_history_features
from riskweave.learning.linear import LinearModel
from riskweave.learning.segments import assign_segments
from riskweave.learning.token_vectors import learn_vectors, vectors_from_parts
from riskweave.operators.scoring import document_vectors
from riskweave.plans import training
from riskweave.sources.inputs import Inputs, get_input_paths
from riskweave.sources.schemas import SCHEMAS
from tests.support import (
    DAY,
    NEW_YEAR,
    data_dir,
    event,
    make_df,
    id_events,
    epoch_to_datetime,
)


@pytest.fixture
def larger_inputs(spark):
    return Inputs.in_folder(spark, data_dir("sf0.01"))


def area_under_curve(rows, split: str) -> float:
    positives, negatives = (
        np.array([row.probability for row in rows if row[1:3] == (split, label)])
        for label in (True, False)
    )
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))


def test_token_classifier_generalises_without_label_leakage(
    spark, larger_inputs, folder_target
):
    rows = training.train_token_classifier(larger_inputs, folder_target).collect()
    metrics = (
        folder_target.table("token_model_quality")
        .read()
        .where("split = 'test'")
        .first()
    )
    assert area_under_curve(rows, "test") > 0.65
    errors = [
        (row.probability - row.defaulted) ** 2 for row in rows if row.split == "test"
    ]
    assert np.mean(errors) < 0.97 * np.var(
        [row.defaulted for row in rows if row.split == "test"]
    )
    assert metrics.auc == pytest.approx(area_under_curve(rows, "test"), abs=1e-3)
    for name in ("token_vectors", "class_weights"):
        assert folder_target.table(name).read().schema == SCHEMAS[name]

    flipped_df = larger_inputs["loan_outcomes"].withColumn(
        "defaulted", F.expr("defaulted != (year(applied_at) >= 2024)")
    )
    folder_target.save("flipped", flipped_df)
    locations = {
        **larger_inputs.locations,
        "loan_outcomes": folder_target.table("flipped").name,
    }
    rerun_rows = training.train_token_classifier(
        Inputs(spark, locations), folder_target
    ).collect()
    baseline = {row.doc_id: row.probability for row in rows}
    assert {row.doc_id: row.probability for row in rerun_rows} == pytest.approx(
        baseline, abs=1e-6
    )


def test_scorecard_matches_l2_regularised_logistic_regression(inputs, folder_target):
    rows = training.train_signature_scorecard(inputs, folder_target).collect()
    x = np.array(
        [[*map(float, row.signature or "00000"), not row.signature, 1] for row in rows]
    )
    y = np.array([row.defaulted for row in rows], float)
    train = np.array([row.split == "train" for row in rows])
    ridge = np.diag([0.01] * 6 + [0])
    weights = np.zeros(7)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x[train].T @ (p - y)[train] / train.sum() + ridge @ weights
        hessian = (x.T * p * (1 - p))[:, train] @ x[train] / train.sum() + ridge
        weights -= np.linalg.solve(hessian, gradient)
    assert [row.probability for row in rows] == pytest.approx(p, abs=1e-7)


def test_single_class_labels_leave_model_unfitted(spark):
    loans = make_df(spark, [(1, False), (2, False)], "x int, defaulted boolean")
    unfitted = LinearModel.from_table(
        LinearModel.fit(loans, ["x"], 0.1).to_table(spark)
    )
    actual = loans.select(
        unfitted.probability(), LinearModel.base_rate(loans).probability()
    ).first()
    assert tuple(actual) == (None, pytest.approx(1 / 6))


def test_history_model_ranks_loans_and_scores_new_applications(
    spark, larger_inputs, folder_target
):
    rows = training.train_history_model(larger_inputs, folder_target).collect()
    train = [row for row in rows if row.split == "train"]
    assert abs(np.mean([row.probability - row.defaulted for row in train])) < 0.001
    assert min(area_under_curve(rows, "train"), area_under_curve(rows, "test")) > 0.62

    scoring_inputs = Inputs(spark, get_input_paths(data_dir("sf0.001")))
    scores = training.apply_history_model(scoring_inputs, folder_target).collect()
    assert scores and all(0 < row.probability < 1 for row in scores)


def test_history_features_exclude_events_at_or_after_cutoff(spark):
    def make_history(mobile):
        return [
            event(NEW_YEAR - DAY, eventtype="Loan", idnumber="x", accountmobile=mobile)
        ]

    future_events = [
        event(NEW_YEAR + n, eventtype="Loan", idnumber="y", accountmobile="3")
        for n in (0, 1)
    ]
    by_id = id_events(spark, A=make_history("1"), B=make_history("2") + future_events)
    by_mobile = id_events(
        spark,
        **{
            "1": make_history("1"),
            "2": make_history("2") + future_events,
            "3": make_history("3"),
        },
    )
    cutoff_rows = [(key, epoch_to_datetime(NEW_YEAR)) for key in ("A", "B", "C", None)]
    cutoffs_df = make_df(spark, cutoff_rows, "id string, cutoff timestamp_ntz")
    actual = with_history_features(cutoffs_df, by_id, by_mobile).collect()
    features = {row.id: [row[name] for name in HISTORY_FEATURES] for row in actual}
    assert features["A"] == features["B"] != features["C"] == features[None]
    assert {row.cutoff for row in actual} == {epoch_to_datetime(NEW_YEAR)}


def test_isotonic_curve_pools_adjacent_violators_into_step_function(spark):
    loans = [
        (0.1, False),
        (0.2, True),
        (0.3, False),
        (0.3, False),
        (0.29, True),
        (0.7, True),
    ]
    curve = fit_isotonic_curve(make_df(spark, loans, "score double, defaulted boolean"))
    expected = {
        0.0: 0.0,
        0.199: 0.0,
        0.2: 0.5,
        0.29: 0.5,
        0.699: 0.5,
        0.7: 1.0,
        1.0: 1.0,
    }
    scores = make_df(spark, zip(expected), "score double")
    assert dict(scores.withColumn("p", calibrated(curve)).collect()) == pytest.approx(
        expected
    )
    assert scores.select(calibrated(curve.limit(0))).first()[0] is None


def test_calibration_matches_isotonic_regression(inputs, folder_target):
    scored_df = training.calibrate_scores(inputs, folder_target).join(
        inputs["loan_outcomes"], "doc_id"
    )
    train = scored_df.where(
        "year(applied_at) < 2024 AND defaulted IS NOT NULL"
    ).collect()
    scores, outcomes = np.array([(row.score, row.defaulted) for row in train]).T
    thresholds = np.unique(scores)
    rates = {
        (low, high): outcomes[(scores >= low) & (scores <= high)].mean()
        for low in thresholds
        for high in thresholds[thresholds >= low]
    }
    for row in train:
        lows, highs = (
            thresholds[thresholds <= row.score],
            thresholds[thresholds >= row.score],
        )
        expected = max(min(rates[low, high] for high in highs) for low in lows)
        assert row.probability == pytest.approx(expected)


def test_segments_are_compact_and_report_centroid_distances(inputs, folder_target):
    vectors = document_vectors(inputs["token_documents"], inputs["token_vectors"])
    assignments = training.segment_documents(inputs, folder_target)
    rows = assignments.join(vectors, "doc_id", "full").collect()
    points = np.array([row.vector for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.8 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


def test_segments_converge_when_centroids_move_slowly(spark):
    coords = np.arange(1_500.0) ** 0.5
    points = [(n, [coord] * 16) for n, coord in enumerate(coords.tolist())]
    assignments = assign_segments(
        make_df(spark, points, "doc_id long, vector array<double>")
    )
    segments = np.array(
        [row.segment for row in assignments.orderBy("doc_id").collect()]
    )
    centroids = np.bincount(segments, coords) / np.bincount(segments)
    assert (np.abs(coords[:, None] - centroids).argmin(axis=1) == segments).all()


def test_eight_distinct_vectors_yield_eight_segments_despite_skew(spark):
    points = [[10.0**-n] * 16 for n in range(8)] + [[1.0] * 16] * 500
    assignments = assign_segments(
        make_df(spark, enumerate(points), "doc_id long, vector array<double>")
    )
    assert {row.segment for row in assignments.collect()} == set(range(8))


def test_learned_vectors_separate_topics_and_embed_unseen_tokens(spark):
    rng = random.Random(0)
    topics = {f"T{t}": [f"w{t}x{n}_T{t}_1" for n in range(8)] for t in range(20)}
    samples = [rng.sample(tokens, 4) for tokens in topics.values() for _ in range(25)]
    sentences = [
        " ".join([*sample, "ID date"]) for sample in [*samples, ["rare", *topics["T0"]]]
    ]
    learned_df = learn_vectors(
        make_df(spark, enumerate([*sentences, None]), "token_documents")
    )
    unseen_df = vectors_from_parts(
        make_df(spark, [("new_T1_1",), ("alien",)], "token string"), learned_df
    )
    vectors = {
        row.token: np.array(row.embedding) / np.linalg.norm(row.embedding)
        for row in learned_df.collect() + unseen_df.collect()
    }

    def find_nearest(token):
        candidates = vectors.keys() - {token, "rare", "new_T1_1"}
        return max(
            candidates, key=lambda candidate: vectors[candidate] @ vectors[token]
        )

    assert all(
        find_nearest(token) in tokens for tokens in topics.values() for token in tokens
    )
    assert (
        find_nearest("rare") in topics["T0"]
        and find_nearest("new_T1_1") in topics["T1"]
    )
    assert "alien" not in vectors
