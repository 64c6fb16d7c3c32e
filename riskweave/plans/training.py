"""Jobs that fit a model, save it as tables, and apply the saved model.

Loans applied for before ``first_test_day`` form the training set; the rest are held out for
evaluation.
"""

import logging

from pyspark.sql import DataFrame

from riskweave.learning.calibration import (
    calibrated,
    quantise_score,
    fit_isotonic_curve,
)
from riskweave.learning.history_features import (
    HISTORY_FEATURES,
    SCORECARD_FEATURES,
    with_history_features,
    with_scorecard_features,
)
from riskweave.learning.linear import (
    FIRST_TEST_DAY,
    LinearModel,
    assign_train_test_split,
)
from riskweave.learning.segments import (
    assign_segments,
    compute_centroids,
    with_distance,
)
from riskweave.learning.token_classifier import train_token_model
from riskweave.learning.token_vectors import learn_vectors
from riskweave.operators.evaluation import get_dated_loans, compute_auc_ks
from riskweave.operators.scoring import TokenModel, document_vectors
from riskweave.operators.signatures import with_signature
from riskweave.plans.common import load_cutoffs, load_events, build_model
from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import materialize
from riskweave.sources.tables import Target

log = logging.getLogger(__name__)

COEFFICIENT_PENALTY = 0.005
HISTORY_MODEL_TABLE = "history_model"

_LOAN_COLUMNS = ("doc_id", "split", "defaulted")
_TRAIN_FILTER = "split = 'train'"


def _split_loans(inputs: Inputs, first_test_day: str) -> DataFrame:
    loans = get_dated_loans(inputs["loan_outcomes"])
    return loans.withColumn("split", assign_train_test_split("cutoff", first_test_day))


def _save_and_reload_model(
    target: Target, table_name: str, model: LinearModel
) -> LinearModel:
    return LinearModel.from_table(target.save(table_name, model.to_table(target.spark)))


def _save_and_evaluate(
    target: Target, model_name: str, predictions: DataFrame
) -> DataFrame:
    """Save predictions and per-split AUC and KS metrics, and log the test AUC."""
    saved = target.save(f"{model_name}_predictions", predictions)
    metrics = target.save(
        f"{model_name}_quality", compute_auc_ks(saved, "split", "probability")
    )
    if test_metrics := metrics.where("split = 'test'").first():
        log.info(
            "%s: ROC AUC %s on %d test loans",
            model_name,
            test_metrics.auc,
            test_metrics.loans,
        )
    return saved


def train_token_classifier(
    inputs: Inputs, target: Target, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Train and save a new token model, and return its ``probability`` for every loan."""
    loans = _split_loans(inputs, first_test_day).join(
        inputs["token_documents"], "doc_id"
    )
    vectors, weights = train_token_model(loans.where(_TRAIN_FILTER))
    model = TokenModel.load(
        target.save("token_vectors", vectors), target.save("class_weights", weights)
    )
    predictions = model.risk(loans, _LOAN_COLUMNS).selectExpr(
        *_LOAN_COLUMNS, "risk AS probability"
    )
    return _save_and_evaluate(target, "token_model", predictions)


def train_signature_scorecard(
    inputs: Inputs, target: Target, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Fit and save a scorecard on the signature digits, and return predictions for every loan."""
    loan_signatures = with_signature(
        _split_loans(inputs, first_test_day), "id", load_events(inputs, "id")
    )
    loans = materialize(with_scorecard_features(loan_signatures))
    # Scorecard coefficients are read directly, so use a tight tolerance to get every digit right.
    model = LinearModel.fit(
        loans.where(_TRAIN_FILTER),
        SCORECARD_FEATURES,
        COEFFICIENT_PENALTY,
        tolerance=1e-13,
    )
    probability = _save_and_reload_model(target, "scorecard", model).probability()
    return loans.select(*_LOAN_COLUMNS, "signature", probability.alias("probability"))


def _history_features(inputs: Inputs, df: DataFrame) -> DataFrame:
    return with_history_features(
        df, load_events(inputs, "id"), load_events(inputs, "mobile")
    )


def train_history_model(
    inputs: Inputs, target: Target, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Fit and save a default-risk model on event histories; return predictions for every loan."""
    loans = materialize(_history_features(inputs, _split_loans(inputs, first_test_day)))
    train_loans = loans.where(_TRAIN_FILTER)
    model = LinearModel.fit(train_loans, HISTORY_FEATURES, COEFFICIENT_PENALTY)
    model = model or LinearModel.base_rate(train_loans)
    probability = (
        _save_and_reload_model(target, HISTORY_MODEL_TABLE, model)
        .probability()
        .alias("probability")
    )
    return _save_and_evaluate(
        target, HISTORY_MODEL_TABLE, loans.select(*_LOAN_COLUMNS, probability)
    )


def apply_history_model(inputs: Inputs, target: Target) -> DataFrame:
    """Predict and save each application's default probability using the target's history model."""
    model = LinearModel.from_table(target.table(HISTORY_MODEL_TABLE).read())
    features = _history_features(inputs, load_cutoffs(inputs))
    scores = features.select("id", "cutoff", model.probability().alias("probability"))
    return target.save("history_scores", scores)


def calibrate_scores(
    inputs: Inputs, target: Target, first_test_day: str = FIRST_TEST_DAY
) -> DataFrame:
    """Fit and save a score-to-default-rate calibration curve, and apply it to every document."""
    risks = build_model(inputs).risk(inputs["token_documents"])
    scores = materialize(risks.select("doc_id", quantise_score().alias("score")))
    train_loans = (
        _split_loans(inputs, first_test_day).where(_TRAIN_FILTER).join(scores, "doc_id")
    )
    curve = target.save("calibration_curve", fit_isotonic_curve(train_loans))
    return scores.withColumn("probability", calibrated(curve))


def segment_documents(inputs: Inputs, target: Target) -> DataFrame:
    """Cluster documents into segments, save the centroids, and return each document's segment."""
    assignments = assign_segments(
        document_vectors(inputs["token_documents"], inputs["token_vectors"])
    )
    return with_distance(
        assignments, target.save("segment_centres", compute_centroids(assignments))
    )


def learn_token_vectors(inputs: Inputs, target: Target) -> DataFrame:
    """Train and save an unsupervised embedding for every token in the vocabulary."""
    return target.save(
        "learned_token_vectors", learn_vectors(inputs["token_documents"])
    )
