"""Machine learning queries over documents, histories and loan outcomes."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.anomalies import compute_activity_signals, rank_anomalies
from riskweave.operators.evaluation import filter_settled_loans
from riskweave.operators.events import union_sides
from riskweave.operators.nearest import find_nearest_loans
from riskweave.operators.scoring import document_vectors
from riskweave.plans import training
from riskweave.plans.common import load_events
from riskweave.sources.inputs import Inputs
from riskweave.sources.tables import Target


def train_token_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new default-risk classifier on token vectors and score every settled loan."""
    return training.train_token_classifier(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def train_signature_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a default-risk scorecard on the five signature digits and score every settled loan."""
    inputs = Inputs.in_folder(spark, data_dir)
    return training.train_signature_scorecard(inputs, Target.scratch(spark))


def train_history_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a default-risk model on event histories and score every settled loan."""
    return training.train_history_model(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each document's score to a default probability using observed outcomes."""
    return training.calibrate_scores(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def segment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight behaviour segments, with its centroid distance."""
    return training.segment_documents(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def learn_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train unsupervised embeddings for all observed tokens, with no minimum frequency."""
    return training.learn_token_vectors(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def similar_past_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five of each document's nearest neighbours among documents with known loan outcomes."""
    inputs = Inputs.in_folder(spark, data_dir)
    vectors = document_vectors(inputs["token_documents"], inputs["token_vectors"])
    return find_nearest_loans(vectors, filter_settled_loans(inputs["loan_outcomes"]))


def unusual_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all IDs and mobiles by activity anomaly score for the fraud review queue."""
    inputs = Inputs.in_folder(spark, data_dir)
    return rank_anomalies(
        compute_activity_signals(union_sides(lambda side: load_events(inputs, side)))
    )
