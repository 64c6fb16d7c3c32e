"""Queries for weighting tokens and for explaining and scoring token documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.sentences import split_body_tokens, feature_tokens
from riskweave.operators import dictionaries, reasons, tokens
from riskweave.plans import scoring
from riskweave.plans.common import build_explainer, build_model
from riskweave.sources.inputs import Inputs
from riskweave.sources.tables import Target


def _vocabulary(inputs: Inputs) -> DataFrame:
    """Return each distinct feature token with its document frequency in ``documents``."""
    token = F.explode(F.array_distinct(feature_tokens("sentence"))).alias("token")
    document_tokens = inputs["token_documents"].select(token)
    return document_tokens.groupBy("token").agg(F.count("*").alias("documents"))


def _norms(inputs: Inputs) -> DataFrame:
    return dictionaries.token_norms(inputs["norm_lines"])


def _weights(inputs: Inputs) -> DataFrame:
    return tokens.token_weights(
        tokens.term_frequencies(inputs["token_documents"]), _norms(inputs)
    )


def _decoded(inputs: Inputs, templates: reasons.ReasonTemplates) -> DataFrame:
    decoded = reasons.decode(_vocabulary(inputs), inputs["dictionary_lines"], templates)
    return decoded.select("token", "reason", "documents")


def load_token_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one norm per token from the norm file, reporting lines with an invalid number."""
    return scoring.load_norms(Inputs.in_folder(spark, data_dir), Target.scratch(spark))


def load_label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time-window, event and partner labels as one lookup table."""
    return dictionaries.labels(Inputs.in_folder(spark, data_dir)["dictionary_lines"])


def load_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event codes in file order, keeping blanks and duplicates."""
    return scoring.load_codes(Inputs.in_folder(spark, data_dir), Target.scratch(spark))


def event_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable label for every listed event code and its lowercase form."""
    return dictionaries.event_labels(
        Inputs.in_folder(spark, data_dir)["dictionary_lines"]
    )


def export_token_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new norm file from the model's vectors, then reload and return the norms."""
    return scoring.export_norms(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into tokens with their positions, excluding the trailing ID and date."""
    documents = Inputs.in_folder(spark, data_dir)["token_documents"]
    return documents.select(
        "doc_id", F.posexplode(split_body_tokens("sentence")).alias("place", "token")
    )


def drop_stop_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop tokens and return one row per occurrence of the remaining feature tokens."""
    documents = Inputs.in_folder(spark, data_dir)["token_documents"]
    return documents.select(
        "doc_id", F.explode(feature_tokens("sentence")).alias("token")
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in each document."""
    return tokens.term_frequencies(Inputs.in_folder(spark, data_dir)["token_documents"])


def attach_token_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join term frequencies to token norms, using 0 for tokens missing from the norm file."""
    inputs = Inputs.in_folder(spark, data_dir)
    return tokens.with_norms(
        tokens.term_frequencies(inputs["token_documents"]), _norms(inputs)
    )


def token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens with their term frequencies, norms, weights and ranks."""
    return tokens.rank_tokens(_weights(Inputs.in_folder(spark, data_dir)))


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top 20 tokens, from which its reasons are selected."""
    return tokens.top_tokens(_weights(Inputs.in_folder(spark, data_dir)))


def attach_token_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vocabulary token with its time-window, event and partner labels."""
    inputs = Inputs.in_folder(spark, data_dir)
    labelled = reasons.with_labels(_vocabulary(inputs), inputs["dictionary_lines"])
    return labelled.select("token", "window_label", "event_label", "partner_label")


def decode_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every vocabulary token into a human-readable reason."""
    return _decoded(Inputs.in_folder(spark, data_dir), reasons.STANDARD_TEMPLATES)


def decode_tenure_and_partner_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every vocabulary token, adding reasons for tenure and partner tokens."""
    return _decoded(Inputs.in_folder(spark, data_dir), reasons.EXTENDED_TEMPLATES)


def distinct_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reasons for each document's top tokens, keeping the best token rank."""
    inputs = Inputs.in_folder(spark, data_dir)
    return build_explainer(inputs).distinct_reasons(inputs["token_documents"])


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to four top reasons per document as an array."""
    inputs = Inputs.in_folder(spark, data_dir)
    return build_explainer(inputs).reason_lists(inputs["token_documents"])


def explain_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four reasons, ranked by token norm."""
    return scoring.explain_documents(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def explain_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four reasons, ranked by weight to account for term frequency."""
    inputs = Inputs.in_folder(spark, data_dir)
    return build_explainer(inputs, "weight").explain(inputs["token_documents"])


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for every document using the supplied model."""
    inputs = Inputs.in_folder(spark, data_dir)
    model = scoring.load_model(inputs, Target.scratch(spark))
    return model.probabilities(inputs["token_documents"])


def token_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four tokens that most increase each document's default risk."""
    inputs = Inputs.in_folder(spark, data_dir)
    return build_model(inputs).contributions(inputs["token_documents"])


def score_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each document's applicant ID, date, risk score and top four reasons."""
    return scoring.score_and_explain(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def build_token_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a token document for each application."""
    return scoring.build_documents(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each application from raw history; save and return its risk and top four reasons."""
    return scoring.score_applications(
        Inputs.in_folder(spark, data_dir), Target.scratch(spark)
    )
