"""Evaluation and monitoring reports for the model, reason codes and signatures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import evaluation, monitoring, partners
from riskweave.operators.itemsets import mine_risky_itemsets
from riskweave.plans.common import (
    load_cutoffs,
    load_events,
    build_explainer,
    build_model,
)
from riskweave.sources.inputs import Inputs


def _scored_loans(inputs: Inputs) -> DataFrame:
    documents = inputs["token_documents"]
    outcomes = inputs["loan_outcomes"]
    return evaluation.scored_loans(documents, outcomes, build_model(inputs))


def _monthly_risks(inputs: Inputs) -> DataFrame:
    return monitoring.monthly_risks(inputs["token_documents"], build_model(inputs))


def reason_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each reason code is assigned and how often it ranks first, by month."""
    inputs = Inputs.in_folder(spark, data_dir)
    return monitoring.reason_frequencies(
        inputs["token_documents"], build_explainer(inputs)
    )


def token_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens not covered by the norm file, the model or the reason rules, by month."""
    inputs = Inputs.in_folder(spark, data_dir)
    return monitoring.token_coverage(
        inputs["token_documents"], build_explainer(inputs), inputs["token_vectors"]
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of monthly scores against the first month."""
    return monitoring.score_drift(_monthly_risks(Inputs.in_folder(spark, data_dir)))


def score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk thresholds that achieve target approval rates, by month."""
    return monitoring.compute_approval_thresholds(
        _monthly_risks(Inputs.in_folder(spark, data_dir))
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's AUC and KS statistic on settled loans, overall and by month."""
    return evaluation.compute_auc_ks_by_period(
        _scored_loans(Inputs.in_folder(spark, data_dir))
    )


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gains table: the cumulative share of defaults captured, riskiest decile first."""
    return evaluation.gains(_scored_loans(Inputs.in_folder(spark, data_dir)))


def signature_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by the borrower's signature at application time."""
    inputs = Inputs.in_folder(spark, data_dir)
    return evaluation.signature_default_rates(
        inputs["loan_outcomes"], load_events(inputs, "id")
    )


def default_vintages(
    spark: SparkSession, data_dir: str, report_month: date = date(2024, 6, 1)
) -> DataFrame:
    """Compute cumulative default rates by loan age for each monthly vintage and risk band."""
    inputs = Inputs.in_folder(spark, data_dir)
    risks = build_model(inputs).risk(inputs["token_documents"])
    return evaluation.default_vintages(inputs["loan_outcomes"], risks, report_month)


def partner_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications whose signature changes or is lost when each partner is excluded."""
    inputs = Inputs.in_folder(spark, data_dir)
    return partners.partner_contributions(load_cutoffs(inputs), inputs["id_histories"])


def feature_information_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence (WoE) per bucket and information value (IV) per feature."""
    inputs = Inputs.in_folder(spark, data_dir)
    return evaluation.information_values(
        inputs["token_documents"], inputs["loan_outcomes"]
    )


def risky_token_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of up to three tokens with at least twice the overall default rate."""
    inputs = Inputs.in_folder(spark, data_dir)
    loans = evaluation.filter_settled_loans(inputs["loan_outcomes"]).join(
        inputs["token_documents"], "doc_id"
    )
    return mine_risky_itemsets(loans)
