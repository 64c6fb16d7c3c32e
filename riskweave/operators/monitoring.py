"""Monthly monitoring reports on scores and reasons that do not require loan outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sentences import UNKNOWN_MONTH, document_month, feature_tokens
from riskweave.functions.vectors import constant
from riskweave.operators.reasons import Explainer, decode
from riskweave.operators.scoring import TokenModel, filter_valid_vectors
from riskweave.operators.skew import split_join
from riskweave.sources.scratch import materialize

DRIFT_BANDS = 10

_DOCUMENT_MONTH_KEY = ("doc_id", "month")


def _with_month(documents: DataFrame) -> DataFrame:
    return documents.withColumn("month", document_month("sentence"))


def monthly_risks(documents: DataFrame, model: TokenModel) -> DataFrame:
    """Return each document's ``month`` and ``risk`` score."""
    return model.risk(_with_month(documents), _DOCUMENT_MONTH_KEY)


def reason_frequencies(documents: DataFrame, explainer: Explainer) -> DataFrame:
    """Count documents per month and reason, including how many rank that reason first."""
    dated_documents = _with_month(documents)
    reason_counts = (
        explainer.reason_lists(dated_documents, _DOCUMENT_MONTH_KEY)
        .select("month", F.posexplode("reasons").alias("slot", "reason"))
        .groupBy("month", "reason")
        .agg(
            F.count("*").alias("documents"), F.expr("count_if(slot = 0) AS first_slot")
        )
    )
    monthly_totals = dated_documents.groupBy("month").agg(
        F.count("*").alias("all_documents")
    )
    return split_join(reason_counts, monthly_totals, ["month"]).selectExpr(
        "month",
        "reason",
        "documents",
        "first_slot",
        "documents / all_documents AS share",
    )


def token_coverage(
    documents: DataFrame, explainer: Explainer, token_vectors: DataFrame
) -> DataFrame:
    """Count token occurrences that lack a norm, vector or reason, per month.

    Also counts the documents with fewer than ``explainer.slots`` reasons.
    """
    dated_documents = _with_month(documents)
    occurrences = (
        dated_documents.select(
            "month", F.explode(feature_tokens("sentence")).alias("token")
        )
        .groupBy("month", "token")
        .agg(F.count("*").alias("n"))
        .join(explainer.norms, "token", "left")
        .join(
            filter_valid_vectors(token_vectors).selectExpr("token", "true AS known"),
            "token",
            "left",
        )
    )
    missing_counts = (
        decode(occurrences, explainer.dictionary_lines, explainer.wording)
        .groupBy("month")
        .agg(
            F.expr("sum(n) AS tokens"),
            F.expr("sum(n) FILTER (WHERE norm IS NULL) AS no_norm"),
            F.expr("sum(n) FILTER (WHERE known IS NULL) AS no_vector"),
            F.expr("sum(n) FILTER (WHERE reason = '') AS no_reason"),
        )
    )
    incomplete_count = F.count_if(F.size("reasons") < explainer.slots)
    monthly_totals = (
        explainer.reason_lists(dated_documents, _DOCUMENT_MONTH_KEY)
        .groupBy("month")
        .agg(F.count("*").alias("documents"), incomplete_count.alias("short_documents"))
    )
    report = monthly_totals.join(missing_counts, "month", "left").fillna(0)
    return report.select(
        "month", "documents", *missing_counts.columns[1:], "short_documents"
    )


def score_drift(risks: DataFrame) -> DataFrame:
    """Compute each month's population stability index (``psi``) against the earliest month.

    Adds a pseudocount of 0.5 to each of the ten risk bands, so PSI is defined for empty bands.
    """
    band = F.least(F.floor(F.col("risk") * DRIFT_BANDS), F.lit(DRIFT_BANDS - 1))
    shares = (
        F.expr(f"(count_if(band = {i}) + 0.5D) / (count(*) + {DRIFT_BANDS / 2}D)")
        for i in range(DRIFT_BANDS)
    )
    monthly_stats = materialize(
        risks.where(F.col("month") != UNKNOWN_MONTH)
        .withColumn("band", band)
        .groupBy("month")
        .agg(
            F.count("*").alias("documents"),
            F.avg("risk").alias("mean_risk"),
            F.array(*shares).alias("shares"),
        )
    )
    baseline = constant(
        monthly_stats.agg(F.min_by("shares", "month")).first()[0] or [1]
    )
    terms = F.zip_with(
        "shares",
        baseline,
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return monthly_stats.select("month", "documents", "mean_risk", psi.alias("psi"))


def compute_approval_thresholds(
    risks: DataFrame, percents: Sequence[int] = (50, 70, 80, 90, 95)
) -> DataFrame:
    """Compute the monthly risk ``threshold`` for each target approval ``percent``.

    Thresholds are approximate percentiles, accurate to within 0.01% of documents.
    """
    thresholds = F.percentile_approx(
        "risk", [percent / 100 for percent in percents], 10_000
    )
    return (
        risks.groupBy("month")
        .agg(F.count("*").alias("documents"), thresholds.alias("threshold"))
        .withColumn("percent", F.lit(list(percents)))
        .select("month", "documents", F.inline(F.arrays_zip("percent", "threshold")))
        .select("month", "percent", "documents", "threshold")
    )
