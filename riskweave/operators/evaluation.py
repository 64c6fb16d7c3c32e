"""Metrics for how well scores and signatures predict loan defaults. All metrics are exact."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.sentences import feature_tokens
from riskweave.functions.times import month_start, format_month
from riskweave.operators.scoring import TokenModel
from riskweave.operators.signatures import with_signature
from riskweave.operators.skew import split_join, with_global_position
from riskweave.sources.scratch import materialize

SCORE_PLACES = 6
RISK_BANDS = 10

_LOAN_COUNT_EXPR = "count(*) AS loans"
_DEFAULT_COUNT_EXPR = "count_if(defaulted) AS defaults"


def filter_settled_loans(outcomes: DataFrame) -> DataFrame:
    """Return the loans whose outcome is known."""
    return outcomes.where(F.col("defaulted").isNotNull())


def get_dated_loans(outcomes: DataFrame) -> DataFrame:
    """Return ``doc_id, id, cutoff, defaulted`` for settled loans with an application time."""
    dated_loans = filter_settled_loans(outcomes).where(F.col("applied_at").isNotNull())
    return dated_loans.select(
        "doc_id", "id", F.col("applied_at").alias("cutoff"), "defaulted"
    )


def scored_loans(
    documents: DataFrame, outcomes: DataFrame, model: TokenModel
) -> DataFrame:
    """Return settled loans that have a document, with the document's rounded risk as ``score``."""
    scores = model.risk(documents).select(
        "doc_id", F.round("risk", SCORE_PLACES).alias("score")
    )
    return scores.join(filter_settled_loans(outcomes), "doc_id")


def compute_auc_ks(
    loans: DataFrame, group_col: str, score_col: str = "score"
) -> DataFrame:
    """Compute the ROC AUC and the Kolmogorov-Smirnov statistic per group.

    Both are null if the group has only one outcome class. Loans are first aggregated by score,
    which has at most 1,000,001 values at six decimal places, so window partitions stay bounded.
    """
    group_window = Window.partitionBy(group_col)
    running_window = group_window.orderBy("score")
    score_distribution = (
        loans.groupBy(group_col, F.round(score_col, SCORE_PLACES).alias("score"))
        .agg(
            F.expr("count_if(defaulted) AS bad"),
            F.expr("count_if(NOT defaulted) AS good"),
        )
        .withColumns(
            {
                "good_so_far": F.sum("good").over(running_window),
                "good_share": F.try_divide(
                    F.sum("good").over(running_window), F.sum("good").over(group_window)
                ),
                "bad_share": F.try_divide(
                    F.sum("bad").over(running_window), F.sum("bad").over(group_window)
                ),
            }
        )
    )
    return score_distribution.groupBy(group_col).agg(
        F.expr("sum(bad + good) AS loans"),
        F.expr("sum(bad) AS defaults"),
        F.expr(
            "try_divide(sum(bad * (good_so_far - good / 2)), 1D * sum(bad) * sum(good)) AS auc"
        ),
        F.expr("max(abs(bad_share - good_share)) AS ks"),
    )


def compute_auc_ks_by_period(loans: DataFrame) -> DataFrame:
    """Compute AUC and KS for each application month, and over all loans as the period ``all``."""
    periods = F.array_compact(F.array(F.lit("all"), format_month("applied_at")))
    return compute_auc_ks(loans.withColumn("period", F.explode(periods)), "period")


def gains(loans: DataFrame) -> DataFrame:
    """Compute the cumulative share of defaults (``caught``) by score decile, riskiest first."""
    loans = materialize(loans.select("doc_id", "score", "defaulted"))
    total_loans, total_defaults = loans.selectExpr(
        _LOAN_COUNT_EXPR, _DEFAULT_COUNT_EXPR
    ).first()
    deciles = (
        with_global_position(loans, [F.desc("score"), "doc_id"])
        .groupBy(
            F.expr(f"int(10 * position DIV {max(total_loans, 1)}) + 1").alias("decile")
        )
        .agg(
            F.expr(_LOAN_COUNT_EXPR),
            F.expr(_DEFAULT_COUNT_EXPR),
            F.min("score").alias("min_score"),
        )
        .withColumn("default_rate", F.expr("defaults / loans"))
    )
    capture_rates = (
        deciles.selectExpr("explode(sequence(decile, 10)) AS decile", "defaults")
        .groupBy("decile")
        .agg(F.try_divide(F.sum("defaults"), F.lit(total_defaults)).alias("caught"))
    )
    return deciles.join(capture_rates, "decile")


def signature_default_rates(outcomes: DataFrame, id_events: DataFrame) -> DataFrame:
    """Compute the default rate and its ``lift`` over the average by application-time signature."""
    loans = get_dated_loans(outcomes)
    base_rate = loans.selectExpr("avg(int(defaulted))").first()[0] or 0.0
    return (
        with_signature(loans, "id", id_events)
        .fillna({"signature": "none"})
        .groupBy("signature")
        .agg(F.expr(_LOAN_COUNT_EXPR), F.expr(_DEFAULT_COUNT_EXPR))
        .withColumn("default_rate", F.expr("defaults / loans"))
        .withColumn("lift", F.try_divide("default_rate", F.lit(base_rate)))
    )


def information_values(documents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the weight of evidence per feature bucket and the information value per feature.

    A token's numeric suffix is its bucket (-1 if absent) and the rest is its feature. A settled
    loan is counted in its highest bucket of each feature, or in the null bucket if it lacks the
    feature. Null bucket counts are derived from the totals to avoid a loan-feature cross join.
    """
    loans = materialize(
        documents.join(filter_settled_loans(outcomes), "doc_id").select(
            "doc_id", "sentence", "defaulted"
        )
    )
    total_loans, total_defaults = loans.selectExpr(
        _LOAN_COUNT_EXPR, _DEFAULT_COUNT_EXPR
    ).first()
    suffix_pattern = r"_([0-9]{1,9})\z"
    bucket = F.coalesce(
        F.regexp_extract("token", suffix_pattern, 1).try_cast("int"), F.lit(-1)
    )
    bucket_counts = materialize(
        loans.select(
            "doc_id", "defaulted", F.explode(feature_tokens("sentence")).alias("token")
        )
        .groupBy(
            "doc_id",
            "defaulted",
            F.regexp_replace("token", suffix_pattern, "").alias("feature"),
        )
        .agg(F.max(bucket).alias("bucket"))
        .groupBy("feature", "bucket")
        .agg(F.expr(_LOAN_COUNT_EXPR), F.expr(_DEFAULT_COUNT_EXPR))
    )
    missing_counts = bucket_counts.groupBy("feature").agg(
        (total_loans - F.sum("loans")).alias("loans"),
        (total_defaults - F.sum("defaults")).alias("defaults"),
    )
    buckets = bucket_counts.unionByName(
        missing_counts.where("loans > 0"), allowMissingColumns=True
    ).withColumns(
        {"bad": F.expr("defaults + 0.5D"), "good": F.expr("loans - defaults + 0.5D")}
    )
    # The good and bad shares each sum to 1, so the overall odds cancel in the information value.
    feature_stats = buckets.groupBy("feature").agg(
        F.expr("ln(sum(good) / sum(bad)) AS overall"),
        F.expr(
            "sum(good * ln(good / bad)) / sum(good) - sum(bad * ln(good / bad)) / sum(bad)"
        ).alias("information_value"),
    )
    return split_join(buckets, feature_stats, ["feature"]).selectExpr(
        *bucket_counts.columns, "ln(good / bad) - overall AS woe", "information_value"
    )


def default_vintages(
    outcomes: DataFrame, risks: DataFrame, report_month: date
) -> DataFrame:
    """Return ``vintage, band, age, loans, defaults, default_rate`` as of the report month's end.

    A loan's vintage is its application month, and its band is the 0.1-wide bin of its ``risk``, or
    null if unscored. Open loans are included. ``defaults`` is the cumulative count observed by each
    ``age``, in calendar months up to the report month. Loans are first aggregated by age at
    default, so later steps scale with the number of months rather than loans.
    """

    def get_age_in_months(as_of: Column) -> Column:
        return F.months_between(month_start(as_of), "month").cast("int")

    band = F.least(F.floor(F.col("risk") * RISK_BANDS), F.lit(RISK_BANDS - 1)).cast(
        "int"
    )
    max_age = get_age_in_months(F.lit(report_month))
    observed_age = get_age_in_months(F.col("observed_at"))
    age_at_default = F.when(
        F.col("defaulted") & (observed_age <= max_age),
        F.greatest(observed_age, F.lit(0)),
    )
    loan_counts = (
        outcomes.withColumn("month", month_start("applied_at"))
        .where(max_age >= 0)
        .join(risks, "doc_id", "left")
        .withColumns({"band": F.when(F.isnotnull("risk"), band), "age": age_at_default})
        .groupBy("month", "band", "age")
        .count()
    )
    defaults_by_age = (
        "map_from_entries(collect_list((age, count)) FILTER (WHERE age IS NOT NULL))"
    )
    running_window = Window.partitionBy("month", "band").orderBy("age")
    return (
        loan_counts.groupBy("month", "band")
        .agg(F.sum("count").alias("loans"), F.expr(defaults_by_age).alias("by_age"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), max_age)))
        .withColumn(
            "defaults", F.sum(F.expr("coalesce(by_age[age], 0)")).over(running_window)
        )
        .select(
            format_month("month").alias("vintage"), "band", "age", "loans", "defaults"
        )
        .withColumn("default_rate", F.expr("defaults / loans"))
    )
