"""Frequent itemset mining for token combinations with unusually high default rates."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sentences import feature_tokens
from riskweave.operators.skew import split_join
from riskweave.session import shuffle_partitions
from riskweave.sources.scratch import materialize


def mine_risky_itemsets(
    loans: DataFrame,
    max_tokens: int = 3,
    min_loans: int = 5,
    min_support: float = 0.005,
    min_lift: float = 2,
) -> DataFrame:
    """Find all frequent itemsets of up to ``max_tokens`` tokens that reach ``min_lift``.

    ``loans`` has ``doc_id, sentence, defaulted``. The search is level-wise (Apriori). Default-rate
    lift can't be used for pruning, but the support and lift thresholds imply a minimum default
    count for an itemset and all its subsets, which can. Candidates are generated from defaulted
    loans only, and only those that reach this count are then counted across all loans.
    """
    tokens = F.sort_array(F.array_distinct(feature_tokens("sentence")))
    baskets = materialize(
        loans.groupBy(tokens.alias("basket")).agg(
            F.min("doc_id").alias("basket_id"),
            F.count("*").alias("loans"),
            F.count_if("defaulted").alias("defaults"),
        )
    )
    total_loans, total_defaults = (
        n or 0 for n in baskets.agg(*_loan_aggregates()).first()
    )
    min_support_count = max(
        min_loans, math.ceil(Fraction(str(min_support)) * total_loans)
    )
    min_default_rate = Fraction(str(min_lift)) * Fraction(
        total_defaults, max(total_loans, 1)
    )
    has_min_defaults = F.col("defaults") >= max(
        1, math.ceil(min_default_rate * min_support_count)
    )
    meets_thresholds = has_min_defaults & (F.col("loans") >= min_support_count)

    singletons = baskets.selectExpr("*", "'' AS stem", "explode(basket) AS token")
    levels = [materialize(_count_itemsets(singletons).where(meets_thresholds))]
    occurrences = _build_singleton_prefixes(singletons, levels[0])
    for size in range(2, max_tokens + 1):
        candidates = _count_itemsets(
            occurrences.where("defaults > 0").withColumn("token", F.explode("rest"))
        )
        occurrences = _extend_itemsets(
            occurrences, materialize(candidates.where(has_min_defaults))
        )
        levels.append(_count_itemsets(occurrences).where(meets_thresholds))
        if size < max_tokens:
            levels[-1] = materialize(levels[-1])
            frequent_occurrences = split_join(
                occurrences, levels[-1].select("stem", "token"), ["stem", "token"]
            )
            occurrences = _to_prefixes(frequent_occurrences)

    decimal_type = "decimal(18, 0)"
    has_min_lift = F.col("defaults").cast(
        decimal_type
    ) * min_default_rate.denominator >= (
        F.col("loans").cast(decimal_type) * min_default_rate.numerator
    )
    lift = F.try_divide(
        F.expr("defaults / loans"), F.lit(total_defaults / max(total_loans, 1))
    )
    risky_itemsets = reduce(DataFrame.unionByName, levels).where(has_min_lift)
    return risky_itemsets.select(
        F.concat("stem", "token").alias("tokens"),
        "loans",
        "defaults",
        lift.alias("lift"),
    )


def _loan_aggregates() -> list[Column]:
    return [F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults")]


def _count_itemsets(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("stem", "token").agg(*_loan_aggregates())


def _explode_tokens(occurrences: DataFrame, tokens_expr: str) -> DataFrame:
    """Explode a sorted array to one row per ``token``, with the following tokens as ``rest``."""
    token_arrays = occurrences.selectExpr(
        "stem", "loans", "defaults", f"{tokens_expr} AS tokens"
    )
    return token_arrays.selectExpr(
        "*", "posexplode(tokens) AS (place, token)"
    ).selectExpr(
        "stem",
        "token",
        "loans",
        "defaults",
        "slice(tokens, place + 2, size(tokens)) AS rest",
    )


def _to_prefixes(occurrences: DataFrame) -> DataFrame:
    """Convert each row's itemset into the prefix (``stem``) for the next level."""
    return occurrences.selectExpr(
        "concat(stem, token, ' ') AS stem", "loans", "defaults", "rest"
    )


def _build_singleton_prefixes(
    singletons: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Build prefixes from each basket's frequent tokens, repartitioning before the explode."""
    pruned_baskets = (
        split_join(singletons, frequent_tokens.select("token"), ["token"])
        .groupBy("basket_id", "stem", "loans", "defaults")
        .agg(F.sort_array(F.collect_list("token")).alias("basket"))
    )
    repartitioned = materialize(
        pruned_baskets.repartition(
            shuffle_partitions(singletons.sparkSession), "basket_id"
        )
    )
    return _to_prefixes(_explode_tokens(repartitioned, "basket"))


def _extend_itemsets(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row for each basket and each candidate itemset it contains."""
    extensions = candidates.groupBy("stem").agg(
        F.collect_list("token").alias("options")
    )
    return _explode_tokens(
        split_join(occurrences, extensions, ["stem"]), "array_intersect(rest, options)"
    )
