"""Train a bag-of-tokens loan default model in the format that the scoring operators expect.

With two labels, a token's vector reduces to one log-odds contribution (``pull``), and a document's
log odds is the mean of these. They are learned in two steps. First, each token part is
target-encoded (``effect``) as the excess default rate of the loans that contain it, shrunk towards
zero. A small logistic regression then learns a weight for each part type. The vocabulary stays in
a DataFrame throughout, so it can be of any size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.sentences import PARTS_PER_TOKEN, token_parts
from riskweave.functions.vectors import DIMENSIONS
from riskweave.learning.linear import LinearModel
from riskweave.operators.scoring import BAD, GOOD
from riskweave.operators.skew import split_join
from riskweave.operators.tokens import term_frequencies
from riskweave.sources.scratch import materialize

# The regression trains on out-of-fold effects; otherwise leakage would overweight rare parts.
FOLDS = 10

# Smoothing prior: this many pseudo-documents containing only that part, at the base default rate.
PRIOR_DOCUMENTS = 2
COEFFICIENT_PENALTY = 5e-6

_PART_COLUMNS = [f"part_{position}" for position in range(PARTS_PER_TOKEN)]


def train_token_model(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learn ``token_vectors`` and ``class_weights`` from rows of ``doc_id, sentence, defaulted``.

    All vectors are collinear. A vector's length is its token's absolute log-odds contribution, so
    it can serve as the token's norm. Cosine similarity is always 1 or -1, so use
    ``token_vectors.learn_vectors`` instead for similarity search or segmentation.
    """
    scale = DIMENSIONS**-0.5
    embedding = F.array_repeat(F.col("pull") * scale, DIMENSIONS).alias("embedding")
    labels = loans.sparkSession.range(1, numPartitions=1).selectExpr(
        f"stack(2, '{GOOD}', -0.5D, '{BAD}', 0.5D) AS (label, sign)"
    )
    weights = F.array_repeat(F.col("sign") * scale, DIMENSIONS).alias("weights")
    return _compute_token_log_odds(loans).select("token", embedding), labels.select(
        "label", weights
    )


def _compute_token_log_odds(loans: DataFrame) -> DataFrame:
    loan_keys = ["doc_id", "defaulted"]
    token_shares = materialize(
        term_frequencies(loans, loan_keys).select(
            *loan_keys,
            "token",
            (F.col("tf") / F.sum("tf").over(Window.partitionBy(*loan_keys))).alias(
                "share"
            ),
            F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"),
        )
    )
    effects = materialize(_compute_part_effects(token_shares))
    train_df = (
        split_join(token_shares, effects, ["token", "fold"])
        .groupBy(*loan_keys)
        .agg(
            *(
                F.expr(f"sum(share * parts[{i}].held_out) AS {c}")
                for i, c in enumerate(_PART_COLUMNS)
            )
        )
    )
    model = LinearModel.fit(
        train_df, _PART_COLUMNS, COEFFICIENT_PENALTY
    ) or LinearModel.base_rate(loans)
    return (
        effects.selectExpr(
            "token", *(f"parts[{i}].effect AS {c}" for i, c in enumerate(_PART_COLUMNS))
        )
        .groupBy("token")
        .agg(F.max(model.log_odds()).alias("pull"))
    )


def _compute_part_effects(token_shares: DataFrame) -> DataFrame:
    """Return ``parts`` per token and fold, with overall ``effect`` and out-of-fold ``held_out``."""
    base_rate = (
        token_shares.selectExpr("sum(share * int(defaulted)) / sum(share)").first()[0]
        or 0.0
    )
    excess = F.col("share") * (F.col("defaulted").cast("int") - base_rate)
    parts = materialize(
        token_shares.groupBy("token", "fold")
        .agg(F.sum("share").alias("mass"), F.sum(excess).alias("excess"))
        .select("*", F.posexplode(token_parts("token")).alias("place", "part"))
    )
    part_window = Window.partitionBy("part")
    total_excess = F.sum("excess").over(part_window)
    total_mass = F.sum("mass").over(part_window) + PRIOR_DOCUMENTS
    held_out = (total_excess - F.col("excess")) / (total_mass - F.col("mass"))
    part_effects = (
        parts.groupBy("part", "fold")
        .agg(F.sum("mass").alias("mass"), F.sum("excess").alias("excess"))
        .select(
            "part",
            "fold",
            (total_excess / total_mass).alias("effect"),
            held_out.alias("held_out"),
        )
    )
    return (
        split_join(parts, part_effects, ["part", "fold"])
        .groupBy("token", "fold")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "effect", "held_out"))).alias(
                "parts"
            )
        )
    )
