"""Term frequency, token weighting and token ranking for documents.

A document is a row with a ``sentence`` column. ``keys`` are the columns that identify it, and may
include additional pass-through columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.sentences import feature_tokens
from riskweave.operators.dictionaries import NORM_PLACES
from riskweave.operators.skew import split_join
from riskweave.session import shuffle_partitions

DOCUMENT_KEY = ("doc_id",)
TOP_TOKENS = 20


def term_frequencies(
    documents: DataFrame, keys: Sequence[str] = DOCUMENT_KEY, keep_empty: bool = False
) -> DataFrame:
    """Return one row per document and distinct ``token``, with its occurrence count as ``tf``.

    With ``keep_empty``, a document without tokens yields one row with a null token. Documents are
    repartitioned before the explode, since sentences are much cheaper to shuffle than exploded
    tokens. All downstream per-document steps reuse that partitioning.
    """
    explode = F.explode_outer if keep_empty else F.explode
    return (
        documents.repartition(shuffle_partitions(documents.sparkSession), *keys)
        .select(*keys, explode(feature_tokens("sentence")).alias("token"))
        .groupBy(*keys, "token")
        .agg(F.count("*").alias("tf"))
    )


def with_norms(tokens: DataFrame, norms: DataFrame) -> DataFrame:
    """Add each token's rounded ``norm``, defaulting to 0 for tokens missing from the norm file."""
    rounded_norms = norms.select("token", F.round("norm", NORM_PLACES).alias("norm"))
    return split_join(tokens, rounded_norms, ["token"], "left").fillna({"norm": 0.0})


def token_weights(frequencies: DataFrame, norms: DataFrame) -> DataFrame:
    """Add ``norm`` and ``weight = norm * sqrt(tf)`` to term frequencies."""
    weight = F.round(F.col("norm") * F.sqrt("tf"), NORM_PLACES)
    return with_norms(frequencies, norms).withColumn("weight", weight)


def rank_tokens(
    weights: DataFrame, rank_by: str = "norm", keys: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Rank each document's tokens from 1 by descending ``norm`` or ``weight``, then by token."""
    window = Window.partitionBy(*keys).orderBy(F.desc(rank_by), "token")
    return weights.withColumn("rank", F.row_number().over(window))


def top_tokens(
    weights: DataFrame,
    rank_by: str = "norm",
    keys: Sequence[str] = DOCUMENT_KEY,
    limit: int = TOP_TOKENS,
) -> DataFrame:
    """Return the top ``limit`` tokens of each document."""
    return rank_tokens(weights, rank_by, keys).where(F.col("rank") <= limit)
