"""Token embeddings learned from unlabelled documents by reciprocal averaging.

A document's vector is the mean of its token vectors, and vice versa. Alternating the two steps
converges to the principal axes of co-occurrence (Hill, 1973) without generating token pairs, and
the vocabulary stays in a DataFrame. Embeddings are also smoothed across tokens that share parts,
which handles rare and out-of-vocabulary tokens.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sentences import feature_tokens, token_parts
from riskweave.functions.vectors import (
    DIMENSIONS,
    constant,
    dot,
    mean_vector,
    unit_vector,
    weighted_mean,
)
from riskweave.operators.skew import split_join
from riskweave.sources.scratch import materialize, materialize_with_aggregate

log = logging.getLogger(__name__)

# Weight of a token's part-based embedding, as an equivalent number of documents.
PART_WEIGHT = 100

_MIN_IMPROVEMENT = 0.005


def learn_vectors(documents: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return ``token, embedding, documents`` for each observed token, with unit-length embeddings.

    Convergence is measured by the mean cosine similarity between successive iterations, weighted
    by document frequency. Training stops when it is within ``tolerance`` of 1 or plateaus.
    """
    token = F.explode(F.array_distinct(feature_tokens("sentence"))).alias("token")
    doc_tokens = materialize(documents.repartition("doc_id").select("doc_id", token))
    init_expr = (
        f"transform(sequence(1, {DIMENSIONS}), axis -> hash(token, axis) / pow(2, 31))"
    )
    vocabulary = doc_tokens.groupBy("token").agg(F.count("*").alias("documents"))
    vectors = vocabulary.select(
        "token", unit_vector(F.expr(init_expr)).alias("embedding"), "documents"
    )
    if doc_tokens.isEmpty():
        return vectors
    prev_similarity, similarity = -2.0, -1.0
    while prev_similarity + _MIN_IMPROVEMENT < similarity < 1 - tolerance:
        prev_similarity = similarity
        doc_vectors = (
            split_join(doc_tokens, vectors, ["token"])
            .groupBy("doc_id")
            .agg(mean_vector("embedding").alias("place"))
        )
        token_means = materialize(
            split_join(doc_tokens, doc_vectors, ["doc_id"])
            .groupBy("token")
            .agg(
                mean_vector("place").alias("embedding"), F.count("*").alias("documents")
            )
        )
        # Normalise after whitening, or a few outlier documents would dominate entire axes.
        whitened = _whiten(materialize(_blend_with_part_vectors(token_means)))
        prev_vectors = vectors.selectExpr("token", "embedding AS before")
        updated_vectors, similarity = materialize_with_aggregate(
            whitened.withColumn("embedding", unit_vector("embedding")).join(
                prev_vectors, "token"
            ),
            F.sum(dot("embedding", "before") * F.col("documents")) / F.sum("documents"),
        )
        vectors = updated_vectors.drop("before")
        log.info("steadiness of the token vectors: %.3f", similarity)
    return vectors


def vectors_from_parts(tokens: DataFrame, vectors: DataFrame) -> DataFrame:
    """Infer an ``embedding`` for each distinct ``token`` sharing a part with a learned token."""
    part = F.explode(token_parts("token")).alias("part")
    part_vectors = (
        vectors.select(part, "embedding", "documents")
        .groupBy("part")
        .agg(weighted_mean("embedding", "documents").alias("embedding"))
    )
    matched_parts = split_join(tokens.select("token", part), part_vectors, ["part"])
    return matched_parts.groupBy("token").agg(
        mean_vector("embedding").alias("embedding")
    )


def _blend_with_part_vectors(vectors: DataFrame) -> DataFrame:
    inferred = vectors_from_parts(vectors, vectors).withColumnRenamed(
        "embedding", "borrowed"
    )
    blend_expr = (
        f"(a, b) -> (documents * a + {PART_WEIGHT} * b) / (documents + {PART_WEIGHT})"
    )
    return vectors.join(inferred, "token").selectExpr(
        "token",
        f"zip_with(embedding, borrowed, {blend_expr}) AS embedding",
        "documents",
    )


def _whiten(vectors: DataFrame) -> DataFrame:
    """Centre and decorrelate the embeddings so averaging doesn't collapse them onto one axis."""
    moments = (
        vectors.selectExpr(
            "documents", "embedding", "posexplode(embedding) AS (axis, x)"
        )
        .withColumn("products", F.expr("transform(embedding, y -> x * y)"))
        .groupBy("axis")
        .agg(
            F.expr("sum(x * documents) / sum(documents)"),
            weighted_mean("products", "documents"),
        )
    )
    _, mean, second_moment = map(np.array, zip(*sorted(moments.collect())))
    eigvals, eigvecs = np.linalg.eigh(second_moment - np.outer(mean, mean))
    # Zero out axes with negligible variance (e.g. in a tiny vocabulary) instead of amplifying them.
    nonzero = eigvals > 1e-10 * np.trace(second_moment)
    matrix = (
        eigvecs[:, nonzero]
        / np.sqrt(eigvals[nonzero] * DIMENSIONS)
        @ eigvecs[:, nonzero].T
    )
    centred = F.zip_with("embedding", constant(mean), lambda x, mu: x - mu)
    whitened = F.transform(
        F.array(*map(constant, matrix)), lambda row: dot(row, centred)
    )
    return vectors.withColumn("embedding", whitened)
