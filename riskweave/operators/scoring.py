"""Document scoring with a bag-of-tokens model: mean token vector, linear layer, softmax.

This is the unigram classifier of Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2017), with the model stored in two tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.sentences import feature_tokens
from riskweave.functions.vectors import constant, dot, is_embedding, mean_vector
from riskweave.operators.skew import split_join, top_k
from riskweave.operators.tokens import DOCUMENT_KEY, term_frequencies

GOOD, BAD = "good", "bad"
MAX_LABELS = 100


def filter_valid_vectors(token_vectors: DataFrame) -> DataFrame:
    """Return the model's vocabulary: non-null tokens with a complete, finite embedding."""
    return token_vectors.where(F.col("token").isNotNull() & is_embedding("embedding"))


def find_invalid_vectors(token_vectors: DataFrame) -> DataFrame:
    """Return rows whose embedding is missing, of the wrong length or not finite."""
    return token_vectors.where(~is_embedding("embedding"))


def document_vectors(
    documents: DataFrame, token_vectors: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Compute the mean embedding, as ``vector``, of each document with an in-vocabulary token."""
    tokens = documents.select(
        *keys, F.explode(feature_tokens("sentence")).alias("token")
    )
    embedded_tokens = split_join(tokens, filter_valid_vectors(token_vectors), ["token"])
    return embedded_tokens.groupBy(*keys).agg(mean_vector("embedding").alias("vector"))


@dataclass(frozen=True)
class TokenModel:
    """A distributed table of token vectors and a small output layer held on the driver."""

    vectors: DataFrame
    class_weights: dict[str, list[float]]

    @classmethod
    def load(cls, token_vectors: DataFrame, class_weights: DataFrame) -> "TokenModel":
        """Load a model from its ``token_vectors`` and ``class_weights`` tables."""
        df = class_weights.select(
            "label", "weights", is_embedding("weights").alias("usable")
        )
        rows = df.limit(MAX_LABELS + 1).collect()
        weights = {
            row.label: row.weights
            for row in rows
            if row.usable and row.label is not None
        }
        if not 0 < len(rows) <= MAX_LABELS or len(weights) != len(rows):
            raise ValueError(
                f"class_weights needs 1 to {MAX_LABELS} labels, each with one vector"
            )
        return cls(filter_valid_vectors(token_vectors), dict(sorted(weights.items())))

    def _softmax(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``known_tokens`` and a map of ``probabilities`` by label for every document.

        The output layer is linear, so it is applied once per vocabulary entry. Each document then
        averages one logit per label rather than full embeddings.
        """
        logit_cols = {
            label: f"_logit_{i}" for i, label in enumerate(self.class_weights)
        }
        token_logits = self.vectors.select(
            "token",
            F.lit(True).alias("_known"),
            *(
                dot("embedding", constant(self.class_weights[label])).alias(name)
                for label, name in logit_cols.items()
            ),
        )
        tokens = documents.select(
            *keys, F.explode_outer(feature_tokens("sentence")).alias("token")
        )
        mean_logits = (
            split_join(tokens, token_logits, ["token"], "left")
            .groupBy(*keys)
            .agg(
                F.count("_known").alias("known_tokens"),
                *(
                    F.expr(f"coalesce(avg({name}), 0) AS {name}")
                    for name in logit_cols.values()
                ),
            )
        )
        softmax_exprs = (
            F.expr(
                f"1 / ({' + '.join(f'exp({other} - {name})' for other in logit_cols.values())})"
            )
            for name in logit_cols.values()
        )
        probabilities = F.map_from_arrays(
            F.lit(list(logit_cols)), F.array(*softmax_exprs)
        )
        return mean_logits.select(
            *keys, probabilities.alias("probabilities"), "known_tokens"
        )

    def probabilities(
        self, documents: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
    ) -> DataFrame:
        """Return one row of ``label, probability, known_tokens`` per document and label."""
        by_label = F.explode("probabilities").alias("label", "probability")
        return self._softmax(documents, keys).select(*keys, by_label, "known_tokens")

    def risk(
        self, documents: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
    ) -> DataFrame:
        """Return ``risk`` (the probability of default) and ``known_tokens`` for every document."""
        if BAD not in self.class_weights:
            raise ValueError(f"class_weights has no label {BAD!r}")
        risk = F.col("probabilities")[BAD].alias("risk")
        return self._softmax(documents, keys).select(*keys, risk, "known_tokens")

    def contributions(
        self, documents: DataFrame, limit: int = 4, keys: Sequence[str] = DOCUMENT_KEY
    ) -> DataFrame:
        """Return the top positive token contributions to each document's log odds of default."""
        weight_diff = [
            b - g for b, g in zip(self.class_weights[BAD], self.class_weights[GOOD])
        ]
        log_odds = self.vectors.select(
            "token", dot("embedding", constant(weight_diff)).alias("pull")
        )
        known_tokens = F.sum("tf").over(Window.partitionBy(*keys))
        positive_contributions = (
            split_join(term_frequencies(documents, keys), log_odds, ["token"])
            .select(
                *keys,
                "token",
                (F.expr("pull * tf") / known_tokens).alias("contribution"),
            )
            .where("contribution > 0")
        )
        return top_k(
            positive_contributions, keys, [F.desc("contribution"), "token"], limit
        )
