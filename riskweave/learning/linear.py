"""Logistic regression on named columns, and the time-based train/test split used by all models."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.sources.scratch import materialize

# MLlib requires an iteration limit. This one is never reached, so only the tolerance ends a fit.
UNBOUNDED_MAX_ITER = 2**31 - 1

FIRST_TEST_DAY = "2024-01-01"
INTERCEPT = "intercept"


def assign_train_test_split(
    applied_at_col: str, first_test_day: str = FIRST_TEST_DAY
) -> Column:
    """Return ``train`` for applications before ``first_test_day``, and ``test`` otherwise."""
    is_train = F.col(applied_at_col) < F.lit(first_test_day).cast("timestamp_ntz")
    return F.when(is_train, "train").otherwise("test")


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression coefficients by feature name, plus ``intercept``; empty if unfitted."""

    coefficients: dict[str, float]

    def __bool__(self) -> bool:
        return bool(self.coefficients)

    @classmethod
    def fit(
        cls,
        loans: DataFrame,
        features: Sequence[str],
        l2_penalty: float,
        tolerance: float = 1e-7,
    ) -> "LinearModel":
        """Minimise the mean log loss plus ``l2_penalty`` times the sum of squared coefficients.

        Features aren't standardised and the intercept isn't penalised. Duplicate rows are first
        aggregated into weighted examples, so with low-cardinality features the optimiser scans a
        small table. If either class is missing, there is no minimum and the model stays unfitted.
        """
        weighted_df = materialize(loans.groupBy(*features, "defaulted").count())
        if (
            weighted_df.where("defaulted").isEmpty()
            or weighted_df.where("NOT defaulted").isEmpty()
        ):
            return cls({})
        train_df = weighted_df.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("defaulted").cast("double").alias("label"),
            "count",
        )
        model = LogisticRegression(
            weightCol="count",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=tolerance,
            maxIter=UNBOUNDED_MAX_ITER,
        ).fit(train_df)
        coefficients = dict(zip(features, map(float, model.coefficients)))
        return cls({INTERCEPT: model.intercept, **coefficients})

    @classmethod
    def base_rate(cls, loans: DataFrame) -> "LinearModel":
        """Fit an intercept-only model, adding 0.5 to each class count to avoid rates of 0 and 1."""
        odds = "(count_if(defaulted) + 0.5D) / (count_if(NOT defaulted) + 0.5D)"
        return cls({INTERCEPT: loans.selectExpr(f"ln({odds})").first()[0]})

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame of ``feature, coefficient`` rows."""
        return cls(dict(df.select("feature", "coefficient").collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of ``feature, coefficient`` rows."""
        columns = {
            "feature": pa.array(self.coefficients.keys(), pa.string()),
            "coefficient": pa.array(self.coefficients.values(), pa.float64()),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def log_odds(self) -> Column:
        """Return the log odds of default predicted from the feature columns; null if unfitted."""
        logit = F.lit(self.coefficients.get(INTERCEPT)).cast("double")
        for feature in sorted(self.coefficients.keys() - {INTERCEPT}):
            logit += F.col(feature) * self.coefficients[feature]
        return logit

    def probability(self) -> Column:
        """Return the predicted probability of default; null if unfitted."""
        return 1 / (1 + F.exp(-self.log_odds()))
