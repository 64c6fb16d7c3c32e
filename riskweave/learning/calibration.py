"""Calibration of scores to default probabilities using isotonic regression."""

from bisect import bisect_right

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.vectors import constant
from riskweave.sources.scratch import materialize

SCORE_PLACES = 3
_SCORE_SCALE = 10**SCORE_PLACES


def quantise_score(risk_col: str = "risk") -> Column:
    """Round a risk score to one of the 1,001 discrete values used by the calibration curve."""
    return F.round(risk_col, SCORE_PLACES)


def fit_isotonic_curve(loans: DataFrame) -> DataFrame:
    """Fit a non-decreasing, least-squares default ``probability`` for each quantised ``score``.

    Loans are aggregated by score first, so the model is fitted on at most 1,001 weighted points.
    """
    points = materialize(
        loans.groupBy("score").agg(
            F.expr("avg(int(defaulted)) AS rate"), F.expr("count(*) AS n")
        )
    )
    if points.isEmpty():
        return points.selectExpr("score", "rate AS probability")
    model = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="n", predictionCol="probability"
    ).fit(points)
    return model.transform(points).select("score", "probability")


def calibrated(curve: DataFrame, score_col: str = "score") -> Column:
    """Look up the calibrated probability for a quantised score.

    Uses the last curve point at or below the score, falling back to the first point.
    """
    points = sorted(curve.select("score", "probability").collect())
    if not points:
        return F.lit(None).cast("double")
    boundaries = [round(point.score * _SCORE_SCALE) for point in points]
    bucket_points = (
        points[max(bisect_right(boundaries, bucket) - 1, 0)]
        for bucket in range(_SCORE_SCALE + 1)
    )
    probabilities = constant(point.probability for point in bucket_points)
    return F.get(probabilities, F.round(F.col(score_col) * _SCORE_SCALE).cast("int"))
