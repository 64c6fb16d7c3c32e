"""Arithmetic on ``array<double>`` columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.text import ColumnOrName, is_finite

DIMENSIONS = 16


def is_embedding(vector: ColumnOrName, dimensions: int = DIMENSIONS) -> Column:
    """Return whether the array holds exactly ``dimensions`` finite numbers; never null."""
    return F.coalesce(
        (F.size(vector) == dimensions) & F.forall(vector, is_finite), F.lit(False)
    )


def constant(numbers: Iterable[float]) -> Column:
    """Build a vector literal as a single SQL expression rather than one Column per element."""
    return F.expr(f"array({', '.join(f'{float(number)!r}D' for number in numbers)})")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def length(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector))


def unit_vector(vector: ColumnOrName) -> Column:
    """L2-normalize a vector; a zero vector is returned unchanged."""
    norms = F.array_repeat(length(vector), F.size(vector))
    return F.zip_with(
        vector, norms, lambda x, norm: F.coalesce(F.try_divide(x, norm), x)
    )


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(_array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def mean_vector(vector: str, dimensions: int = DIMENSIONS) -> Column:
    """Aggregate ``vector`` to its element-wise mean, using one ``avg`` per dimension."""
    return F.array(*(F.expr(f"avg({vector}[{i}])") for i in range(dimensions)))


def weighted_mean(vector: str, weight_col: str, dimensions: int = DIMENSIONS) -> Column:
    """Aggregate ``vector`` to its element-wise mean, weighted by ``weight_col``."""
    means = (
        f"sum({vector}[{i}] * {weight_col}) / sum({weight_col})"
        for i in range(dimensions)
    )
    return F.array(*map(F.expr, means))
