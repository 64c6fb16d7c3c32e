"""Loan applications and their cutoffs, the as-of timestamps for feature computation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import is_non_empty
from riskweave.functions.times import parse_cutoff


def normalize(raw_applications: DataFrame) -> DataFrame:
    """Map each row to ``id, mobile, apply_dt, cutoff``; an invalid date gives a null cutoff."""
    return raw_applications.select(
        F.col("value").alias("id"),
        "mobile",
        F.col("test_date").alias("apply_dt"),
        parse_cutoff("test_date").alias("cutoff"),
    )


def is_usable(key: str = "id") -> Column:
    """Return whether an application has a non-empty ``key`` and a valid cutoff."""
    return is_non_empty(key) & F.col("cutoff").isNotNull()


def distinct_cutoffs(applications: DataFrame, key: str = "id") -> DataFrame:
    """Return the distinct valid pairs of ``key`` and ``cutoff``."""
    return applications.where(is_usable(key)).select(key, "cutoff").distinct()


def validate(applications: DataFrame) -> DataFrame:
    """Deduplicate applications, adding a ``copies`` count and the first failed check as ``status``."""
    status = (
        F.when(~is_non_empty("id"), "no_id")
        .when(F.col("cutoff").isNull(), "bad_cutoff")
        .when(~is_non_empty("mobile"), "no_mobile")
        .otherwise("ok")
    )
    columns = ["id", "mobile", "apply_dt", "cutoff"]
    deduplicated = applications.groupBy(*columns).agg(F.count("*").alias("copies"))
    return deduplicated.select(*columns, status.alias("status"), "copies")
