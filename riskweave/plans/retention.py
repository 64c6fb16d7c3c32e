"""Data retention job that purges closed customers from all tables containing PII."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.erasure import (
    ErasureResult,
    find_customers_to_erase,
    erase_documents,
    erase_events,
    erase_rows,
)
from riskweave.plans.common import load_applications, run_concurrently
from riskweave.sources.inputs import Inputs
from riskweave.sources.scratch import materialize
from riskweave.sources.tables import Target, TargetConflictError

# The customer ID column of each table that has exactly one.
OWNER_COLUMNS = {
    "applications": "value",
    "loan_outcomes": "id",
    "event_feed": "idnumber",
}
PII_TABLES = (*OWNER_COLUMNS, "token_documents", "id_histories", "mobile_histories")


class IncompletePurgeError(RuntimeError):
    """Raised when a purged table still contains records of customers due for erasure."""


def _erase(
    name: str, df: DataFrame, customers_to_erase: DataFrame, outcomes: DataFrame
) -> ErasureResult:
    if name in OWNER_COLUMNS:
        return erase_rows(df, customers_to_erase, OWNER_COLUMNS[name])
    if name == "token_documents":
        return erase_documents(df, customers_to_erase, outcomes)
    return erase_events(df, customers_to_erase, name.removesuffix("_histories"))


def purge_customers(inputs: Inputs, target: Target, retention_date: date) -> DataFrame:
    """Save copies of the six PII tables, excluding customers whose retention period has expired.

    A customer is erased if all their loans were observed as repaid before ``retention_date`` and
    they haven't applied since. Each copy preserves all source columns, and the inputs are not
    modified. Each copy is read back and its marker is set only if no erased customers remain.

    Returns ``source, id, records``: each erased customer's record count per table, plus a row with
    a null ``id`` for the number of records retained in the copy.
    """
    inputs.check(*PII_TABLES)
    purged_tables = {name: target.table(f"purged_{name}") for name in PII_TABLES}
    if any(inputs.reads(table) for table in purged_tables.values()):
        raise TargetConflictError("purged tables can't replace their own inputs")
    outcomes = inputs["loan_outcomes"]
    customers_to_erase = materialize(
        find_customers_to_erase(outcomes, load_applications(inputs), retention_date)
    )

    def purge_table(name: str) -> DataFrame:
        erasure = _erase(
            name, inputs.with_all_columns(name), customers_to_erase, outcomes
        )
        post_purge_counts = _erase(
            name,
            purged_tables[name].replace(erasure.kept),
            customers_to_erase,
            outcomes,
        ).tally
        unpurged_count, retained_count = post_purge_counts.selectExpr(
            "count(id)", "coalesce(sum(records), 0)"
        ).first()
        if unpurged_count:
            raise IncompletePurgeError(
                f"{purged_tables[name].name} still names {unpurged_count} due customers"
            )
        purged_tables[name].set_mark(f"purged {retention_date}")
        retained_summary = inputs.spark.range(1, numPartitions=1).select(
            F.lit(None), F.lit(retained_count)
        )
        audit_counts = erasure.tally.dropna(subset="id").union(retained_summary)
        return audit_counts.select(F.lit(name).alias("source"), "id", "records")

    return reduce(
        DataFrame.union,
        run_concurrently(inputs.spark, purge_table, PII_TABLES).values(),
    )
