"""Finding and erasing the records of customers whose data retention period has expired.

Unlike in other modules, ID matching ignores case and surrounding spaces, because a badly formatted
ID still identifies the customer. A *record* is a row or, in a history, an array element. The
customers to erase stay in a DataFrame and are joined to the records, so there can be any number.
"""

import string
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sentences import applicant_id
from riskweave.functions.text import ColumnOrName, is_non_empty
from riskweave.operators.skew import split_join

_CLAIM = "_claim"
_OWNER = "_owner"
_LAYOUT = "_layout"
_GONE = "_gone"


class ErasureResult(NamedTuple):
    """The ``kept`` rows and a ``tally`` of all ``records`` by erased ``id`` (null if retained)."""

    kept: DataFrame
    tally: DataFrame


def normalize_customer_id(raw_id: ColumnOrName) -> Column:
    """Trim surrounding spaces from an ID and uppercase its ASCII letters."""
    return F.translate(F.trim(raw_id), string.ascii_lowercase, string.ascii_uppercase)


def find_customers_to_erase(
    outcomes: DataFrame, applications: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the ``id`` of each borrower who repaid every loan before ``cutoff_date``.

    Excludes borrowers with an open, defaulted or undated loan, or who applied on or after the date.
    """
    cutoff_ts = F.lit(cutoff_date.isoformat()).cast("timestamp_ntz")
    is_repaid = ~F.col("defaulted") & (F.col("observed_at") < cutoff_ts)
    loans = outcomes.select("id", F.coalesce(is_repaid, F.lit(False)).alias("closed"))
    recent_applications = applications.where(F.col("cutoff") >= cutoff_ts).select(
        "id", F.lit(False)
    )
    customers = loans.union(recent_applications).groupBy(
        normalize_customer_id("id").alias("id")
    )
    ids_to_erase = customers.agg(F.bool_and("closed").alias("closed")).where(
        is_non_empty("id") & F.col("closed")
    )
    return ids_to_erase.select("id")


def _with_owner(
    records: DataFrame, ids_to_erase: DataFrame, id_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Add an owner column with the first ID in ``id_cols`` that is in ``ids_to_erase``."""
    records = records.withColumn(_OWNER, F.lit(None).cast("string"))
    id_lookup = ids_to_erase.selectExpr(f"id AS {_CLAIM}", "id AS _due")
    for id_col in id_cols:
        keyed_records = records.withColumn(_CLAIM, normalize_customer_id(id_col))
        joined = split_join(keyed_records, id_lookup, [_CLAIM], "left")
        records = joined.withColumn(_OWNER, F.coalesce(_OWNER, "_due")).drop(
            _CLAIM, "_due"
        )
    return records


def _count_by_owner(records: DataFrame) -> DataFrame:
    return records.groupBy(F.col(_OWNER).alias("id")).agg(F.count("*").alias("records"))


def erase_rows(
    df: DataFrame, ids_to_erase: DataFrame, *id_cols: ColumnOrName
) -> ErasureResult:
    """Remove rows with any of ``id_cols`` in ``ids_to_erase``, counted under the first match."""
    tagged_rows = _with_owner(df, ids_to_erase, id_cols)
    return ErasureResult(
        tagged_rows.where(F.isnull(_OWNER)).drop(_OWNER), _count_by_owner(tagged_rows)
    )


def erase_documents(
    documents: DataFrame, ids_to_erase: DataFrame, outcomes: DataFrame
) -> ErasureResult:
    """Remove token documents matching ``ids_to_erase`` by applicant, or else by loan borrower."""
    borrowers = outcomes.select("doc_id", normalize_customer_id("id").alias("id"))
    matched_borrowers = split_join(borrowers, ids_to_erase, ["id"], "left_semi").toDF(
        "doc_id", "_borrower"
    )
    joined = split_join(documents, matched_borrowers, ["doc_id"], "left")
    retained, counts = erase_rows(
        joined, ids_to_erase, applicant_id("sentence"), "_borrower"
    )
    return ErasureResult(retained.drop("_borrower"), counts)


def erase_events(
    histories: DataFrame, ids_to_erase: DataFrame, side: str
) -> ErasureResult:
    """Remove events that reference ``ids_to_erase`` and, on the ID side, all rows keyed by them.

    Remaining elements keep their order, and a row is dropped if all its elements are erased. Rows
    have no unique key, but the positions to erase depend only on the IDs in the row. A hash of
    those IDs is therefore the join key, and only the IDs are exploded, never the full events.
    """
    events = F.col(f"{side}_value")
    row_id_cols = ["id"] if side == "id" else []
    customer_ids = F.transform(events, lambda event: event["idnumber"]).alias("named")
    hashed_rows = histories.withColumn(
        _LAYOUT, F.unhex(F.sha2(F.to_json(F.struct(*row_id_cols, customer_ids)), 256))
    )
    elements = hashed_rows.select(
        _LAYOUT, *row_id_cols, F.posexplode_outer(customer_ids).alias("at", "idnumber")
    )
    tagged_elements = _with_owner(elements, ids_to_erase, [*row_id_cols, "idnumber"])
    erased_positions = (
        tagged_elements.dropna(subset=_OWNER)
        .groupBy(_LAYOUT)
        .agg(F.collect_set("at").alias(_GONE))
    )

    is_unchanged = F.isnull(_GONE)
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size(events) - 1), _GONE
    )
    retained_events = F.when(is_unchanged, events).otherwise(
        F.transform(retained_positions, lambda pos: events[pos])
    )
    retained_rows = (
        split_join(hashed_rows, erased_positions, [_LAYOUT], "left")
        .where(is_unchanged | (F.array_size(_GONE) < F.array_size(events)))
        .withColumn(f"{side}_value", retained_events)
        .drop(_LAYOUT, _GONE)
    )
    return ErasureResult(
        retained_rows, _count_by_owner(tagged_elements.dropna(subset="at"))
    )
