"""Tests for purging closed customers. All IDs, numbers and events are synthetic."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from riskweave.cli import main
from riskweave.operators.erasure import erase_events
from riskweave.plans.retention import PII_TABLES, IncompletePurgeError, purge_customers
from riskweave.queries.histories_sql import PURGE_CLOSED_CUSTOMERS
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import EVENT_ATTRIBUTES, SCHEMAS
from riskweave.sources.tables import FolderTable, TargetConflictError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    event,
    make_df,
    write_inputs,
)

RETENTION_DATE = date(2023, 7, 1)
EARLY = datetime(2023, 6, 30, 23, 59, 59, 999_999)
TOO_LATE = datetime(2023, 7, 1)


def by(customer_id: str | None, time: str = "bad time") -> dict:
    return event(time, idnumber=customer_id, other="x")


def make_feed_row(event_id: int, customer_id: str | None) -> tuple:
    return (
        event_id,
        EARLY,
        *(customer_id if name == "idnumber" else None for name in EVENT_ATTRIBUTES),
    )


# Customers AX and B are due for erasure. Expected retained and purged rows, by table.
RETAINED_ROWS = {
    "loan_outcomes": [
        (10, "open", None, False, EARLY),
        (11, "OPEN", None, None, EARLY),
        (12, "bad", None, True, EARLY),
        (13, "recent", None, False, TOO_LATE),
        (14, "undated", None, False, None),
        (15, "back", None, False, EARLY),
        (16, "  ", None, False, EARLY),
        (17, None, None, False, EARLY),
    ],
    "applications": [
        (" Back", "1", "2023-07-01"),
        ("\tAX", "1", "2024-01-01"),
        (None, None, None),
    ],
    "event_feed": [
        make_feed_row(1, "open"),
        make_feed_row(1, "open"),
        make_feed_row(2, None),
        make_feed_row(3, ""),
    ],
    "token_documents": [
        (10, "t open 2023-01-01"),
        (20, None),
        (21, "AX t open 2023-01-01"),
    ],
    "id_histories": [
        ("open", []),
        ("open", None),
        (None, [None]),
        ("bad", [by("bad"), by(None)]),
    ],
    "mobile_histories": [("AX", [by("open")]), ("1", []), ("1", None)],
}
PURGED_ROWS = {
    "loan_outcomes": [
        (n, key, None, False, EARLY) for n, key in enumerate(["ax ", "AX", "B", "b"])
    ],
    "applications": [
        ("aX", "1", "2023-06-30 23:59:59"),
        *[("B", None, "2023-13-01")] * 2,
    ],
    "event_feed": [make_feed_row(4, " b "), make_feed_row(4, " b ")],
    "token_documents": [
        (0, None),
        (1, "t open 2023-01-01"),
        (2, "t ax x"),
        (30, "B 2023-01-01"),
    ],
    "id_histories": [
        ("ax", [by("B"), None]),
        ("AX", []),
        (" B", None),
        ("open", [by("b")]),
    ],
    "mobile_histories": [("1", [by("AX"), by("b")]), (None, [by("B")])],
}
MIXED_HISTORY = [
    by("open", "3"),
    by("ax"),
    None,
    by("B"),
    by("open", "1"),
    by("open", "3"),
]
HISTORY_AFTER_PURGE = [by("open", "3"), None, by("open", "1"), by("open", "3")]


def make_table_rows(name: str, history: list) -> list[tuple]:
    return RETAINED_ROWS[name] + [("open", history)] * (
        2 if name.endswith("histories") else 0
    )


@pytest.fixture
def folder(tmp_path):
    tables = {
        name: PURGED_ROWS[name] + make_table_rows(name, MIXED_HISTORY)
        for name in PII_TABLES
    }
    return write_inputs(tmp_path / "inputs", **tables)


def test_purged_copies_omit_exactly_the_expired_customers_records(
    spark, folder, target
):
    original_files = {path: path.read_bytes() for path in Path(folder).iterdir()}
    target.save("purged_applications", spark.range(3))
    options = [
        "--data-dir",
        folder,
        "--target",
        target.prefix,
        "--retention-date",
        "2023-07-01",
    ]
    assert main(["purge-customers", *options]) == 0

    for name in PII_TABLES:
        purged_table = target.table(f"purged_{name}")
        assert (purged_table.read().schema, purged_table.mark()) == (
            SCHEMAS[name],
            "purged 2023-07-01",
        )
        assert_same_rows(
            purged_table.read(), make_table_rows(name, HISTORY_AFTER_PURGE)
        )
    audit_counts = target.table("purged_records").read()
    assert_matches_sql(audit_counts, PURGE_CLOSED_CUSTOMERS, folder)
    id_history_counts = audit_counts.where("source = 'id_histories'").drop("source")
    assert_same_rows(id_history_counts, [("AX", 4), ("B", 3), (None, 11)])
    assert original_files == {
        path: path.read_bytes() for path in Path(folder).iterdir()
    }


def test_purge_raises_if_output_still_contains_expired_customer(
    spark, folder, folder_target
):
    inputs = Inputs.in_folder(spark, folder)
    original_replace = FolderTable.replace

    def replace_with_unpurged_feed(table, df):
        return original_replace(
            table, inputs["event_feed"] if table.name.endswith("feed") else df
        )

    with mock.patch.object(FolderTable, "replace", replace_with_unpurged_feed):
        with pytest.raises(
            IncompletePurgeError, match="purged_event_feed still names 1"
        ):
            purge_customers(inputs, folder_target, RETENTION_DATE)
    assert not folder_target.table("purged_event_feed").mark()


def test_purge_refuses_to_overwrite_input_under_equivalent_name(spark, folder, target):
    inputs = Inputs.in_folder(spark, folder)
    target.save("purged_applications", inputs["applications"])
    name = target.table("purged_applications").name
    alias = f"file:{name}/" if "/" in name else name.removeprefix("default.").upper()
    with pytest.raises(TargetConflictError):
        conflicting_inputs = Inputs(spark, {**inputs.locations, "applications": alias})
        purge_customers(conflicting_inputs, target, RETENTION_DATE)


def test_erasure_preserves_order_and_other_columns_in_large_history_row(
    spark, as_if_large
):
    events = [by(f"c{n % 20_000}", str(n)) for n in range(60_000)]
    histories = make_df(spark, [("1", events)], "mobile_histories").withColumn(
        "at", F.lit("kept")
    )
    expired_ids = spark.range(0, 20_000, 2).selectExpr("'C' || id AS id")
    retained, record_counts = erase_events(histories, expired_ids, "mobile")
    assert [tuple(row) for row in retained.collect()] == [("1", events[1::2], "kept")]
    assert_same_rows(
        record_counts.groupBy("records").count(), [(3, 10_000), (30_000, 1)]
    )
