"""Test that cohort filtering and signatures avoid shuffling full rows. All events are synthetic."""

import pytest

from riskweave.operators.links import cohort_histories
from riskweave.operators.sieves import semi_join_parquet
from riskweave.operators.signatures import history_boundary_events, witnesses
from riskweave.plans.common import load_events
from tests.support import assert_same_rows, event, make_df, physical_plan

ROWS = [(str(n % 2_000) if n % 11 else None, [event(n % 4_000)]) for n in range(5_000)]
COHORT_KEY_ROWS = [(None,), *((str(n),) for n in range(0, 3_000, 3))] * 2
EXPECTED_ROWS = [row for row in ROWS if row[0] and int(row[0]) % 3 == 0]


@pytest.fixture
def wanted(spark):
    return make_df(spark, COHORT_KEY_ROWS, "id string")


def test_filters_cohort_without_shuffling_histories(spark, target, wanted, as_if_large):
    saved_df = target.save(
        "histories", make_df(spark, ROWS, "id_histories").repartition(2)
    )
    cohort_df = cohort_histories(saved_df, wanted, "id")
    plan_above_scan, _, scan = physical_plan(cohort_df).partition("FileScan")
    assert "id_value" in scan.splitlines()[0] and "Exchange" not in plan_above_scan
    assert_same_rows(cohort_df, EXPECTED_ROWS)


def test_semi_join_handles_in_memory_input_and_low_block_limit(
    spark, folder_target, wanted
):
    in_memory_df = make_df(spark, ROWS, "id_histories")
    assert_same_rows(semi_join_parquet(in_memory_df, "id", wanted), EXPECTED_ROWS)
    saved_df = folder_target.save("histories", in_memory_df)
    assert_same_rows(
        semi_join_parquet(saved_df, "id", wanted, max_blocks=1), EXPECTED_ROWS
    )


def test_debounces_non_skewed_entities_with_single_sort(inputs):
    histories_df = inputs["id_histories"]
    boundary_events_df = history_boundary_events(histories_df, "id", histories_df)
    plan = physical_plan(boundary_events_df)
    assert "SortAggregate" not in plan and "contact_mobile" not in plan
    assert_same_rows(boundary_events_df, witnesses(load_events(inputs, "id")))
