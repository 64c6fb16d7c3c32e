import random

import pytest

from riskweave.operators.debounce import bursts, debounce, debounce_histories
from riskweave.operators.events import FEED_NUMBER_KEY, explode_histories
from riskweave.queries import histories
from tests.support import (
    DAY,
    NEW_YEAR,
    assert_same_rows,
    event,
    make_df,
    id_events,
    physical_plan,
)


def test_debounce_timer_resets_on_every_event_and_at_midnight(spark):
    offsets = [0, 14_400, 28_800, 46_800, 64_801, 86_399, 86_400]
    history = [
        event(NEW_YEAR + offset, deviceid=str(offset)) for offset in reversed(offsets)
    ]
    debounced_rows = debounce(id_events(spark, A=history)).collect()
    assert sorted(row.epoch - NEW_YEAR for row in debounced_rows) == [
        0,
        64_801,
        86_399,
        86_400,
    ]


def test_breaks_ties_by_raw_timestamp_then_position(spark):
    history = [
        event(f"{NEW_YEAR}100", deviceid="milliseconds"),
        event(f"{NEW_YEAR}.9", deviceid="z, but earlier in the list"),
        event(f"{NEW_YEAR}.9", deviceid="a"),
    ]
    (row,) = debounce(id_events(spark, A=history)).collect()
    assert (row.deviceid, row.partnercode) == ("z, but earlier in the list", "")


@pytest.mark.parametrize("gap", [7_200, 18_000, 2 * DAY])
def test_bursts_match_sequential_reference(spark, gap):
    rng = random.Random(gap)
    epochs_by_entity = {
        f"id{n}": sorted(
            NEW_YEAR + 3_600 * rng.randrange(48) + rng.randrange(3) for _ in range(n)
        )
        for n in range(1, 40)
    }
    expected = []
    for entity, epochs in epochs_by_entity.items():
        for previous, epoch in zip([0, *epochs], epochs):
            if epoch - previous > gap or epoch // DAY != previous // DAY:
                expected.append([entity, epoch, epoch, 0])
            expected[-1][2:] = epoch, expected[-1][3] + 1
    events_df = id_events(
        spark,
        **{
            entity: list(map(event, epochs))
            for entity, epochs in epochs_by_entity.items()
        },
    )
    bursts_df = bursts(events_df, ["seq"], gap).select(
        "entity", "epoch", "last_epoch", "events"
    )
    assert_same_rows(bursts_df, expected)


def test_debounce_is_idempotent(spark):
    rng = random.Random(0)
    history = [event(NEW_YEAR + rng.randrange(9 * DAY)) for _ in range(60)]
    debounced_df = debounce(id_events(spark, A=history))
    second_input_df = debounced_df.selectExpr(
        "*", "0 AS tie_order", "string(epoch) AS eventoccurtime"
    )
    assert_same_rows(debounce(second_input_df), debounced_df)


def test_rejects_gap_below_minimum(spark):
    with pytest.raises(ValueError, match="at least"):
        debounce(id_events(spark, A=[]), gap_seconds=60)


@pytest.mark.parametrize("task_events", [2, 10**6])
def test_nested_debounce_matches_exploded_debounce_for_any_task_size(
    inputs, task_events
):
    histories_df = inputs["id_histories"]
    debounced_df = debounce_histories(histories_df, "id", task_events)
    assert_same_rows(debounced_df, debounce(explode_histories(histories_df, "id")))


def test_shuffle_preserves_arbitrary_bytes_and_feed_numbers(spark):
    # Synthetic device IDs, with control characters and deliberately invalid UTF-8.
    devices = [b"a\x1fb", b"\x1e", b"\xff", b"\xc3", "é\n".encode(), b"", None, b"1f"]
    feed_event_sql = f"map('eventoccurtime', '{NEW_YEAR}', 'deviceid', 'added', '{FEED_NUMBER_KEY}', '1')"
    history_event_sql = (
        f"map('eventoccurtime', '{NEW_YEAR}', 'deviceid', string(device))"
    )
    histories_df = make_df(
        spark, enumerate(devices), "n long, device binary"
    ).selectExpr(
        "string(n) AS id",
        f"array({feed_event_sql}, NULL, {history_event_sql}) AS id_value",
    )
    debounced_df = debounce_histories(histories_df, "id").selectExpr(
        "int(entity)", "lower(hex(deviceid))"
    )
    assert_same_rows(
        debounced_df, [(n, (device or b"").hex()) for n, device in enumerate(devices)]
    )


def test_merged_histories_are_shuffled_before_exploding_events(spark, odd_dir):
    plan = physical_plan(histories.debounce_merged_events(spark, odd_dir))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 2 and not any("eventtype" in line for line in shuffles)
