"""Feed merges shuffle incoming events once and very few existing ones. All events are synthetic."""

import pytest

from riskweave.operators.events import feed_events, explode_histories
from riskweave.operators.feed import nest_events, find_new_events
from riskweave.operators.sieves import MAX_BLOCKS, bloom_filter
from riskweave.session import CODEC_SETTING, use_zstd_compression, setting
from riskweave.sources.schemas import EVENT_ATTRIBUTES
from tests.support import (
    NEW_YEAR,
    assert_same_rows,
    event,
    make_df,
    id_events,
    physical_plan,
)


def test_new_events_are_found_and_nested_in_one_shuffle(spark):
    def make_event(offset_seconds: int, **attributes) -> dict:
        return event(NEW_YEAR + offset_seconds, idnumber="A", **attributes)

    existing_df = id_events(
        spark,
        A=[make_event(n, deviceid="") for n in range(2_000)],
        B=[make_event(4_000)],
    )
    batch = [
        *map(make_event, range(1_000, 5_000)),
        *[make_event(0, deviceid="other")] * 50,
    ]
    rows = [
        (n, None, *map(record.get, EVENT_ATTRIBUTES)) for n, record in enumerate(batch)
    ]
    incoming_df = feed_events(make_df(spark, rows, "event_feed"), "id", 1)

    nested_df = nest_events(
        find_new_events(incoming_df, existing_df, chunked=True), "id"
    )
    assert physical_plan(nested_df).count("Exchange hashpartitioning") == 1
    expected = [
        (NEW_YEAR, "other"),
        *((NEW_YEAR + n, None) for n in range(2_000, 5_000)),
    ]
    assert_same_rows(explode_histories(nested_df, "id")["epoch", "deviceid"], expected)
    assert max(len(row.id_value) for row in nested_df.collect()) <= 1_000


@pytest.mark.parametrize("max_blocks, most", [(MAX_BLOCKS, 1_400), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_blocks, most
):
    matches = bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20), ["id"], max_blocks
    ).collect()
    assert set(range(0, 20_000, 20)) <= {row.id for row in matches}
    assert len(matches) == len(set(matches)) <= most


def test_zstd_default_does_not_override_session_codec(spark):
    with use_zstd_compression(spark):
        assert spark.conf.get(CODEC_SETTING) == "zstd"
    assert spark.conf.get(CODEC_SETTING, None) is None
    with setting(spark, CODEC_SETTING, "gzip"), use_zstd_compression(spark):
        assert spark.conf.get(CODEC_SETTING) == "gzip"
