import random

import pytest

from riskweave.operators.activity import count_events_by_window
from riskweave.operators.applications import normalize
from riskweave.operators.debounce import debounce
from riskweave.operators.links import link_edges, mentions, rank_links
from riskweave.plans.common import load_cutoffs, load_events
from riskweave.queries import fingerprints_sql
from tests.support import (
    DAY,
    NEW_YEAR,
    assert_matches_sql,
    assert_same_rows,
    event,
    make_df,
    id_events,
    epoch_to_datetime,
)


def cutoffs(spark, *pairs):
    return make_df(
        spark,
        [(key, epoch_to_datetime(epoch)) for key, epoch in pairs],
        "id string, cutoff timestamp_ntz",
    )


def test_rank_links_counts_account_and_contact_mobiles(spark):
    events = id_events(
        spark,
        A=[
            event(
                NEW_YEAR - 3,
                accountmobile="111",
                contact_mobile="['111', '222', '222', '+86']",
            ),
            event(NEW_YEAR - 2, accountmobile="111"),
            event(NEW_YEAR - 1, contact_mobile="[u'222', u'333', u'1000']"),
        ],
    )
    cutoffs_df = cutoffs(spark, ("A", NEW_YEAR))
    ranked_df = rank_links(cutoffs_df, mentions(events), limit=3).drop("id", "cutoff")
    assert_same_rows(ranked_df, [("111", 3, 1), ("222", 2, 2), ("1000", 1, 3)])


@pytest.mark.parametrize(
    "lookback_days, counted",
    [(None, [0, 1, 721 * DAY - 1, 721 * DAY]), (720, [0, 1, 721 * DAY - 1])],
)
def test_rank_links_cutoff_is_inclusive(spark, lookback_days, counted):
    ages = [-1, 0, 1, 721 * DAY - 1, 721 * DAY]
    events = id_events(
        spark, A=[event(NEW_YEAR - age, accountmobile=str(age)) for age in ages]
    )
    cutoffs_df = cutoffs(spark, ("A", NEW_YEAR))
    ranked_df = rank_links(cutoffs_df, mentions(events), lookback_days=lookback_days)
    assert sorted(int(row.link) for row in ranked_df.collect()) == counted


@pytest.mark.parametrize("lookback_days", [None, 20])
def test_hot_key_links_match_range_join(spark, lookback_days):
    rng = random.Random(lookback_days or 0)

    def sample_epoch():
        return NEW_YEAR + DAY * rng.randrange(150) + rng.randrange(2)

    def make_event():
        return event(sample_epoch(), accountmobile=str(int(rng.paretovariate(0.4))))

    cutoff_counts = {
        "hot": 200,
        "eight": 8,
        "seven": 7,
        "three": 3,
        "one": 1,
        "silent": 5,
    }
    active_ids = [key for key in cutoff_counts if key != "silent"]
    events = id_events(
        spark, **{key: [make_event() for _ in range(400)] for key in active_ids}
    )
    epochs = [
        NEW_YEAR + DAY * day + offset for day in range(-5, 180) for offset in (0, 1)
    ]
    pairs = [
        (key, epoch)
        for key, n in cutoff_counts.items()
        for epoch in rng.sample(epochs, n)
    ]
    cutoffs_df = cutoffs(spark, *pairs)

    def rank_with_threshold(range_join_cutoffs):
        return rank_links(
            cutoffs_df, mentions(events), 9, lookback_days, range_join_cutoffs
        )

    assert_same_rows(rank_with_threshold(2), rank_with_threshold(1_000))


def test_hot_key_activity_counts_match_sql(inputs, odd_dir):
    activity = debounce(load_events(inputs, "id"))
    counts = count_events_by_window(
        load_cutoffs(inputs), activity, range_join_cutoffs=1
    )
    assert_matches_sql(counts, fingerprints_sql.ACTIVITY_WINDOW_COUNTS, odd_dir)


def test_application_without_links_yields_null_edge(spark):
    rows = [
        ("A", "", "2024-01-01"),
        ("A", "", "soon"),
        ("B", "1", "2024-01-01"),
        ("", "1", None),
    ]
    links_df = cutoffs(spark, ("A", NEW_YEAR)).selectExpr("*", "'5' AS mobile")
    edges = link_edges(normalize(make_df(spark, rows, "applications")), links_df)
    assert_same_rows(edges, [("A", "5"), ("A", None), ("B", None)])
