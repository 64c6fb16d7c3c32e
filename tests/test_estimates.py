"""Test sketch estimates against exact counts, and anomaly detection against injected outliers."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from riskweave.operators import sharing
from riskweave.operators.anomalies import compute_activity_signals, rank_anomalies
from riskweave.operators.monitoring import compute_approval_thresholds
from riskweave.operators.signatures import IDENTIFIERS
from riskweave.queries import histories
from riskweave.queries.shared_sql import WITH_HISTORIES
from tests.support import DAY, NEW_YEAR, event, make_df, id_events, run_sql


def close(estimate: int, truth: int, share: float = 0.05) -> bool:
    return abs(estimate - truth) <= max(1, share * truth) and (estimate == 0) == (
        truth == 0
    )


def test_identifier_estimates_on_edge_case_data(spark, odd_dir):
    counts = ", ".join(f"count(DISTINCT nullif({kind}, ''))" for kind in IDENTIFIERS)
    statement = (
        f"{WITH_HISTORIES} SELECT side, entity, {counts} FROM valid_events GROUP BY ALL"
    )
    exact = {row[:2]: row[2:] for row in run_sql(statement, odd_dir)[1]}
    approx = {
        row[:2]: row[2:]
        for row in histories.identifier_estimates(spark, odd_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(all(map(close, approx[key], exact[key])) for key in exact)


def test_identifier_estimates_for_hot_key(spark):
    sizes = dict(zip(IDENTIFIERS, (1, 300, 2_000, 20_000, 200_000)))
    exprs = (f"string(id % {size}) AS {kind}" for kind, size in sizes.items())
    result_df = sharing.estimate_distinct_identifiers(
        spark.range(200_000).selectExpr("'0' AS entity", *exprs)
    )
    assert all(map(close, result_df.first()[1:], sizes.values()))


def test_partner_reach_on_edge_case_data(spark, odd_dir):
    statement = f"""{WITH_HISTORIES}
        SELECT partnercode, strftime(make_timestamp(epoch * 1000000), '%Y-%m') AS month,
            count(*), count(DISTINCT id)
        FROM id_events GROUP BY CUBE (partnercode, month)"""
    exact = {row[:3]: row[3] for row in run_sql(statement, odd_dir)[1]}
    approx = {
        row[:3]: row[3] for row in histories.partner_reach(spark, odd_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(close(approx[key], exact[key]) for key in exact)


def test_partner_summaries_merge_incrementally(spark):
    def make_summary(first_id: int, epoch: int):
        ids = spark.range(first_id, first_id + 30_000)
        events = ids.selectExpr(
            "string(id) AS entity", "'p' AS partnercode", f"{epoch} AS epoch"
        )
        return sharing.partner_summaries(events)

    summaries = make_summary(0, NEW_YEAR).unionByName(
        make_summary(20_000, NEW_YEAR + 40 * DAY)
    )
    overall = (
        sharing.partner_reach(summaries)
        .where("partnercode IS NULL AND month IS NULL")
        .first()
    )
    assert overall.events == 60_000 and close(overall.ids, 50_000)


def test_two_hop_reach_through_overlapping_hubs(spark):
    rng = random.Random(0)
    edges = {
        (str(n), f"m{int(rng.paretovariate(0.3))}")
        for n in range(4_000)
        for _ in range(2)
    }
    ids_by_mobile = defaultdict(set)
    mobiles_by_id = defaultdict(set)
    for key, mobile in edges:
        ids_by_mobile[mobile].add(key)
        mobiles_by_id[key].add(mobile)
    rows = [*edges, ("1", None), ("alone", None)]
    actual = sharing.estimate_two_hop_reach(
        make_df(spark, rows, "id string, mobile string")
    ).collect()
    assert len(actual) == len(mobiles_by_id) and any(row.reach == 0 for row in actual)
    for row in actual:
        exact = (
            len(
                set().union(
                    *(ids_by_mobile[mobile] for mobile in mobiles_by_id[row.id])
                )
            )
            - 1
        )
        assert row.mobiles == len(mobiles_by_id[row.id]) and close(row.reach, exact)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"hub": 90_000, "heavy": 900, "borderline": 300, "light": 149})
    counts.update(map(str, range(300_000 - counts.total())))
    numbers = list(counts.elements())
    random.Random(0).shuffle(numbers)
    events = make_df(spark, zip(numbers), "accountmobile string").withColumns(
        {"entity": F.lit("A"), "epoch": F.lit(0), "contact_mobile": F.lit("")}
    )
    actual = sharing.find_heavy_hitter_links(events).collect()
    assert {row.mobile for row in actual} == {"hub", "heavy", "borderline"}
    assert {row.total for row in actual} == {300_000}
    assert all(abs(row.mentions - counts[row.mobile]) <= 60 for row in actual)


def test_approval_thresholds_match_target_rates(spark):
    rng = np.random.default_rng(0)
    large_sample = np.r_[rng.beta(2, 8, 60_000), [0.5] * 9_000]
    risks = {"large": large_sample, "few": rng.random(7), "one": [0.3]}
    rows = [(month, float(risk)) for month, values in risks.items() for risk in values]
    actual = compute_approval_thresholds(
        make_df(spark, rows, "month string, risk double")
    ).collect()
    assert len(actual) == 15
    for row in actual:
        values = np.asarray(risks[row.month])
        assert row.documents == len(values)
        assert 100 * np.mean(values < row.threshold) <= row.percent + 0.5
        assert 100 * np.mean(values <= row.threshold) >= row.percent - 0.5


def test_injected_device_farm_is_top_ranked_anomaly(spark):
    def make_history(num_events: int, num_devices: int):
        return [
            event(NEW_YEAR + n * DAY, deviceid=f"d{n % num_devices}")
            for n in range(num_events)
        ]

    inliers = {f"id{n}": make_history(5 + n % 20, 1 + n % 2) for n in range(60)}
    events = id_events(
        spark, farm=make_history(20, 20), blank=[event(NEW_YEAR)], **inliers
    )
    ranked_df = rank_anomalies(
        compute_activity_signals(events.withColumn("side", F.lit("id")))
    ).orderBy("rank")
    rows = ranked_df.collect()
    assert (rows[0].entity, rows[0].main_signal, rows[0].devices) == (
        "farm",
        "devices",
        20,
    )
    assert (rows[-1].entity, rows[-1].score, rows[-1].main_signal) == ("blank", 0, None)
    assert [row.rank for row in rows] == list(range(1, 63))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )
