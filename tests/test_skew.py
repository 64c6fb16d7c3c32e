import random

import pytest
from pyspark.sql import functions as F

from riskweave.operators.skew import (
    CHUNK,
    split_join,
    tiled_join,
    top_k,
    with_chunks,
    with_part_number,
    with_global_position,
)
from riskweave.operators.timeline import join_recent_values, with_running_totals
from riskweave.queries import histories, links
from tests.support import (
    assert_same_rows,
    make_df,
    epoch_to_datetime,
    physical_plan,
    written_plans,
)


def make_skewed_df(spark, num_rows=40_000):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "nullif(IF(id % 2 = 0, 'hot', string(id % 999)), '1') AS key",
        "xxhash64(id) AS payload",
    )


def test_split_join_triggers_skew_optimization_unlike_plain_join(spark, as_if_large):
    df = make_skewed_df(spark)
    key_counts = df.groupBy("key").count()

    def aggregate(joined):
        return joined.groupBy("key", "count").agg(F.max("payload")).dropna()

    plain = aggregate(df.join(key_counts, "key"))
    split = aggregate(split_join(df, key_counts, ["key"]))
    assert_same_rows(split, plain)
    assert "skew=true" in physical_plan(split)
    assert "skew=true" not in physical_plan(plain)


def test_consecutive_joins_on_same_key_both_use_skew_optimization(spark, as_if_large):
    df = make_skewed_df(spark)
    key_counts = df.groupBy("key").count()
    first_join = split_join(df, key_counts, ["key"], "left")
    second_join = split_join(
        first_join, key_counts.toDF("key", "again"), ["key"], "left"
    )
    result = second_join.agg(F.max("payload"), F.count_if(F.expr("count = again")))
    assert result.collect()[0][1] == 40_000
    assert physical_plan(result).count("skew=true") == 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_plain_join(spark, as_if_large, how):
    left = make_skewed_df(spark, 300)
    right = make_skewed_df(spark, 100).toDF("key", "other")
    expected = left.join(
        right.toDF("k", "other"), F.expr("key = k AND payload < other"), how
    )
    tiled = tiled_join(
        left, right, ["key"], how, F.expr("payload < other"), chunk_rows=7
    )
    assert_same_rows(tiled, expected.drop("k"))


def test_chunking_splits_only_hot_keys(spark):
    chunk_sizes = (
        with_chunks(make_skewed_df(spark), ["key"], 100)
        .groupBy("key", CHUNK)
        .count()
        .collect()
    )
    assert max(row["count"] for row in chunk_sizes) < 150
    assert {row.key for row in chunk_sizes if row[CHUNK]} == {"hot"}


def test_top_k_limits_before_the_shuffle(spark):
    plan = physical_plan(top_k(make_skewed_df(spark), ["key"], ["payload"], 50))
    assert "50, Partial" in plan


def test_global_positions_are_contiguous_across_range_partitions(spark, as_if_large):
    indexed = with_global_position(
        make_skewed_df(spark, 3_000), ["key", F.desc("payload")]
    )
    sorted_rows = indexed.orderBy("key", F.desc("payload")).collect()
    assert [row.position for row in sorted_rows] == list(range(3_000))


@pytest.mark.parametrize("repeated", [False, True])
@pytest.mark.parametrize("stretch", [1, 16, 1 << 20])
def test_running_totals_match_brute_force(spark, stretch, repeated):
    rng = random.Random(stretch)
    changes = [(rng.choice("aab"), rng.randint(-50, 50), n, n) for n in range(200)]
    probes = [(rng.choice("abc"), rng.randint(-60, 60)) for _ in range(150)]
    result = with_running_totals(
        make_df(spark, probes, "key string, at long"),
        make_df(spark, changes, "key string, at long, total long, least long"),
        ["key"],
        {"total": F.sum, "least": F.min},
        repeated,
        stretch,
    )
    expected = []
    for key, cutoff in probes:
        prior_values = [
            n
            for change_key, epoch, n, _ in changes
            if change_key == key and epoch < cutoff
        ]
        expected.append(
            (
                key,
                cutoff,
                sum(prior_values) if prior_values else None,
                min(prior_values, default=None),
            )
        )
    assert_same_rows(result, expected)


def test_running_totals_scan_changes_once(spark):
    changes = make_skewed_df(spark, 100).selectExpr(
        "key", "payload AS at", "1 AS total", "2 AS least"
    )
    probes = make_df(spark, [("hot", 0)], "key string, at long")
    result = with_running_totals(
        probes, changes, ["key"], {"total": F.sum, "least": F.min}
    )
    result.collect()
    assert "ReusedExchange" in physical_plan(result)


def test_recent_values_match_brute_force(spark):
    rng = random.Random(1)
    events = [
        (rng.choice("ab"), rng.randrange(200), rng.choice("uvwxyz")) for _ in range(150)
    ]
    probes = [(key, cutoff) for key in "abc" for cutoff in range(220)]
    result = join_recent_values(
        make_df(
            spark,
            [(key, epoch_to_datetime(cutoff)) for key, cutoff in probes],
            "key string, cutoff timestamp_ntz",
        ),
        make_df(spark, events, "key string, epoch long, value string"),
        "key",
        "value",
        [1, 7, 40],
    )
    expected = {
        (key, epoch_to_datetime(cutoff), lookback, value)
        for key, cutoff in probes
        for lookback in (1, 7, 40)
        for event_key, epoch, value in events
        if event_key == key and 0 < cutoff - epoch <= lookback
    }
    assert_same_rows(result.distinct(), expected)


def test_part_numbers_follow_sort_order_and_keep_ties_together(spark, as_if_large):
    rng = random.Random(2)
    rows = [(rng.choice("aaaab"), rng.randrange(60)) for _ in range(300)] + [
        ("c", 1),
        ("c", 2),
    ]
    expected = [(k, n, sum(k == j and m < n for j, m in rows) // 20) for k, n in rows]
    assert_same_rows(
        with_part_number(make_df(spark, rows, "key string, n int"), ["key"], "n", 20),
        expected,
    )


@pytest.mark.parametrize(
    "query", [histories.join_link_history, links.declared_mobile_check]
)
def test_id_histories_are_scanned_once(spark, odd_dir, query):
    with written_plans() as plans:
        plans.append(physical_plan(query(spark, odd_dir)))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("id_value" in line for line in scans) == 1
