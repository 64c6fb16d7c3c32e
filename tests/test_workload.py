"""Test that keys are routed by workload, not row count, and all routes return the same rows.

All IDs, numbers and events are synthetic.
"""

import json
import os
import random
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import riskweave
from riskweave.operators.links import TREE, rank_history_links
from riskweave.operators.neighbourhoods import ListTooLargeError
from riskweave.operators.signatures import history_boundary_events, witnesses
from riskweave.operators.workload import (
    GATHERED,
    KEYS_PER_TASK,
    SPREAD,
    plan_event_routes,
    history_sizes,
    plan_routes,
)
from riskweave.plans import features, maintenance
from riskweave.plans.common import load_cutoffs, load_events
from riskweave.queries import (
    fingerprints,
    fingerprints_sql,
    histories,
    histories_sql,
    links,
    links_sql,
)
from riskweave.sources.inputs import Inputs
from riskweave.sources.tables import Target
from tests.support import (
    DAY,
    NEW_YEAR,
    assert_matches_sql,
    assert_same_rows,
    event,
    make_df,
    epoch_to_datetime,
    physical_plan,
    write_inputs,
    written_plans,
)

PLACEHOLDERS = {"id": "0" * 18, "mobile": "1" * 11}
WORKLOAD_COLUMNS = "key string, work long, route string"


def skewed_tables(max_events_per_row: int) -> dict[str, list[tuple]]:
    """Build input tables where each placeholder key has a third of all events.

    Each history row holds at most ``max_events_per_row`` events. ``agent`` has many applications,
    ``broker`` has very large contact lists, and ``regular`` has as many applications as ``agent``
    but negligible history.
    """
    rng = random.Random(0)

    def make_event(key: str, mobile: str, num_contacts: int) -> dict:
        contacts = [int(rng.paretovariate(0.3)) for _ in range(num_contacts)]
        return event(
            NEW_YEAR - rng.randrange(900 * DAY),
            idnumber=key,
            accountmobile=mobile,
            deviceid=f"d{rng.randrange(5_000)}",
            qqnumber=f"q{rng.randrange(12)}" if rng.random() < 0.001 else None,
            contact_mobile=str(contacts) if contacts else None,
        )

    def random_key() -> str:
        return str(rng.randrange(1_500))

    events = [
        make_event(PLACEHOLDERS["id"], random_key(), rng.randrange(3))
        for _ in range(9_000)
    ]
    events += [
        make_event(random_key(), PLACEHOLDERS["mobile"], rng.randrange(3))
        for _ in range(9_000)
    ]
    events += [
        make_event(random_key(), random_key(), rng.randrange(3)) for _ in range(8_400)
    ]
    events += [make_event("agent", random_key(), 3) for _ in range(580)]
    events += [make_event("broker", "7", 1_500) for _ in range(20)]

    def build_histories(attribute: str) -> list[tuple]:
        events_by_key = defaultdict(list)
        for record in events:
            events_by_key[record[attribute]].append(record)
        groups = (
            (key, group, range(0, len(group), max_events_per_row))
            for key, group in events_by_key.items()
        )
        return [
            (key, group[i : i + max_events_per_row])
            for key, group, offsets in groups
            for i in offsets
        ]

    application_counts = {
        PLACEHOLDERS["id"]: 9,
        "agent": 90,
        "broker": 40,
        "regular": 90,
    }
    application_counts |= {str(n): 1 for n in range(1_500)}
    applications = [
        (
            key,
            rng.choice([PLACEHOLDERS["mobile"], random_key(), random_key()]),
            str(epoch_to_datetime(NEW_YEAR - age)),
        )
        for key, count in application_counts.items()
        for age in rng.sample(range(0, 910 * DAY, DAY), count)
    ]
    return {
        "applications": applications,
        "id_histories": build_histories("idnumber"),
        "mobile_histories": build_histories("accountmobile"),
    }


@pytest.fixture(scope="module")
def one_row_dir(tmp_path_factory):
    """Inputs with all of a key's events in a single row."""
    return write_inputs(tmp_path_factory.mktemp("one_row"), **skewed_tables(10**9))


@pytest.fixture(scope="module")
def compacted_dir(spark, tmp_path_factory):
    """Inputs with the same events split into small rows, then merged by ``compact_histories``."""
    tables = skewed_tables(2)
    base_dir = tmp_path_factory.mktemp("compacted")
    target = Target(spark, f"{base_dir}/saved")
    fragmented_inputs = Inputs.in_folder(
        spark, write_inputs(base_dir / "fragmented", **tables)
    )
    maintenance.compact_histories(fragmented_inputs, target)
    for name in ("id_histories", "mobile_histories"):
        tables[name] = target.table(f"compacted_{name}").read().collect()
    return write_inputs(base_dir / "inputs", **tables)


@pytest.fixture(params=["one_row_dir", "compacted_dir"])
def skewed_dir(request):
    return request.getfixturevalue(request.param)


def test_default_settings_detect_placeholders_as_hot_keys_despite_few_rows(
    spark, skewed_dir
):
    sizes_df = histories.history_sizes(spark, skewed_dir)
    assert_matches_sql(sizes_df, histories_sql.HISTORY_SIZES, skewed_dir)
    for side, placeholder in PLACEHOLDERS.items():
        side_sizes_df = history_sizes(
            Inputs.in_folder(spark, skewed_dir)[f"{side}_histories"], side
        )
        (hot_row,) = (
            plan_event_routes(side_sizes_df, side)
            .select(side_sizes_df, SPREAD)
            .collect()
        )
        assert (hot_row[side], hot_row.events) == (
            placeholder,
            9_000,
        ) and hot_row.history_rows <= 9


def test_link_routes_depend_on_event_contact_and_cutoff_counts(spark, compacted_dir):
    routes_df = links.link_routes(spark, compacted_dir)
    assert_matches_sql(routes_df, links_sql.LINK_ROUTES, compacted_dir)
    hot_routes_df = routes_df.where(F.col("route") != GATHERED)["id", "route"]
    assert_same_rows(
        hot_routes_df,
        [(PLACEHOLDERS["id"], SPREAD), ("broker", SPREAD), ("agent", TREE)],
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (links.top_links, links_sql.TOP_LINKS),
        (links.top_links_lookback, links_sql.TOP_LINKS_LOOKBACK),
        (fingerprints.entity_fingerprints, fingerprints_sql.ENTITY_FINGERPRINTS),
        (fingerprints.id_fingerprints, fingerprints_sql.ID_FINGERPRINTS),
        (fingerprints.mobile_fingerprints, fingerprints_sql.MOBILE_FINGERPRINTS),
        (fingerprints.identifier_counts, fingerprints_sql.IDENTIFIER_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_compacted_hot_keys_are_split_and_results_match_sql(
    spark, compacted_dir, query, statement
):
    result_df = query(spark, compacted_dir)
    assert "Union" in physical_plan(result_df)
    assert_matches_sql(result_df, statement, compacted_dir)


def test_signatures_repartition_only_oversized_rows(spark, one_row_dir, compacted_dir):
    fingerprints_df = fingerprints.id_fingerprints(spark, one_row_dir)
    assert "RoundRobin" in physical_plan(fingerprints_df)
    assert_matches_sql(fingerprints_df, fingerprints_sql.ID_FINGERPRINTS, one_row_dir)
    assert "RoundRobin" not in physical_plan(
        fingerprints.id_fingerprints(spark, compacted_dir)
    )


def test_edge_case_results_match_across_routes(inputs, odd_dir, as_if_large):
    histories_df = inputs["id_histories"]
    boundary_df = history_boundary_events(
        histories_df, "id", histories_df, task_events=2
    )
    assert_same_rows(boundary_df, witnesses(load_events(inputs, "id")))
    ranked_df = rank_history_links(load_cutoffs(inputs), histories_df, task_events=2)
    assert_matches_sql(
        ranked_df.withColumnRenamed("link", "mobile"), links_sql.TOP_LINKS, odd_dir
    )
    assert "Union" in physical_plan(boundary_df) and "Union" in physical_plan(ranked_df)


def test_stale_sizes_change_routing_but_not_results(inputs, odd_dir):
    histories_df = inputs["id_histories"]
    inflated_count = F.expr("IF(id IN ('A', 'B', 'bare', 'idle'), 1000000, 0)")
    stale_sizes_df = (
        history_sizes(histories_df, "id")
        .where("id != 'C'")
        .withColumn("events", inflated_count)
    )
    ranked_df = rank_history_links(
        load_cutoffs(inputs), histories_df, "deviceid", sizes=stale_sizes_df
    )
    assert "RoundRobin" in physical_plan(ranked_df)
    assert_matches_sql(ranked_df, links_sql.TOP_DEVICE_LINKS, odd_dir)


def test_non_skewed_keys_are_shuffled_once(inputs, as_if_large):
    histories_df = inputs["id_histories"]
    plan = physical_plan(history_boundary_events(histories_df, "id", histories_df))
    # The second Exchange shuffles the requested keys.
    assert plan.count("Exchange") == 2


def test_non_skewed_keys_are_shuffled_once_when_hot_key_is_present(
    spark, compacted_dir
):
    histories_df = Inputs.in_folder(spark, compacted_dir)["id_histories"]
    plan = physical_plan(history_boundary_events(histories_df, "id", histories_df))
    non_skewed_branch = [line for line in plan.splitlines() if line.startswith("   :")]
    assert sum("Exchange hashpartitioning" in line for line in non_skewed_branch) == 1


@pytest.mark.parametrize("tasks", [1, 10, 1_000])
def test_spread_keys_per_task_are_bounded_under_heavy_load(spark, tasks):
    work_by_key = {str(rank): 10**9 // rank for rank in range(1, 2_000)}
    rows = [
        *((key, work, None) for key, work in work_by_key.items()),
        ("busy", 10**15, TREE),
    ]
    routes = plan_routes(make_df(spark, rows, WORKLOAD_COLUMNS), tasks=tasks)
    threshold = sum(work_by_key.values()) / (KEYS_PER_TASK * tasks)
    expected = [(key,) for key, work in work_by_key.items() if work > threshold]
    assert_same_rows(routes.keys(SPREAD), expected)
    assert len(expected) < KEYS_PER_TASK * tasks
    assert routes.in_use == ({TREE, SPREAD} if expected else {TREE})


def test_empty_or_light_workloads_use_no_skew_routes(spark):
    assert not plan_routes(make_df(spark, [], WORKLOAD_COLUMNS)).in_use
    assert not plan_routes(
        make_df(spark, [("light", 1, None)], WORKLOAD_COLUMNS)
    ).in_use


def test_offline_run_reads_each_history_once_and_reuses_its_sizes(
    spark, compacted_dir, folder_target
):
    inputs = Inputs.in_folder(spark, compacted_dir)
    with written_plans() as plans:
        result_df = features.run_offline_features(inputs, folder_target)
    assert_matches_sql(result_df, fingerprints_sql.OFFLINE_FEATURE_RUN, compacted_dir)
    scans = [name for plan in plans for name in plan.tables]
    assert (
        scans.count("id_histories.parquet")
        == scans.count("mobile_histories.parquet")
        == 1
    )
    assert (
        scans.count("out_id_history_sizes"),
        scans.count("out_mobile_history_sizes"),
    ) == (2, 1)
    assert sum("octet_length" in plan for plan in plans) == 2

    saved_sizes_df = (
        folder_target.table("mobile_history_sizes")
        .read()
        .withColumnRenamed("mobile", "entity")
    )
    statement = f"""SELECT * EXCLUDE (side, route) FROM ({histories_sql.HISTORY_SIZES})
        SEMI JOIN ({links_sql.COHORT_KEYS}) USING (side, entity) WHERE side = 'mobile'"""
    assert_matches_sql(saved_sizes_df, statement, compacted_dir)


def test_list_too_large_error_names_roll_up_tables(spark, folder_target):
    chunks = [("hub", 0, ["a"]), ("hub", 1, ["b"])]
    roll_ups = {
        side: folder_target.save(
            name, make_df(spark, chunks, "a string, b long, c array<string>")
        )
        for side, name in features.ROLL_UP_TABLES.items()
    }
    with pytest.raises(
        ListTooLargeError, match="out_mobiles_per_id and .*out_ids_per_mobile"
    ):
        features.Neighbourhoods(folder_target, {}, roll_ups).lists(max_bytes=40)


def shuffled_rows_by_stage(event_log: Path) -> list[list[int]]:
    """Return per-task shuffle record counts, grouped by stage.

    Each count is the larger of records read and written, or 0 if the task read no shuffle records.
    """
    counts_by_stage = defaultdict(list)
    for line in event_log.read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            task_end = json.loads(line)
            records_read = task_end["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            records_written = task_end["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            counts_by_stage[task_end["Stage ID"]].append(
                records_read and max(records_read, records_written)
            )
    return list(counts_by_stage.values())


def test_hot_key_events_are_distributed_across_tasks(one_row_dir, tmp_path):
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": tmp_path,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxPlanStringLength": 100,
        "spark.sql.shuffle.partitions": 12,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.checkpoint.dir": tmp_path / "checkpoints",
        "spark.sql.warehouse.dir": tmp_path / "warehouse",
    }
    conf_args = " ".join(f"--conf {name}={value}" for name, value in spark_conf.items())
    query_args = [
        "query",
        "entity_fingerprints",
        "--data-dir",
        one_row_dir,
        "--target",
        f"{tmp_path}/o",
    ]
    subprocess.run(
        [sys.executable, "-m", "riskweave", "--master", "local[4]", *query_args],
        cwd=Path(riskweave.__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{conf_args} pyspark-shell"},
        capture_output=True,
        check=True,
        timeout=600,
    )
    (event_log,) = tmp_path.glob("local-*")
    large_stages = [
        row_counts
        for row_counts in shuffled_rows_by_stage(event_log)
        if sum(row_counts) >= 9_000
    ]
    assert len(large_stages) >= 4
    assert all(max(row_counts) < sum(row_counts) / 6 for row_counts in large_stages)
