"""Batch jobs produce the same tables when resumed after an interruption or run twice."""

from datetime import date
from pathlib import Path

import pytest

from riskweave.operators.debounce import debounce
from riskweave.operators.events import FIRST_FEED_ORDER, flatten
from riskweave.plans import features, maintenance, reruns
from riskweave.plans.common import load_events
from riskweave.queries import fingerprints_sql, histories_sql, links_sql
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import (
    CatalogTable,
    FolderTable,
    ResumingTarget,
    TargetConflictError,
)
from tests.support import (
    NEW_YEAR,
    assert_matches_sql,
    assert_same_rows,
    event,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    write_inputs,
)


def match_table(suffix: str):
    return lambda table, *_: table.name.endswith(suffix)


def test_offline_run_resumes_from_last_completed_table(inputs, odd_dir, catalog_target):
    def list_files(name):
        return set(catalog_target.table(name).read().inputFiles())

    with stopped_at(CatalogTable, "set_mark", match_table("id_fingerprints")):
        features.run_offline_features(inputs, catalog_target)
    committed = list_files("edges")
    uncommitted = list_files("id_fingerprints")

    result = features.run_offline_features(inputs, catalog_target)
    assert_matches_sql(result, fingerprints_sql.OFFLINE_FEATURE_RUN, odd_dir)
    assert list_files("edges") == committed and list_files(
        "id_fingerprints"
    ).isdisjoint(uncommitted)
    statements = {
        "cohort_id_histories": links_sql.COHORT_ID_HISTORIES,
        "cohort_mobile_histories": links_sql.COHORT_MOBILE_HISTORIES,
        "ids_per_mobile": fingerprints_sql.IDS_PER_MOBILE,
        "mobiles_per_id": fingerprints_sql.MOBILES_PER_ID,
    }
    for name, statement in statements.items():
        assert_matches_sql(catalog_target.table(name).read(), statement, odd_dir)


def test_only_interrupted_run_with_same_inputs_is_resumed(spark, folder_target):
    def resume(input_version):
        return ResumingTarget.of(folder_target, ["first", "second"], input_version)

    resume("monday").build("first", lambda: spark.range(1))
    assert resume("monday").finished == {"first"}
    assert not resume("tuesday").finished
    resume("monday").build("second", lambda: spark.range(1))
    assert not resume("monday").finished


def test_interrupted_merge_does_not_lose_or_duplicate_events(
    inputs, odd_dir, catalog_target
):
    with stopped_at(CatalogTable, "append", match_table("mobile_histories")):
        maintenance.merge_feed(inputs, catalog_target)
    quarantined = collect_sorted_rows(catalog_target.table("feed_quarantine").read())

    _, uninterrupted_rows = run_sql(histories_sql.MERGE_FEED_INTO_HISTORIES, odd_dir)
    # The ID side was merged despite the interruption, so the retry replays the same feed for it.
    expected = [
        (
            side,
            entity,
            *((before + added, 0) if side == "id" else (before, added)),
            last,
        )
        for side, entity, before, added, last in uninterrupted_rows
    ]
    assert_same_rows(maintenance.merge_feed(inputs, catalog_target), expected)
    assert_same_rows(catalog_target.table("feed_quarantine").read(), quarantined)
    assert {row[-1] for row in quarantined} == {"bad_time", "no_key"}
    assert (
        catalog_target.table("merged_id_histories").read().schema
        == SCHEMAS["id_histories"]
    )


def test_merged_events_keep_their_array_positions(inputs, folder_target):
    merged = maintenance.merge_histories(inputs, folder_target)["id"].read()
    expected = [
        (key, seq, (element or {}).get("eventoccurtime"))
        for key, elements in merged.collect()
        for seq, element in enumerate(elements or [])
    ]
    flattened = flatten(merged, "id", "tie_order")
    assert_same_rows(flattened["entity", "seq", "eventoccurtime"], expected)
    added = flattened.where("tie_order != seq")
    assert (
        added.count()
        == len(expected) - flatten(inputs["id_histories"], "id").count()
        > 0
    )
    assert_same_rows(added.select("tie_order").distinct(), [(FIRST_FEED_ORDER + 1,)])


def test_interrupted_link_refresh_still_reports_changes(inputs, odd_dir, folder_target):
    with stopped_at(FolderTable, "set_mark", lambda _, marker: marker == "applied"):
        maintenance.refresh_link_graph(inputs, folder_target)
    changes = maintenance.refresh_link_graph(inputs, folder_target)
    assert_matches_sql(changes, links_sql.REFRESH_LINK_GRAPH, odd_dir)
    _, old_edges = run_sql(links_sql.LINK_EDGES, odd_dir)
    new_edges = set(old_edges) ^ {row[:2] for row in changes.collect()}

    assert maintenance.refresh_link_graph(inputs, folder_target).isEmpty()
    assert_same_rows(
        folder_target.table("current_edges").read().select("id", "mobile"), new_edges
    )


def test_late_event_suppresses_previously_retained_event(
    spark, tmp_path, folder_target
):
    late_event = event(NEW_YEAR - 200, idnumber="A")
    input_dir = write_inputs(
        tmp_path / "in",
        applications=[("A", "1", "2024-01-01"), ("B", "1", "2024-01-01")],
        id_histories=[
            (key, [event(NEW_YEAR - 100, idnumber=key, deviceid="d")]) for key in "AB"
        ],
        event_feed=[(1, None, *map(late_event.get, SCHEMAS["event_feed"].names[2:]))],
    )

    def refresh():
        inputs = Inputs.in_folder(spark, input_dir)
        return maintenance.refresh_signatures(inputs, folder_target).drop("cutoff")

    unchanged_row = ("B", "01100", "01100", False)
    assert_same_rows(refresh(), [("A", "01100", "01000", True), unchanged_row])
    assert_same_rows(refresh(), [("A", "01000", "01000", False), unchanged_row])


def make_feed_rows(*events: dict) -> list[tuple]:
    return [
        (n, None, *map(e.get, SCHEMAS["event_feed"].names[2:]))
        for n, e in enumerate(events)
    ]


@pytest.fixture
def days(spark, tmp_path):
    """Return inputs for three runs on the same histories, plus a full-rebuild input directory."""

    def make_event(key: str, mobile: str, age_seconds: int, **attributes) -> dict:
        return event(
            NEW_YEAR - age_seconds, idnumber=key, accountmobile=mobile, **attributes
        )

    base_events = [
        make_event("A", "1", 900),
        make_event("B", "2", 900),
        make_event("C", "3", 900),
        make_event("D", "4", -900),
    ]
    # The second feed repeats an action in the same second, so the first feed wins the tie-break.
    feeds = [
        [make_event("A", "5", 800, deviceid="d")],
        [make_event("A", "5", 800), make_event("A", "6", 700)],
        [],
    ]
    initial_apps = [(key, "5", "2024-01-01") for key in "ACD"]
    final_apps = [
        initial_apps[0],
        initial_apps[2],
        ("B", "2", "2024-01-01"),
        ("D", "4", "2024-01-02"),
    ]

    def write_input_dir(name: str, applications: list, events: list, feed: list) -> str:
        return write_inputs(
            tmp_path / name,
            applications=applications,
            id_histories=[
                (key, [e for e in events if e["idnumber"] == key]) for key in "ABCD"
            ],
            mobile_histories=[
                (mobile, [e for e in events if e["accountmobile"] == mobile])
                for mobile in "123456"
            ],
            event_feed=make_feed_rows(*feed),
        )

    runs = []
    for day, (applications, feed) in enumerate(
        zip([initial_apps, final_apps, final_apps], feeds)
    ):
        daily_inputs = Inputs.in_folder(
            spark, write_input_dir(str(day), applications, base_events, feed)
        )
        history_paths = {
            n: f"{tmp_path}/0/{n}.parquet" for n in ("id_histories", "mobile_histories")
        }
        runs.append(Inputs(spark, {**daily_inputs.locations, **history_paths}))
    return runs, write_input_dir(
        "all", final_apps, base_events + feeds[0] + feeds[1], []
    )


def test_incremental_refreshes_match_full_rebuild(days, folder_target):
    (first, second, third), combined_dir = days
    for inputs in (first, second):
        maintenance.refresh_signatures(inputs, folder_target)
    signatures = folder_target.table("current_signatures").read().drop("bucket")
    _, rebuilt = run_sql(fingerprints_sql.REFRESH_FINGERPRINTS, combined_dir)
    assert_same_rows(signatures, [row[:3] for row in rebuilt])

    maintenance.refresh_link_graph(first, folder_target)
    with stopped_at(FolderTable, "replace_partitions"):
        maintenance.refresh_link_graph(second, folder_target)
    maintenance.refresh_link_graph(third, folder_target)
    edges = folder_target.table("current_edges").read().drop("bucket")
    assert_matches_sql(edges, links_sql.LINK_EDGES, combined_dir)


def test_interrupted_reruns_match_full_rebuild(spark, days, folder_target):
    (first, second, _), combined_dir = days
    with stopped_at(FolderTable, "set_mark", match_table("id_fingerprints")):
        reruns.rerun_features(first, folder_target)
    with stopped_at(FolderTable, "set_mark", match_table("merged_id_histories")):
        reruns.rerun_features(second, folder_target)
    result = reruns.rerun_features(second, folder_target)
    assert_matches_sql(result, fingerprints_sql.OFFLINE_FEATURE_RUN, combined_dir)

    with pytest.raises(TargetConflictError, match="copied from other"):
        maintenance.merge_feed(Inputs.in_folder(spark, combined_dir), folder_target)


def test_compaction_preserves_events_and_debounce_results(
    inputs, odd_dir, folder_target
):
    result = maintenance.compact_histories(inputs, folder_target, row_events=7).where(
        "side = 'id'"
    )
    statement = histories_sql.COMPACT_HISTORIES.replace("// 1000", "// 7")
    assert_matches_sql(result, f"{statement} HAVING side = 'id'", odd_dir)

    compacted = inputs.with_tables(
        id_histories=folder_target.table("compacted_id_histories")
    )
    assert_same_rows(
        debounce(load_events(compacted, "id")), debounce(load_events(inputs, "id"))
    )
    before, after = (
        flatten(source["id_histories"], "id", "event")["entity", "event"]
        for source in (inputs, compacted)
    )
    quarantined = (
        folder_target.table("history_quarantine")
        .read()
        .where("side = 'id'")
        .drop("side")
    )
    assert_same_rows(after.union(quarantined), before)
    with pytest.raises(TargetConflictError):
        maintenance.compact_histories(compacted, folder_target)


def test_backfill_writes_only_incomplete_or_requested_months(
    inputs, odd_dir, folder_target
):
    def list_files():
        table_dir = Path(folder_target.table("signature_snapshots").name)
        return set(table_dir.glob("snapshot=*/*.parquet"))

    with stopped_at(FolderTable, "replace_partitions", lambda *_: bool(list_files())):
        maintenance.backfill_signatures(inputs, folder_target)
    partial_run_files = list_files()
    maintenance.backfill_signatures(inputs, folder_target)
    all_files = list_files()
    assert partial_run_files < all_files

    recomputed = maintenance.backfill_signatures(
        inputs, folder_target, months=[date(2024, 1, 15)]
    )
    assert {path.parent.name for path in list_files() ^ all_files} == {
        "snapshot=2024-01-01"
    }
    assert_matches_sql(recomputed, fingerprints_sql.FINGERPRINT_BACKFILL, odd_dir)


def test_reruns_write_zstd_compressed_files(days, folder_target):
    (first, *_), _ = days
    reruns.rerun_features(first, folder_target)
    for name in (
        *features.FEATURE_TABLES,
        "merged_id_histories",
        "merged_mobile_histories",
    ):
        files = folder_target.table(name).read().inputFiles()
        assert files and all(path.endswith(".zstd.parquet") for path in files)
