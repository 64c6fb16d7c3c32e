"""Streaming matches batch results regardless of arrival order, batch boundaries and restarts."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskweave.queries import streams_sql
from riskweave.session import PUSHED_LIST_SETTING, setting
from riskweave.sources.inputs import Inputs, get_input_paths
from riskweave.sources.lookup import ADDRESS, PUSHED_LISTS, LookupTable
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import FolderTable, TargetConflictError
from riskweave.streaming import alerts, decisions, feed
from riskweave.streaming.repeats import deduplicate_rows
from riskweave.streaming.sinks import StreamTarget, UpsertTable
from tests.support import (
    NEW_YEAR,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    epoch_to_datetime,
    stopped_at,
    write_inputs,
)

STREAMING_INPUTS = ("event_feed", "applications", "token_documents")
JOBS = {
    feed.ingest_events: streams_sql.INGEST_EVENTS,
    feed.debounce_events: streams_sql.DEBOUNCE_EVENTS,
    feed.top_links: streams_sql.TOP_LINKS,
    feed.signatures: streams_sql.SIGNATURES,
    alerts.new_links: streams_sql.NEW_LINKS,
    alerts.borrowing_alerts: streams_sql.BORROWING_ALERTS,
    alerts.application_followups: streams_sql.APPLICATION_FOLLOWUPS,
    decisions.application_features: streams_sql.APPLICATION_FEATURES,
    decisions.latest_scores: streams_sql.LATEST_SCORES,
}
# The other jobs only aggregate, and Spark already does partial aggregation before the shuffle.
DEDUPLICATING_JOBS = [
    feed.ingest_events,
    feed.debounce_events,
    feed.top_links,
    alerts.borrowing_alerts,
    alerts.application_followups,
    decisions.application_features,
]


@pytest.fixture
def deliver(spark, odd_tables, odd_dir, tmp_path):
    """Return a function that writes one random half of each streaming input and runs a job."""
    locations = get_input_paths(odd_dir) | {
        name: str(tmp_path / name) for name in STREAMING_INPUTS
    }

    def write_half_and_run(half: int, job):
        for name in STREAMING_INPUTS:
            rows = random.Random(0).sample(odd_tables[name], len(odd_tables[name]))
            (tmp_path / name).mkdir(exist_ok=True)
            batch = make_arrow_table(rows[half::2], SCHEMAS[name])
            pq.write_table(batch, tmp_path / name / f"{half}.parquet")
        with setting(spark, "spark.sql.shuffle.partitions", "2"):
            target = StreamTarget(spark, str(tmp_path / "out"))
            return job(Inputs(spark, locations), target).result()

    return write_half_and_run


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_out_of_order_input_with_restart_matches_batch(deliver, odd_dir, job):
    deliver(0, job)
    assert_matches_sql(deliver(1, job), JOBS[job], odd_dir)


def test_batch_that_fails_after_writing_is_replayed(deliver, odd_dir):
    deliver(0, feed.top_links)
    with stopped_at(FolderTable, "set_mark", raises=StreamingQueryException):
        deliver(1, feed.top_links)
    assert_matches_sql(deliver(1, feed.top_links), streams_sql.TOP_LINKS, odd_dir)


@pytest.fixture(scope="module")
def flooded_dir(odd_tables, tmp_path_factory):
    """Write the edge-case tables plus 30,000 copies of a synthetic loan request and application."""
    request = dict.fromkeys(SCHEMAS["event_feed"].names) | {
        "event_id": -1,
        "received_at": epoch_to_datetime(NEW_YEAR + 60),
        "eventoccurtime": str(NEW_YEAR + 60),
        "partnercode": "lender",
        "eventtype": "Loan",
        "idnumber": "resent",
        "accountmobile": "100",
    }
    duplicate_rows = {
        "event_feed": [*request.values()],
        "applications": ["resent", "100", "2024-01-01"],
    }
    skewed_tables = {
        name: [*odd_tables[name], *[row] * 30_000]
        for name, row in duplicate_rows.items()
    }
    return write_inputs(
        tmp_path_factory.mktemp("flooded"), **odd_tables | skewed_tables
    )


@pytest.mark.parametrize("job", DEDUPLICATING_JOBS, ids=lambda job: job.__name__)
def test_bulk_duplicates_are_dropped_before_the_shuffle(
    spark, flooded_dir, tmp_path, job
):
    running_job = job(
        Inputs.in_folder(spark, flooded_dir), StreamTarget(spark, str(tmp_path))
    )
    assert_matches_sql(running_job.result(), JOBS[job], flooded_dir)
    shuffled_duplicate_counts = [
        state.customMetrics["numDroppedDuplicateRows"]
        for query in running_job.queries
        for progress in query.recentProgress
        for state in progress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert shuffled_duplicate_counts and max(shuffled_duplicate_counts) < 300


@pytest.mark.parametrize("keys", [["key"], []])
def test_deduplicates_across_arrow_batches_and_treats_nulls_as_equal(spark, keys):
    unique_rows = [(None, "none"), (0, None), (1, ""), (2, "")]
    schema = "key long, text string"
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_same_rows(
            deduplicate_rows(make_df(spark, unique_rows * 20, schema), keys),
            unique_rows,
        )
    assert deduplicate_rows(make_df(spark, [], schema), keys).isEmpty()


def test_upserts_replace_all_rows_per_key_and_reads_start_from_snapshot(
    spark, tmp_path
):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], batches_per_snapshot=2)
    assert table.read().isEmpty()
    batches = [[("a", 1), ("a", 2), ("b", 1)], [("a", 3)], [("c", 1), ("b", 2)]]
    for batch_id in (0, 1, 1, 2):
        table.write(make_df(spark, batches[batch_id], schema), batch_id)
    with stopped_at(FolderTable, "set_mark"):
        table.write(make_df(spark, [("a", 9)], schema), 3)

    assert_same_rows(table.read(), [("a", 3), ("b", 2), ("c", 1)])
    assert_same_rows(table.read(before_batch=1), batches[0])
    scanned_dirs = re.findall(
        r"/((?:snapshot|batch)-\d+)/", " ".join(table.read().inputFiles())
    )
    assert set(scanned_dirs) == {"snapshot-1", "batch-2"}
    lookup_keys = make_df(spark, [("a",), ("c",), ("a",)], "key string")
    assert_same_rows(table.read(of=lookup_keys), [("a", 3), ("c", 1)])


def test_superseded_dirs_are_removed_by_the_run_that_wrote_them(spark, tmp_path):
    for batch_ids in (range(1), range(1, 6)):
        table = UpsertTable(
            spark, str(tmp_path), "id long", ["id"], batches_per_snapshot=2
        )
        for batch_id in batch_ids:
            table.write(spark.range(batch_id, batch_id + 1), batch_id)
    remaining_dirs = {path.name for path in tmp_path.iterdir()}
    assert remaining_dirs == {
        "batch-0",
        "snapshot-3",
        "batch-4",
        "batch-5",
        "snapshot-5",
    }
    assert table.superseded() == [f"{tmp_path}/batch-0"]
    assert_same_rows(table.read(before_batch=5), spark.range(5))


@pytest.mark.parametrize("keys", [1, 300])
def test_lookup_prunes_partitions_by_batch_keys(spark, tmp_path, keys):
    table = LookupTable.save(spark.range(2_000), "id", str(tmp_path))
    bucket_rows = table.rows.where("bucket = 0").select("id").collect()
    # Corrupt the other partitions' files so that reading any of them fails.
    for path in tmp_path.glob("bucket=[!0]/*.parquet"):
        path.write_bytes(bytes(path.stat().st_size))
    with setting(spark, PUSHED_LIST_SETTING, "2"):
        result = table.around(make_df(spark, bucket_rows[:keys], "id long"))
    assert_same_rows(
        result, bucket_rows if keys > 2 * PUSHED_LISTS else bucket_rows[:keys]
    )


@pytest.fixture(scope="module")
def large_lookup_table(spark):
    df = spark.range(2_000_000).selectExpr("string(id DIV 2) AS key", "id AS value")
    return LookupTable.save(df, "key", page_rows=100)


@pytest.mark.parametrize("list_length", ["10", "128"])
def test_thousand_key_lookup_scans_small_fraction_of_rows(
    spark, large_lookup_table, list_length
):
    lookup_keys = range(0, 1_000_000, 1_000)
    with setting(spark, PUSHED_LIST_SETTING, list_length):
        result = large_lookup_table.around(
            make_df(spark, [(str(n),) for n in lookup_keys], "key string")
        )
        assert_same_rows(
            result, [(str(n), 2 * n + offset) for n in lookup_keys for offset in (0, 1)]
        )
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2_000 <= scan.metrics().apply("numOutputRows").value() < 2_000_000 / 15


def test_lookup_finds_rows_with_null_address(spark):
    table = LookupTable.save(spark.range(50), "id")
    null_address_df = table.rows.withColumn(ADDRESS, F.lit(None).cast("long"))
    result = LookupTable(null_address_df, "id", table.buckets).around(spark.range(7, 8))
    assert (7,) in result.collect()
    assert table.around(spark.range(0)).isEmpty()


def test_salt_count_persists_when_shuffle_partitions_change(spark, tmp_path):
    assert [
        StreamTarget(spark, str(tmp_path)).remembered("salts", n) for n in (3, 9)
    ] == [3, 3]


def test_followups_store_one_state_row_per_input_row(spark, tmp_path):
    # Synthetic applicants, each with one loan request a minute after applying.
    keys = [str(n) for n in range(40)]
    event_time = str(NEW_YEAR + 60)
    input_dir = write_inputs(
        tmp_path / "in",
        applications=[(key, None, "2024-01-01") for key in keys],
        event_feed=[
            (int(key), None, event_time, "lender", "Loan", key, *[None] * 5)
            for key in keys
        ],
    )
    target = StreamTarget(spark, str(tmp_path / "out"))
    running_job = alerts.application_followups(
        Inputs.in_folder(spark, input_dir), target
    )
    assert (
        assert_matches_sql(
            running_job.result(), streams_sql.APPLICATION_FOLLOWUPS, input_dir
        )
        == 40
    )
    assert (
        sum(
            state.numRowsTotal
            for state in running_job.queries[0].lastProgress.stateOperators
        )
        == 80
    )


def test_followups_recover_from_failure_between_table_writes(deliver, odd_dir):
    def is_arrivals_table(table, _) -> bool:
        return "followup_arrivals" in table.name

    job = alerts.application_followups
    deliver(0, job)
    with stopped_at(
        FolderTable, "set_mark", is_arrivals_table, StreamingQueryException
    ):
        deliver(1, job)
    assert_matches_sql(deliver(1, job), JOBS[job], odd_dir)


def test_followups_reject_legacy_salted_join_state(spark, inputs, tmp_path):
    target = StreamTarget(spark, str(tmp_path))
    target.remembered("followups_salts", 5)
    with pytest.raises(TargetConflictError, match="older layout"):
        alerts.application_followups(inputs, target)
