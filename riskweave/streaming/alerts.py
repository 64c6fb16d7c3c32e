"""Fraud alerts raised from the live event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import is_non_empty
from riskweave.functions.times import SECONDS_PER_DAY, from_epoch, to_epoch
from riskweave.operators.applications import is_usable, normalize
from riskweave.operators.events import is_loan
from riskweave.operators.sharing import explode_identifiers
from riskweave.operators.skew import semi_join_keys, tiled_join
from riskweave.plans.common import load_events
from riskweave.sources.inputs import Inputs
from riskweave.sources.lookup import LookupTable
from riskweave.sources.scratch import materialize
from riskweave.sources.tables import TargetConflictError
from riskweave.streaming.feed import read_id_event_stream, deduplicate_events
from riskweave.streaming.repeats import deduplicate_rows
from riskweave.streaming.sinks import RunningJob, StreamTarget

TAKEOVER_KINDS = ("accountmobile", "deviceid")

PERIOD_SECONDS = SECONDS_PER_DAY
PERIOD_STEP_SECONDS = SECONDS_PER_DAY // 4
FOLLOW_UP_SECONDS = 7 * SECONDS_PER_DAY
FOLLOW_UP_COLUMNS = "id string, cutoff timestamp_ntz, event_id long, partnercode string, seconds_after long"


def new_links(inputs: Inputs, target: StreamTarget) -> RunningJob:
    """Flag each mobile or device that a known ID uses although its history has never shown it.

    The histories are boiled down to their distinct identifiers once, when the job starts. Only
    an identifier's earliest live use is looked up in them, and a batch reads just its IDs' share.
    """
    use = ["id", "kind", "identifier"]
    identifiers = LookupTable.save(
        load_events(inputs, "id")
        .unpivot("entity", list(TAKEOVER_KINDS), "kind", "identifier")
        .toDF(*use)
        .distinct(),
        "id",
    )
    earliest = (
        explode_identifiers(
            read_id_event_stream(inputs), TAKEOVER_KINDS, "entity", "epoch", "event_id"
        )
        .withColumnRenamed("entity", "id")
        .groupBy(*use)
        .agg(F.min(F.struct("epoch", "event_id")).alias("first"))
        .selectExpr(*use, "first.event_id", "first.epoch AS first_epoch")
    )
    table = target.upsert_table("new_links", earliest.schema.toDDL(), use)

    def flag(uses: DataFrame, batch_id: int) -> None:
        uses = materialize(uses)
        past = identifiers.around(uses.select("id"))
        # Asked in this direction, a small batch is broadcast and the past is never shuffled.
        familiar = past.join(uses, use, "left_semi")
        unfamiliar = uses.join(familiar, use, "left_anti")
        table.write(semi_join_keys(unfamiliar, "id", past.select("id")), batch_id)

    return RunningJob([target.each_batch("new_links", earliest, flag)], table.read)


def borrowing_alerts(
    inputs: Inputs, target: StreamTarget, min_partners: int = 3
) -> RunningJob:
    """Alert on each ID and sliding 24-hour period with loan requests to several partners."""
    latest_start = F.col("epoch") - F.col("epoch") % PERIOD_STEP_SECONDS
    starts = (
        latest_start - back for back in range(0, PERIOD_SECONDS, PERIOD_STEP_SECONDS)
    )
    each_period = F.explode(F.array(*map(from_epoch, starts))).alias("period_start")
    loans = read_id_event_stream(inputs).where(is_loan() & is_non_empty("partnercode"))
    loans = loans.selectExpr("entity AS id", "event_id", "epoch", "partnercode")

    requests = deduplicate_events(loans).select("id", each_period, "event_id")
    first_requests = deduplicate_rows(loans.select("id", each_period, "partnercode"))
    period = ["id", "period_start"]
    alerts = (
        requests.unionByName(first_requests, allowMissingColumns=True)
        .groupBy(*period)
        .agg(
            F.count("partnercode").alias("partners"),
            F.count("event_id").alias("events"),
        )
        .where(F.col("partners") >= min_partners)
    )
    table = target.upsert_table("borrowing_alerts", alerts.schema.toDDL(), period)
    return RunningJob(
        [target.each_batch("borrowing_alerts", alerts, table.write)], table.read
    )


def _join_followups(applied: DataFrame, requested: DataFrame) -> DataFrame:
    """Match the applications among some arrivals with the loan requests among others.

    A request meets only its ID's applications of two weeks, and a busy ID's week is tiled.
    """
    first_week = F.floor(F.col("at") / FOLLOW_UP_SECONDS)
    applications = (
        applied.dropna(subset="cutoff")
        .select("id", "cutoff", to_epoch("cutoff").alias("at"))
        .withColumn("week", F.explode(F.array(first_week, first_week + 1)))
    )
    loans = (
        requested.dropna(subset="epoch")
        .drop("cutoff")
        .withColumn("week", F.floor(F.col("epoch") / FOLLOW_UP_SECONDS))
    )
    after = F.col("epoch") - F.col("at")
    in_time = after.between(1, FOLLOW_UP_SECONDS)
    matches = tiled_join(
        loans, applications, ["id", "week"], where=in_time, left_is_saved=True
    )
    return matches.select(
        "id", "cutoff", "event_id", "partnercode", after.alias("seconds_after")
    )


def application_followups(inputs: Inputs, target: StreamTarget) -> RunningJob:
    """Match live applications with the applicant's loan requests in the following week.

    Either side may arrive first, so each application and request is saved, once. A batch is matched
    with itself and with the earlier arrivals of its IDs, and a match is written by the batch that
    brings its later half. The stream's own state only tells new rows from repeated ones.
    """
    if target.remembered("followups_salts", 0):
        raise TargetConflictError(
            f"{target.folder} holds follow-ups in an older layout"
        )
    usable = normalize(inputs.stream("applications")).where(is_usable())
    requests = read_id_event_stream(inputs).where(is_loan())
    arrivals = deduplicate_rows(usable.select("id", "cutoff")).unionByName(
        deduplicate_events(
            requests.selectExpr("event_id", "entity AS id", "epoch", "partnercode")
        ),
        allowMissingColumns=True,
    )
    keys = ["id", "cutoff", "event_id"]
    arrived = target.upsert_table("followup_arrivals", arrivals.schema.toDDL(), keys)
    table = target.upsert_table("followups", FOLLOW_UP_COLUMNS, keys)

    def match(new: DataFrame, batch_id: int) -> None:
        new = materialize(new)
        earlier = materialize(arrived.read(before_batch=batch_id, of=new.select("id")))
        of_new_applications = _join_followups(new, new.unionByName(earlier))
        table.write(of_new_applications.union(_join_followups(earlier, new)), batch_id)
        arrived.write(new, batch_id)

    return RunningJob([target.each_batch("followups", arrivals, match)], table.read)
