"""Streaming features and scores for incoming applications and documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import empty_to_null
from riskweave.operators.applications import distinct_cutoffs, is_usable, normalize
from riskweave.operators.links import mentions, rank_links
from riskweave.operators.signatures import look_up_signature, witnesses
from riskweave.operators.skew import semi_join_keys, split_join
from riskweave.plans.common import load_events, build_explainer, build_model
from riskweave.plans.scoring import score_and_explain_documents, with_applicant
from riskweave.sources.inputs import Inputs
from riskweave.sources.lookup import LookupTable
from riskweave.sources.schemas import SIDE_KEYS
from riskweave.sources.scratch import materialize
from riskweave.streaming.repeats import deduplicate_rows
from riskweave.streaming.sinks import RunningJob, StreamTarget

FEATURE_COLUMNS = (
    "id string, mobile string, cutoff timestamp_ntz, links array<string>, "
    "id_signature string, mobile_signature string"
)
SCORE_COLUMNS = "id string, doc_id long, doc_date date, risk double, reasons string"


def application_features(inputs: Inputs, target: StreamTarget) -> RunningJob:
    """Enrich each new application with its ranked links and its ID and mobile signatures.

    Historical events are reduced to lookup tables of ``mentions`` and ``witnesses`` once, at job
    startup. Each micro-batch prunes these lookups by its own applicants.
    """
    application_keys = ["id", "mobile", "cutoff"]
    signature_lookups = {
        side: LookupTable.save(witnesses(load_events(inputs, side)), "entity")
        for side in SIDE_KEYS
    }
    mention_lookup = LookupTable.save(mentions(load_events(inputs, "id")), "id")
    table = target.upsert_table(
        "application_features", FEATURE_COLUMNS, application_keys
    )

    def add_features(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        links_by_rank = F.sort_array(F.collect_list(F.struct("rank", "link")))["link"]
        links = (
            rank_links(
                distinct_cutoffs(batch_df), mention_lookup.around(batch_df.select("id"))
            )
            .groupBy("id", "cutoff")
            .agg(links_by_rank.alias("links"))
        )
        features = split_join(batch_df, links, ["id", "cutoff"], "left")
        for side, lookup in signature_lookups.items():
            keys = batch_df.select(side)
            features = look_up_signature(
                features, side, semi_join_keys(lookup.around(keys), "entity", keys)
            )
            features = features.withColumnRenamed("signature", f"{side}_signature")
        table.write(
            features.withColumn("links", F.coalesce("links", F.array())), batch_id
        )

    new_applications = deduplicate_rows(
        normalize(inputs.stream("applications"))
        .where(is_usable())
        .withColumn("mobile", empty_to_null("mobile"))
        .select(*application_keys)
    )
    query = target.each_batch("application_features", new_applications, add_features)
    return RunningJob([query], table.read)


def latest_scores(inputs: Inputs, target: StreamTarget) -> RunningJob:
    """Maintain the score and reasons for each applicant's latest document.

    State tracks the latest document per ID, so a late-arriving older document never overwrites
    it. Documents without an ID or a date are quarantined.
    """
    model = build_model(inputs)
    explainer = build_explainer(inputs)
    documents = with_applicant(inputs.stream("token_documents"))
    has_id_and_date = F.col("id").isNotNull() & F.col("doc_date").isNotNull()
    latest_documents = (
        documents.where(has_id_and_date)
        .groupBy("id")
        .agg(F.max(F.struct("doc_date", "doc_id", "sentence")).alias("latest"))
        .select("latest.doc_id", "latest.sentence")
    )
    table = target.upsert_table("latest_scores", SCORE_COLUMNS, ["id"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        table.write(score_and_explain_documents(batch_df, model, explainer), batch_id)

    queries = [
        target.each_batch("latest_scores", latest_documents, score_batch),
        target.append("document_quarantine", documents.where(~has_id_and_date)),
    ]
    return RunningJob(queries, table.read)
