"""Point-in-time fraud checks that use only the data available at each application's cutoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import is_non_empty
from riskweave.functions.times import to_epoch, ceil_epoch_seconds, whole_days
from riskweave.operators.applications import is_usable
from riskweave.operators.links import mentions, rank_links, top_mobiles
from riskweave.operators.signatures import with_signature
from riskweave.operators.skew import find_hot_keys, semi_join_keys, split_join
from riskweave.operators.timeline import with_running_totals
from riskweave.sources.scratch import materialize


def _to_inclusive_probes(df: DataFrame) -> DataFrame:
    """Set ``at`` to one second after the cutoff so that running totals include the cutoff."""
    return df.withColumn("at", to_epoch("cutoff") + 1)


def check_declared_mobiles(
    applications: DataFrame, id_events: DataFrame, mobile_events: DataFrame
) -> DataFrame:
    """Compute features that indicate whether a declared mobile belongs to the applicant.

    Returns, per distinct ``id, mobile, cutoff``, the mobile's ``mentions`` and ``link_rank`` in the
    ID's history, the number of ``other_ids`` that used it, and the days since it was first seen.
    """
    pair_keys = ["id", "mobile"]
    usable = applications.where(is_usable() & is_non_empty("mobile"))
    declared = materialize(
        _to_inclusive_probes(usable.select(*pair_keys, "cutoff").distinct())
    )
    id_mentions = materialize(
        mentions(semi_join_keys(id_events, "entity", declared.select("id")))
    )

    mention_deltas = id_mentions.selectExpr(
        "id", "link AS mobile", "epoch AS at", "1 AS mentions"
    )
    mention_deltas = split_join(
        mention_deltas, declared.select(*pair_keys).distinct(), pair_keys
    )
    mention_counts = with_running_totals(
        declared, mention_deltas, pair_keys, {"mentions": F.sum}
    ).drop("at")

    first_uses = materialize(
        semi_join_keys(mobile_events, "entity", declared.select("mobile"))
        .groupBy(F.col("entity").alias("mobile"), F.col("idnumber").alias("id"))
        .agg(F.min("epoch").alias("first_use"))
    )
    usage_deltas = first_uses.select(
        "mobile",
        F.col("first_use").alias("at"),
        F.col("first_use").alias("known_since"),
        is_non_empty("id").cast("long").alias("users"),
    )
    usage_totals = with_running_totals(
        declared,
        usage_deltas,
        ["mobile"],
        {"known_since": F.min, "users": F.sum},
        repeated=True,
    )

    ranks = rank_links(
        declared.select("id", "cutoff").distinct(), id_mentions
    ).selectExpr("id", "link AS mobile", "cutoff", "rank AS link_rank")
    return (
        split_join(usage_totals, first_uses, pair_keys, "left")
        .join(mention_counts, [*pair_keys, "cutoff"])
        .join(ranks, [*pair_keys, "cutoff"], "left")
        .select(
            *pair_keys,
            "cutoff",
            F.expr("coalesce(mentions, 0) AS mentions"),
            "link_rank",
            F.expr("coalesce(users, 0) - IF(first_use < at, 1, 0) AS other_ids"),
            whole_days(to_epoch("cutoff") - F.col("known_since")).alias("known_days"),
        )
    )


def repeat_application_changes(cutoffs: DataFrame, id_events: DataFrame) -> DataFrame:
    """Compare an ID's consecutive cutoffs: links kept, gained and lost, and both signatures."""
    repeat_cutoffs = materialize(
        semi_join_keys(cutoffs, "id", find_hot_keys(cutoffs, ["id"], 1).select("id"))
    )
    application_keys = ["id", "cutoff"]
    linked_mobiles = (
        top_mobiles(repeat_cutoffs, id_events)
        .groupBy(*application_keys)
        .agg(F.collect_list("mobile").alias("links"))
    )
    snapshots = materialize(
        with_signature(repeat_cutoffs, "id", id_events)
        .join(linked_mobiles, application_keys, "left")
        .withColumn("links", F.coalesce("links", F.array()))
    )
    previous = snapshots.withColumnsRenamed(
        {name: f"previous_{name}" for name in ("cutoff", "signature", "links")}
    )
    with_previous_cutoff = with_running_totals(
        snapshots.withColumn("at", to_epoch("cutoff")),
        previous.withColumn("at", to_epoch("previous_cutoff")),
        ["id"],
        {"previous_cutoff": F.max},
    )
    return with_previous_cutoff.join(previous, ["id", "previous_cutoff"]).selectExpr(
        *application_keys,
        "previous_cutoff",
        "bigint(size(array_intersect(links, previous_links))) AS kept",
        "bigint(size(array_except(links, previous_links))) AS gained",
        "bigint(size(array_except(previous_links, links))) AS lost",
        "signature",
        "previous_signature",
    )


def neighbour_defaults(
    cutoffs: DataFrame, top_links: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count each application's links to other IDs, and to defaulters, through shared mobiles.

    To avoid enumerating ID pairs, running counts of linked IDs and known defaulters are computed
    per mobile. Each application looks up both as of its cutoff and subtracts its own ID.
    """
    first_defaults = (
        outcomes.where(F.col("defaulted") & is_non_empty("id"))
        .groupBy("id")
        .agg(ceil_epoch_seconds(F.min("observed_at")).alias("known_bad"))
    )
    links = materialize(
        split_join(
            top_links.select("id", "cutoff", "mobile"), first_defaults, ["id"], "left"
        )
    )
    count_deltas = (
        links.groupBy("id", "mobile", "known_bad")
        .agg(to_epoch(F.min("cutoff")).alias("since"))
        .withColumn("bad_since", F.expr("IF(known_bad < since, since, known_bad)"))
        .selectExpr(
            "mobile", "stack(2, since, 1, 0, bad_since, 0, 1) AS (at, ids, bad_ids)"
        )
        .dropna(subset="at")
    )
    running_counts = with_running_totals(
        _to_inclusive_probes(links),
        count_deltas,
        ["mobile"],
        {"ids": F.sum, "bad_ids": F.sum},
        repeated=True,
    )
    neighbour_counts = (
        running_counts.withColumn(
            "bad_others", F.expr("bad_ids - IF(known_bad < at, 1, 0)")
        )
        .groupBy("id", "cutoff")
        .agg(
            F.expr("sum(ids - 1) AS ties"),
            F.expr("sum(bad_others) AS bad_ties"),
            F.expr("count_if(bad_others > 0) AS bad_mobiles"),
        )
    )
    return cutoffs.join(neighbour_counts, ["id", "cutoff"], "left").fillna(0)
