"""Link extraction: rank the phone numbers most often associated with an ID as of a cutoff."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.contacts import contact_numbers
from riskweave.functions.text import is_non_empty, null_to_empty
from riskweave.functions.times import max_age_seconds, to_epoch
from riskweave.operators.events import explode_histories
from riskweave.operators.sieves import semi_join_parquet
from riskweave.operators.skew import semi_join_keys, split_join, top_k
from riskweave.operators.timeline import (
    RANGE_JOIN_CUTOFFS,
    with_next_cutoff,
    split_by_cutoff_count,
    with_running_totals,
)
from riskweave.operators.workload import (
    GATHERED,
    SPREAD,
    TASK_EVENTS,
    rebalance_events,
    gathered,
    history_sizes,
    plan_routes,
)
from riskweave.sources.scratch import materialize

TOP_LINKS = 50

# Segment tree route, for skewed IDs with too many cutoffs to join every mention to every cutoff.
TREE = "tree"
# Serialized size of one address book contact: 11 digits, two quotes, a comma and a space.
CONTACT_BYTES = 15
# Evaluating this many (mention, cutoff) pairs costs about as much as reading one event.
PAIRS_PER_EVENT = 16


def mentioned_links(attribute: str = "accountmobile") -> Column:
    """Return an array of an event's non-empty ``attribute`` and its distinct contacts.

    A number that is both the attribute and a contact appears twice.
    """
    attribute_links = F.array_remove(F.array(null_to_empty(attribute)), "")
    return F.concat(attribute_links, contact_numbers("contact_mobile"))


def mentions(id_events: DataFrame, attribute: str = "accountmobile") -> DataFrame:
    """Explode events into one ``id, epoch, link`` row per mention."""
    link = F.explode(mentioned_links(attribute)).alias("link")
    return id_events.select(F.col("entity").alias("id"), "epoch", link)


def event_contacts(id_events: DataFrame) -> DataFrame:
    """Return one ``id, epoch, contact`` row per distinct number in each event's address book."""
    contact = F.explode(contact_numbers("contact_mobile")).alias("contact")
    return id_events.select(F.col("entity").alias("id"), "epoch", contact)


def contact_edges(id_events: DataFrame) -> DataFrame:
    """Return the event count and the first and last epoch for each ``id, contact`` pair."""
    return (
        event_contacts(id_events)
        .groupBy("id", "contact")
        .agg(
            F.count("*").alias("events"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
        )
    )


def select_top_links(
    counts: DataFrame, keys: list[str], limit: int = TOP_LINKS
) -> DataFrame:
    """Return the most mentioned links per key with their ``rank``, breaking ties by ``link``."""
    return top_k(counts, keys, [F.desc("mentions"), "link"], limit)


def rank_links(
    cutoffs: DataFrame,
    mention_rows: DataFrame,
    limit: int = TOP_LINKS,
    lookback_days: int | None = None,
    range_join_cutoffs: int = RANGE_JOIN_CUTOFFS,
) -> DataFrame:
    """Return the top links for each distinct ``id, cutoff`` as ``link, mentions, rank``.

    Counts all mentions at or before the cutoff, limited to ``lookback_days`` if given. IDs with
    more than ``range_join_cutoffs`` cutoffs use a segment tree instead of a range join, which
    gives the same result at a cost logarithmic in the number of cutoffs.
    """
    regular_cutoffs, hot_cutoffs = split_by_cutoff_count(
        cutoffs, "id", range_join_cutoffs
    )
    counts = _count_by_range_join(regular_cutoffs, mention_rows, lookback_days)
    if hot_cutoffs is not None:
        # Spark pushes a semi join down to the history rows, so other IDs aren't parsed again.
        hot_mentions = split_join(
            mention_rows, hot_cutoffs.select("id").distinct(), ["id"], "left_semi"
        )
        counts = counts.unionByName(
            _find_top_k_candidates(hot_cutoffs, hot_mentions, limit, lookback_days)
        )
    return select_top_links(counts, ["id", "cutoff"], limit)


def top_mobiles(
    cutoffs: DataFrame, id_events: DataFrame, lookback_days: int | None = None
) -> DataFrame:
    """Rank phone numbers with ``rank_links``, returning ``id, cutoff, mobile, mentions, rank``."""
    ranked = rank_links(cutoffs, mentions(id_events), lookback_days=lookback_days)
    return ranked.withColumnRenamed("link", "mobile")


def estimate_link_workloads(
    cutoffs: DataFrame, sizes: DataFrame, task_events: int = TASK_EVENTS
) -> DataFrame:
    """Estimate the cost of ranking each applicant's links in a single task.

    Returns ``id, work, route, cutoffs, events``. The cost covers reading each event once and
    comparing every mention with every cutoff. Mention counts are estimated from ``history_sizes``.
    ``route`` is null unless the ID requires the segment tree route.
    """
    estimated_mentions = (
        f"greatest(events + history_rows + book_bytes DIV {CONTACT_BYTES}, 1)"
    )
    metric_columns = ("cutoffs", "history_rows", "events", "book_bytes")
    needs_tree = f"cutoffs > {RANGE_JOIN_CUTOFFS} AND work > {task_events}"
    return (
        cutoffs.selectExpr("id", "1 AS cutoffs")
        .unionByName(sizes, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
        )
        .where("cutoffs > 0")
        .selectExpr(
            "*",
            f"floor(events + {estimated_mentions} / {PAIRS_PER_EVENT} * cutoffs) AS work",
        )
        .selectExpr(
            "id",
            "work",
            f"IF({needs_tree}, '{TREE}', NULL) AS route",
            "cutoffs",
            "events",
        )
    )


def rank_history_links(
    cutoffs: DataFrame,
    id_histories: DataFrame,
    attribute: str = "accountmobile",
    lookback_days: int | None = None,
    sizes: DataFrame | None = None,
    task_events: int = TASK_EVENTS,
) -> DataFrame:
    """Compute ``rank_links`` directly from nested histories, routing each ID by its workload.

    Regular IDs are shuffled once. A skewed ID's events are rebalanced across all tasks before
    their address books are parsed, even if they came from only a few rows. Its links are then
    counted for all cutoffs in one pass, or with a segment tree if there are many cutoffs.
    ``sizes`` is the table's precomputed ``history_sizes``, and is computed here if omitted.
    """
    sizes = history_sizes(id_histories, "id") if sizes is None else sizes
    routes = plan_routes(
        estimate_link_workloads(cutoffs, sizes, task_events), task_events
    )

    def group_cutoffs(route: str) -> DataFrame:
        sorted_cutoffs = F.sort_array(
            F.collect_list(F.struct("cutoff", to_epoch("cutoff").alias("at")))
        )
        return (
            routes.select(cutoffs, route)
            .groupBy("id")
            .agg(sorted_cutoffs.alias("cutoffs"))
        )

    def get_rebalanced_events(route: str) -> DataFrame:
        return rebalance_events(
            explode_histories(routes.select(id_histories, route), "id")
        )

    regular_histories = routes.select(id_histories, GATHERED)
    events = gathered(
        regular_histories, "id", group_cutoffs(GATHERED), [attribute, "contact_mobile"]
    )
    counts = [_count_by_cutoff_pairing(events, attribute, lookback_days)]
    if SPREAD in routes.in_use:
        events = get_rebalanced_events(SPREAD)
        max_cutoffs = routes.peaks["cutoffs"]
        counts.append(
            _count_by_link(
                events, group_cutoffs(SPREAD), max_cutoffs, attribute, lookback_days
            )
        )
    if TREE in routes.in_use:
        _, hot_cutoffs = split_by_cutoff_count(routes.select(cutoffs, TREE), "id")
        hot_mentions = materialize(mentions(get_rebalanced_events(TREE), attribute))
        counts.append(
            _find_top_k_candidates(hot_cutoffs, hot_mentions, TOP_LINKS, lookback_days)
        )
    return reduce(
        DataFrame.unionByName, (select_top_links(df, ["id", "cutoff"]) for df in counts)
    )


def _is_in_lookback(lookback_days: int | None, cutoff_expr: str = "at") -> Column:
    """Check whether ``epoch`` falls in the lookback window ending at ``cutoff_expr``."""
    age = F.expr(f"{cutoff_expr} - epoch")
    return (
        age >= 0
        if lookback_days is None
        else age.between(0, max_age_seconds(lookback_days))
    )


def _extract_relevant_mentions(events: DataFrame, attribute: str) -> DataFrame:
    """Return ``id, epoch, link, cutoffs`` without parsing events after an ID's last cutoff."""
    return events.where("epoch <= element_at(cutoffs, -1).at").select(
        F.col("entity").alias("id"),
        "epoch",
        F.explode(mentioned_links(attribute)).alias("link"),
        "cutoffs",
    )


def _count_by_cutoff_pairing(
    events: DataFrame, attribute: str, lookback_days: int | None
) -> DataFrame:
    """Count mentions per ID, cutoff and link by exploding each event's ``cutoffs`` array."""
    return (
        _extract_relevant_mentions(events, attribute)
        .select("id", "epoch", "link", F.inline("cutoffs"))
        .where(_is_in_lookback(lookback_days))
        .groupBy("id", "cutoff", "link")
        .agg(F.count("*").alias("mentions"))
    )


def _count_by_link(
    events: DataFrame,
    cutoffs_by_id: DataFrame,
    max_cutoffs: int,
    attribute: str,
    lookback_days: int | None,
) -> DataFrame:
    """Return exact counts for all top-k candidate links, for up to ``max_cutoffs`` cutoffs per ID.

    Each link is shuffled as one row with an array of per-cutoff counts. Links with identical
    arrays tie at every cutoff and rank by ``link``, so only the first ``TOP_LINKS`` of them are
    joined to the cutoffs.
    """
    broadcast_cutoffs = F.broadcast(cutoffs_by_id)
    lookback_filters = (
        _is_in_lookback(lookback_days, f"get(cutoffs, {i}).at")
        for i in range(max_cutoffs)
    )
    link_counts = (
        _extract_relevant_mentions(
            events.join(broadcast_cutoffs, F.expr("entity = id")), attribute
        )
        .groupBy("id", "link")
        .agg(F.array(*map(F.count_if, lookback_filters)).alias("profile"))
    )
    return (
        top_k(link_counts, ["id", "profile"], ["link"], TOP_LINKS)
        .join(broadcast_cutoffs, "id")
        .selectExpr(
            "*", "inline(arrays_zip(cutoffs.cutoff, profile)) AS (cutoff, mentions)"
        )
        .where("mentions > 0")
        .select("id", "cutoff", "link", "mentions")
    )


def _count_by_range_join(
    cutoffs: DataFrame, mention_rows: DataFrame, lookback_days: int | None
) -> DataFrame:
    """Count mentions per ID, cutoff and link using a range join."""
    cutoff_epochs = cutoffs.withColumn("at", to_epoch("cutoff"))
    return (
        split_join(
            mention_rows, cutoff_epochs, ["id"], where=_is_in_lookback(lookback_days)
        )
        .groupBy("id", "cutoff", "link")
        .agg(F.count("*").alias("mentions"))
    )


def _with_cutoff_slot(
    df: DataFrame, cutoffs: DataFrame, repeated: bool = False
) -> DataFrame:
    """Replace ``at`` with ``slot``, the 0-based index of the ID's first cutoff at or after it."""
    increments = cutoffs.select(
        "id", to_epoch("cutoff").alias("at"), F.lit(1).alias("slot")
    )
    indexed = with_running_totals(df, increments, ["id"], {"slot": F.sum}, repeated)
    return indexed.fillna({"slot": 0}).drop("at")


def _constant_count_intervals(
    cutoffs: DataFrame, mention_rows: DataFrame, lookback_days: int | None
) -> DataFrame:
    """Return the slot intervals ``[since, until)`` over which a link's count is constant."""
    no_expiry = F.lit(2**40)
    expiry = (
        no_expiry
        if lookback_days is None
        else F.col("epoch") + max_age_seconds(lookback_days) + 1
    )
    deltas = materialize(
        mention_rows.withColumn("expiry", expiry)
        .selectExpr("id", "link", "stack(2, epoch, 1, expiry, -1) AS (at, mentions)")
        .groupBy("id", "link", "at")
        .agg(F.sum("mentions").alias("mentions"))
    )
    slot_deltas = materialize(
        _with_cutoff_slot(deltas, cutoffs, repeated=True)
        .groupBy("id", "link", F.col("slot").alias("at"))
        .agg(F.sum("mentions").alias("mentions"))
        .where("mentions != 0")
    )
    intervals = with_running_totals(
        slot_deltas.drop("mentions"),
        slot_deltas.withColumn("since", F.col("at")),
        ["id", "link"],
        {"mentions": F.sum, "since": F.max},
    )
    return intervals.where("mentions > 0").withColumnRenamed("at", "until")


def _find_top_k_candidates(
    cutoffs: DataFrame, mention_rows: DataFrame, limit: int, lookback_days: int | None
) -> DataFrame:
    """Return exact counts for a small superset of each cutoff's top ``limit`` links.

    An ID's cutoffs are the leaves of a segment tree. Each constant-count interval is assigned to
    the nodes that cover it exactly (at most two per level), and each node keeps only its top
    ``limit`` links. Each cutoff is then joined to the nodes on its path to the root.
    """
    depth = F.ceil(F.log2(F.col("key_rows") + 1)).cast("int")
    cutoffs = cutoffs.withColumn("depth", depth)
    levels = F.explode(F.sequence(F.lit(0), "depth"))
    tree_sizes = cutoffs.select("id", "key_rows", "depth").distinct()
    node_links = (
        split_join(
            _constant_count_intervals(cutoffs, mention_rows, lookback_days),
            tree_sizes,
            ["id"],
        )
        # Extend intervals that include the last cutoff to the last leaf, so they need fewer nodes.
        .withColumn(
            "until", F.expr("IF(until = key_rows, shiftleft(1L, depth), until)")
        )
        .withColumn("level", levels)
        .withColumn("low", F.expr("shiftright(since - 1, level) + 1"))
        .withColumn("high", F.expr("shiftright(until, level) - 1"))
        .where("low <= high")
        .withColumn("node", F.explode(F.array_distinct(F.array("low", "high"))))
        # Skip a node if its sibling is also covered, since their parent covers both.
        .where("(node ^ 1) NOT BETWEEN low AND high")
        .select("id", "level", "node", "link", "mentions")
    )
    node_keys = ["id", "level", "node"]
    paths = (
        _with_cutoff_slot(cutoffs.withColumn("at", to_epoch("cutoff")), cutoffs)
        .withColumn("level", levels)
        .select("id", "cutoff", "level", F.expr("shiftright(slot, level) AS node"))
    )
    candidates = split_join(
        paths, select_top_links(node_links, node_keys, limit), node_keys
    )
    return candidates.select("id", "cutoff", "link", "mentions")


def compute_mention_deltas(cutoffs: DataFrame, id_events: DataFrame) -> DataFrame:
    """Return each link's ``gained`` and cumulative ``mentions`` at cutoffs where its count rises.

    Counts at the ID's other cutoffs can be forward-filled from the link's previous row, so this
    sparse representation needs at most one row per mention.
    """
    mention_rows = mentions(semi_join_keys(id_events, "entity", cutoffs.select("id")))
    deltas = materialize(
        with_next_cutoff(materialize(mention_rows), cutoffs)
        .groupBy("id", "cutoff", "link")
        .agg(F.count("*").alias("gained"))
        .withColumn("at", to_epoch("cutoff"))
    )
    increments = deltas.withColumnRenamed("gained", "earlier")
    totals = with_running_totals(deltas, increments, ["id", "link"], {"earlier": F.sum})
    return totals.selectExpr(
        "id", "cutoff", "link", "gained", "gained + coalesce(earlier, 0) AS mentions"
    )


def link_edges(applications: DataFrame, top_links: DataFrame) -> DataFrame:
    """Return distinct ``id, mobile`` edges, with a null mobile for applications without links."""
    cutoffs = applications.where(is_non_empty("id")).select("id", "cutoff").distinct()
    return (
        cutoffs.join(top_links, ["id", "cutoff"], "left")
        .select("id", "mobile")
        .distinct()
    )


def with_declared_edges(edges: DataFrame, applications: DataFrame) -> DataFrame:
    """Add each applicant's own mobile and flag every edge as ``linked``, ``declared`` or both."""
    linked = edges.selectExpr(
        "id", "mobile", "mobile IS NOT NULL AS linked", "false AS declared"
    )
    declared = applications.where(
        is_non_empty("id") & is_non_empty("mobile")
    ).selectExpr("id", "mobile", "false AS linked", "true AS declared")
    return (
        linked.unionByName(declared)
        .groupBy("id", "mobile")
        .agg(
            F.bool_or("linked").alias("linked"), F.bool_or("declared").alias("declared")
        )
    )


def diff_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two edge sets, with ``change`` set to added or removed."""
    return (
        old.withColumn("sign", F.lit(-1))
        .unionByName(new.withColumn("sign", F.lit(1)))
        .groupBy("id", "mobile")
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
        .selectExpr("id", "mobile", "IF(sign > 0, 'added', 'removed') AS change")
    )


def cohort_keys(edges: DataFrame, side: str) -> DataFrame:
    """Return the graph's distinct IDs or mobiles as ``entity``."""
    return edges.select(F.col(side).alias("entity")).dropna().distinct()


def cohort_histories(histories: DataFrame, edges: DataFrame, side: str) -> DataFrame:
    """Filter history rows to the IDs or mobiles in the graph."""
    return semi_join_parquet(histories, side, edges.select(side))


def cohort_sizes(sizes: DataFrame, edges: DataFrame, side: str) -> DataFrame:
    """Look up each graph key's history row and event counts in ``history_sizes`` (0 if absent)."""
    entity_sizes = sizes.select(F.col(side).alias("entity"), "history_rows", "events")
    return cohort_keys(edges, side).join(entity_sizes, "entity", "left").fillna(0)
