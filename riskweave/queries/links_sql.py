"""DuckDB reference SQL for the queries in ``links``."""

from riskweave.queries.shared_sql import (
    WITH_HISTORIES,
    edges,
    mentions,
    ranked_links_sql,
)

EXPLODE_CONTACTS = f"{WITH_HISTORIES} SELECT * FROM contacts"

CONTACT_EDGES = f"""{WITH_HISTORIES}
    SELECT id, contact, count(*) AS events, min(epoch) AS first_epoch, max(epoch) AS last_epoch
    FROM contacts GROUP BY ALL"""

LINK_COUNTS = f"""{WITH_HISTORIES}
    SELECT id, cutoff, mobile,
        count(*) - lag(count(*), 1, 0) OVER (PARTITION BY id, mobile ORDER BY cutoff) AS gained,
        count(*) AS mentions
    FROM cutoffs JOIN mentioned USING (id) WHERE epoch <= epoch(cutoff)
    GROUP BY id, cutoff, mobile QUALIFY gained > 0"""

TOP_LINKS = f"{WITH_HISTORIES} SELECT * FROM top_links"

TOP_LINKS_LOOKBACK = f"""{WITH_HISTORIES}
    {ranked_links_sql("FROM mentioned", "epoch(cutoff) - epoch < 721 * 86400")}"""

TOP_DEVICE_LINKS = f"""{WITH_HISTORIES}
    SELECT id, cutoff, mobile AS link, mentions, rank
    FROM ({ranked_links_sql(mentions("valid_events", "deviceid"))})"""

LINK_ROUTES = f"""{WITH_HISTORIES},
    loads AS (
        SELECT id, count(*) AS cutoffs, coalesce(min(s.events), 0) AS events,
            greatest(min(s.events + history_rows + book_bytes // 15), 1) * count(*) // 16
                + coalesce(min(s.events), 0) AS "work"
        FROM cutoffs LEFT JOIN history_sizes AS s ON side = 'id' AND entity = id GROUP BY id
    )
    SELECT *, CASE
        WHEN "work" <= 4096 THEN 'gathered'
        WHEN cutoffs > 64 THEN 'tree'
        WHEN "work" * 8 * 200 > sum("work") FILTER (cutoffs <= 64 OR "work" <= 4096) OVER ()
            THEN 'spread'
        ELSE 'gathered' END AS route
    FROM loads"""

LINK_EDGES = f"{WITH_HISTORIES} SELECT * FROM edges"

LINK_GRAPH = LINK_EDGES

PREVIEW_EDGES = f"{LINK_EDGES} ORDER BY id, mobile NULLS FIRST LIMIT 10"

EDGES_WITH_DECLARED = f"""{WITH_HISTORIES}
    SELECT id, mobile, found.mobile IS NOT NULL AS linked, own.id IS NOT NULL AS declared
    FROM edges AS found
    FULL JOIN (SELECT DISTINCT id, mobile FROM apps WHERE id != '' AND mobile != '') AS own
    USING (id, mobile)"""

_COHORT = "SELECT 'id' AS side, id AS entity FROM edges UNION SELECT 'mobile', mobile FROM graph"

COHORT_KEYS = f"{WITH_HISTORIES} {_COHORT}"

COHORT_ID_HISTORIES = (
    f"{WITH_HISTORIES} SELECT * FROM id_histories SEMI JOIN edges USING (id)"
)

COHORT_MOBILE_HISTORIES = f"""{WITH_HISTORIES}
    SELECT * FROM mobile_histories SEMI JOIN edges USING (mobile)"""

COHORT_HISTORIES = f"""{WITH_HISTORIES}
    SELECT side, entity, count(histories.side) AS history_rows,
        coalesce(sum(len(elements)), 0)::BIGINT AS events
    FROM ({_COHORT}) LEFT JOIN histories USING (side, entity) GROUP BY ALL"""

DECLARED_MOBILE_CHECK = f"""{WITH_HISTORIES}
    SELECT id, mobile, cutoff,
        (SELECT count(*) FROM mentioned AS m
            WHERE m.id = a.id AND m.mobile = a.mobile AND epoch <= epoch(cutoff)) AS mentions,
        (SELECT rank FROM top_links AS t
            WHERE t.id = a.id AND t.mobile = a.mobile AND t.cutoff = a.cutoff) AS link_rank,
        (SELECT count(DISTINCT idnumber) FROM mobile_events AS e
            WHERE e.mobile = a.mobile AND epoch <= epoch(cutoff) AND idnumber NOT IN ('', a.id)
        ) AS other_ids,
        floor((epoch(cutoff) - (SELECT min(epoch) FROM mobile_events AS e
            WHERE e.mobile = a.mobile AND epoch <= epoch(cutoff))) / 86400)::INT AS known_days
    FROM (
        SELECT DISTINCT id, mobile, cutoff FROM apps
        WHERE id != '' AND mobile != '' AND cutoff IS NOT NULL
    ) AS a"""

MULTI_PARTNER_BORROWING = f"""{WITH_HISTORIES},
    loans AS (FROM valid_events WHERE lower(eventtype) = 'loan' AND partnercode != ''),
    asked AS (
        SELECT id, cutoff, side, partnercode, (epoch(cutoff) - epoch) / 86400 AS age FROM (
            SELECT id, cutoff, 'id' AS side, id AS entity FROM cutoffs
            UNION ALL SELECT id, cutoff, 'mobile', mobile FROM top_links
        ) JOIN loans USING (side, entity) WHERE age > 0
    )
    SELECT id, cutoff,
        count(DISTINCT partnercode) FILTER (side = 'id' AND age <= 7) AS partners_7d,
        count(DISTINCT partnercode) FILTER (side = 'id' AND age <= 30) AS partners_30d,
        count(DISTINCT partnercode) FILTER (side = 'id' AND age <= 360) AS partners_360d,
        count(DISTINCT partnercode) FILTER (side = 'mobile' AND age <= 30) AS linked_partners_30d
    FROM cutoffs LEFT JOIN asked USING (id, cutoff) GROUP BY ALL"""

NEIGHBOUR_DEFAULTS = f"""{WITH_HISTORIES},
    tied AS (
        SELECT DISTINCT own.id, own.cutoff, own.mobile, other.id AS other_id
        FROM top_links AS own JOIN top_links AS other
        ON own.mobile = other.mobile AND own.id != other.id AND other.cutoff <= own.cutoff
    ),
    judged AS (
        SELECT *, EXISTS (
            FROM loan_outcomes AS o WHERE o.id = other_id AND defaulted AND observed_at <= cutoff
        ) AS bad FROM tied
    )
    SELECT id, cutoff, count(other_id) AS "ties", count(*) FILTER (bad) AS bad_ties,
        count(DISTINCT mobile) FILTER (bad) AS bad_mobiles
    FROM cutoffs LEFT JOIN judged USING (id, cutoff) GROUP BY ALL"""

SIMILAR_CONTACT_BOOKS = f"""{WITH_HISTORIES},
    books AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS size
        FROM (SELECT DISTINCT id, contact FROM contacts) QUALIFY size >= 5
    )
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM books AS a JOIN books AS b ON a.contact = b.contact AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.5"""

_MERGED_LINKS = ranked_links_sql(mentions("merged_events"))

REFRESH_LINK_GRAPH = f"""{WITH_HISTORIES},
    new_edges AS ({edges(f"({_MERGED_LINKS})")})
    SELECT *, 'added' AS change FROM (FROM new_edges EXCEPT FROM edges)
    UNION ALL SELECT *, 'removed' FROM (FROM edges EXCEPT FROM new_edges)"""
