"""Reference DuckDB SQL for the queries in ``fingerprints``."""

from riskweave.queries.shared_sql import (
    WITH_HISTORIES,
    debounce_sql,
    fingerprint,
    build_history_ctes,
    signatures,
)

ID_FINGERPRINTS = (
    f"{WITH_HISTORIES} SELECT id, apply_dt, signature, id_hash FROM id_prints"
)

MOBILE_FINGERPRINTS = f"""{WITH_HISTORIES}
    SELECT mobile, apply_dt, signature, mob_hash FROM mobile_prints"""

# A fixed offset is safe because Shanghai has been on UTC+8 year-round since 1992.
ID_FINGERPRINTS_LOCAL_TIME = f"""{WITH_HISTORIES}
    SELECT * FROM cutoffs
    LEFT JOIN ({signatures("cutoffs", "id", time="(epoch + 8 * 3600)")}) USING (id, cutoff)"""

IDENTIFIER_COUNTS = f"""{WITH_HISTORIES}
    SELECT id, cutoff, d[1]::INT AS mobiles, d[2]::INT AS ids, d[3]::INT AS devices,
        d[4]::INT AS emails, d[5]::INT AS chats
    FROM (
        SELECT *, coalesce(signature, '00000') AS d
        FROM cutoffs LEFT JOIN id_signatures USING (id, cutoff)
    )"""

ENTITY_FINGERPRINTS = f"""{WITH_HISTORIES}
    SELECT *, {fingerprint("entity")} AS fingerprint FROM (
        SELECT 'id' AS side, id AS entity, cutoff, signature
        FROM apps LEFT JOIN id_signatures USING (id, cutoff)
        UNION
        SELECT 'mobile', mobile, cutoff, signature
        FROM apps LEFT JOIN mobile_signatures USING (mobile, cutoff)
    ) WHERE entity != '' AND cutoff IS NOT NULL"""

LINKED_MOBILE_FINGERPRINTS = f"""{WITH_HISTORIES}
    SELECT id, cutoff, mobile, signature
    FROM top_links LEFT JOIN ({signatures("top_links", "mobile")}) USING (mobile, cutoff)"""

EDGES_WITH_ID_FINGERPRINT = f"""{WITH_HISTORIES}
    SELECT id, mobile, fingerprint FROM labelled_edges WHERE side = 'id'"""

EDGES_WITH_MOBILE_FINGERPRINT = f"""{WITH_HISTORIES}
    SELECT id, mobile, fingerprint FROM labelled_edges WHERE side = 'mobile'"""

EDGE_FINGERPRINTS = f"{WITH_HISTORIES} SELECT * FROM labelled_edges"

# The next two queries assume that each fingerprint list fits in a single part.
IDS_PER_MOBILE = f"""{WITH_HISTORIES}
    SELECT entity AS mobile, 0::BIGINT AS part, fingerprints AS ids_hash
    FROM neighbourhoods WHERE side = 'mobile'"""

MOBILES_PER_ID = f"""{WITH_HISTORIES}
    SELECT entity AS id, 0::BIGINT AS part, fingerprints AS mobs_hash
    FROM neighbourhoods WHERE side = 'id'"""

NEIGHBOURHOOD_FEATURES = f"{WITH_HISTORIES} SELECT * FROM neighbourhoods"

NEIGHBOURHOOD_SIZES = f"""{WITH_HISTORIES}
    SELECT side, entity, greatest(ceil(n / 100000), 1)::BIGINT AS parts, n AS fingerprints,
        8 * (1 + ceil(n / 64) + n + coalesce(text_words, 0))::BIGINT AS list_bytes
    FROM (
        SELECT side, entity, len(fingerprints) AS n,
            list_sum([ceil(strlen(text) / 8) FOR text IN fingerprints]) AS text_words
        FROM neighbourhoods
    )"""

NEIGHBOURHOOD_AS_OF = f"""{WITH_HISTORIES},
    asked AS (
        SELECT 'id' AS side, id AS entity, cutoff FROM apps
        UNION SELECT 'mobile', mobile, cutoff FROM apps
    ),
    nearby AS (
        SELECT 'mobile' AS side, t.mobile AS entity, t.cutoff AS linked_at, p.cutoff AS made_at,
            id_hash AS fingerprint
        FROM top_links AS t JOIN id_prints AS p USING (id)
        UNION
        SELECT 'id', t.id, t.cutoff, p.cutoff, mob_hash
        FROM top_links AS t JOIN mobile_prints AS p USING (mobile)
    )
    SELECT side, entity, cutoff, list_sort(list_distinct(
        list(CASE WHEN linked_at <= cutoff AND made_at <= cutoff THEN fingerprint END)
    )) AS fingerprints
    FROM asked LEFT JOIN nearby USING (side, entity)
    WHERE entity != '' AND cutoff IS NOT NULL GROUP BY ALL"""

_FEATURE_ROWS = """
    SELECT id, mobile, apply_dt, id_hash,
        coalesce((SELECT min(mob_hash) FROM mobile_prints AS m
            WHERE m.mobile = a.mobile AND m.cutoff = a.cutoff), 'null') AS mob_hash,
        (SELECT count(*) FROM graph WHERE graph.id = a.id) AS links,
        coalesce((SELECT len(fingerprints) FROM neighbourhoods
            WHERE side = 'id' AND entity = a.id), 0) AS id_neighbours,
        coalesce((SELECT len(fingerprints) FROM neighbourhoods
            WHERE side = 'mobile' AND entity = a.mobile), 0) AS mobile_neighbours
    FROM id_prints AS a"""

OFFLINE_FEATURE_RUN = WITH_HISTORIES + _FEATURE_ROWS


def _feature_run_sql(run_number: int, predicate: str) -> str:
    applications_sql = f"(SELECT id AS value, mobile, apply_dt AS test_date FROM dated WHERE {predicate})"
    feed_events_sql = f"SELECT * EXCLUDE (run), (1 << 30) + run AS seq FROM arrivals WHERE run <= {run_number}"
    return f"""
    SELECT {run_number} AS run, * FROM (WITH {build_history_ctes(applications_sql, feed_events_sql)} {_FEATURE_ROWS})"""


RERUN_ON_NEW_APPLICATIONS = f"""
    WITH dated AS ({WITH_HISTORIES} FROM apps),
    arrivals AS ({WITH_HISTORIES}
        SELECT * EXCLUDE (event_id, received_at), min(if(received_at < '2024-04-01', 2, 3)) AS run
        FROM (FROM feed_events NATURAL JOIN (SELECT * EXCLUDE (seq) FROM added_events))
        JOIN (SELECT event_id, received_at FROM feed) USING (event_id) GROUP BY ALL
    )
    {_feature_run_sql(1, "cutoff < '2024-01-01'")}
    UNION ALL {_feature_run_sql(2, "cutoff >= '2023-04-01' AND cutoff < '2024-04-01'")}
    UNION ALL {_feature_run_sql(3, "true")}"""

REPEAT_APPLICATION_CHANGES = f"""{WITH_HISTORIES},
    states AS (
        SELECT id, cutoff, signature, list_distinct(list(mobile)) AS links
        FROM cutoffs LEFT JOIN id_signatures USING (id, cutoff)
        LEFT JOIN top_links USING (id, cutoff) GROUP BY ALL
    )
    SELECT id, cutoff, lag(cutoff) OVER earlier AS previous_cutoff,
        len(list_intersect(links, lag(links) OVER earlier)) AS kept,
        len(links) - kept AS gained, len(lag(links) OVER earlier) - kept AS lost,
        signature, lag(signature) OVER earlier AS previous_signature
    FROM states WINDOW earlier AS (PARTITION BY id ORDER BY cutoff)
    QUALIFY previous_cutoff IS NOT NULL"""

ACTIVITY_WINDOW_COUNTS = f"{WITH_HISTORIES} SELECT * FROM activity"

FINGERPRINT_BACKFILL = f"""{WITH_HISTORIES},
    asked AS (
        FROM (SELECT DISTINCT id FROM id_events),
            (SELECT DISTINCT date_trunc('month', cutoff)::TIMESTAMP AS cutoff FROM apps)
    )
    SELECT id, cutoff::DATE AS "snapshot", signature FROM ({signatures("asked", "id")})"""

REFRESH_FINGERPRINTS = f"""{WITH_HISTORIES},
    kept_after AS ({debounce_sql("merged_events")})
    SELECT id, cutoff, was.signature AS old_signature, now.signature,
        was.signature IS DISTINCT FROM now.signature AS changed
    FROM cutoffs LEFT JOIN id_signatures AS was USING (id, cutoff)
    LEFT JOIN ({signatures("cutoffs", "id", "kept_after")}) AS now USING (id, cutoff)"""
