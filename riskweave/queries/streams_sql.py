"""DuckDB reference SQL for the results of the ``streams`` queries once all input is processed."""

from riskweave.queries.shared_sql import (
    ACTION_KEY,
    CONTACTS,
    SIGNATURE_DIGITS,
    WITH_DOCUMENTS,
    WITH_HISTORIES,
    mentions,
)

INGEST_EVENTS = f"""{WITH_HISTORIES}
    SELECT event_id, make_timestamp(epoch * 1000000) AS event_time, nullif(idnumber, '') AS id,
        nullif(accountmobile, '') AS mobile, list_sort({CONTACTS}) AS contacts, CASE
            WHEN epoch IS NULL THEN 'bad_time'
            WHEN id IS NULL AND mobile IS NULL THEN 'no_key'
            ELSE 'ok' END AS status
    FROM feed"""

DEBOUNCE_EVENTS = f"""{WITH_HISTORIES}
    SELECT first(event_id ORDER BY eventoccurtime, event_id) AS event_id, entity AS id,
        min(epoch) AS first_epoch, max(epoch) AS last_epoch, count(*) AS events
    FROM (
        SELECT *, count(*) FILTER (gap > 18000)
            OVER (PARTITION BY {ACTION_KEY} ORDER BY eventoccurtime, event_id) AS burst
        FROM (
            SELECT *, epoch - lag(epoch)
                OVER (PARTITION BY {ACTION_KEY} ORDER BY eventoccurtime, event_id) AS gap
            FROM feed_events WHERE side = 'id'
        )
    ) GROUP BY {ACTION_KEY}, burst"""

TOP_LINKS = f"""{WITH_HISTORIES}
    SELECT id, mobile, count(*) AS mentions,
        row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, mobile)::INT AS rank
    FROM ({mentions("feed_events")}) GROUP BY id, mobile QUALIFY rank <= 50"""

SIGNATURES = f"""{WITH_HISTORIES}
    SELECT side, entity, {SIGNATURE_DIGITS} AS signature, max(epoch) AS last_epoch
    FROM feed_events GROUP BY ALL"""

NEW_LINKS = f"""{WITH_HISTORIES}
    SELECT entity AS id, kind, identifier, first(event_id ORDER BY epoch, event_id) AS event_id,
        min(epoch) AS first_epoch
    FROM (FROM feed_events UNPIVOT (identifier FOR kind IN (accountmobile, deviceid)))
    ANTI JOIN (FROM id_events UNPIVOT (identifier FOR kind IN (accountmobile, deviceid)))
        USING (entity, kind, identifier)
    WHERE side = 'id' AND identifier != '' AND entity IN (SELECT id FROM id_events)
    GROUP BY ALL"""

BORROWING_ALERTS = f"""{WITH_HISTORIES}
    SELECT entity AS id, make_timestamp((epoch // 21600 - back) * 21600000000) AS period_start,
        count(DISTINCT partnercode) AS partners, count(*) AS events
    FROM feed_events, range(4) AS periods(back)
    WHERE side = 'id' AND lower(eventtype) = 'loan' AND partnercode != ''
    GROUP BY ALL HAVING partners >= 3"""

APPLICATION_FOLLOWUPS = f"""{WITH_HISTORIES}
    SELECT id, cutoff, event_id, partnercode, epoch - epoch(cutoff)::BIGINT AS seconds_after
    FROM cutoffs JOIN feed ON idnumber = id
    WHERE lower(eventtype) = 'loan' AND seconds_after BETWEEN 1 AND 604800"""

APPLICATION_FEATURES = f"""{WITH_HISTORIES}
    SELECT id, mobile, cutoff, coalesce(links, []) AS links,
        id_signatures.signature AS id_signature, mobile_signatures.signature AS mobile_signature
    FROM (SELECT DISTINCT id, nullif(mobile, '') AS mobile, cutoff FROM apps)
    LEFT JOIN (SELECT id, cutoff, list(mobile ORDER BY rank) AS links FROM top_links GROUP BY ALL)
        USING (id, cutoff)
    LEFT JOIN id_signatures USING (id, cutoff)
    LEFT JOIN mobile_signatures USING (mobile, cutoff)
    WHERE id != '' AND cutoff IS NOT NULL"""

LATEST_SCORES = f"""{WITH_DOCUMENTS}
    SELECT id, doc_id, doc_date, risk, reasons FROM assessed
    WHERE id IS NOT NULL AND doc_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_date DESC, doc_id DESC) = 1"""
