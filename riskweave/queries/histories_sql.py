"""DuckDB reference SQL for the queries in ``histories``."""

from string import ascii_lowercase, ascii_uppercase

from riskweave.queries.shared_sql import (
    ACTION_KEY,
    ATTRIBUTES,
    EPOCH,
    IS_VALID_CONTACT_LIST,
    WITH_DOCUMENTS,
    WITH_HISTORIES,
    debounce_sql,
)

SCAN_APPLICATIONS = (
    "SELECT value AS id, mobile, test_date AS apply_dt FROM applications"
)

NORMALIZE_CUTOFFS = f"{WITH_HISTORIES} SELECT * FROM apps"

VALIDATE_APPLICATIONS = f"""{WITH_HISTORIES}
    SELECT id, mobile, apply_dt, cutoff, CASE
        WHEN coalesce(id, '') = '' THEN 'no_id'
        WHEN cutoff IS NULL THEN 'bad_cutoff'
        WHEN coalesce(mobile, '') = '' THEN 'no_mobile'
        ELSE 'ok' END AS status, count(*) AS copies
    FROM apps GROUP BY ALL"""

REPLACE_TABLE = "SELECT value AS uid, test_date AS date FROM applications"

FLATTEN_HISTORIES = f"""{WITH_HISTORIES}
    SELECT side, entity, seq, epoch, epoch IS NOT NULL AND coalesce(entity, '') != '' AS valid,
        {ATTRIBUTES}
    FROM flat"""

HISTORY_SIZES = f"""{WITH_HISTORIES}
    SELECT *, if(
        entity != '' AND events > 4096
            AND events * 8 * 200 > sum(events) FILTER (entity != '') OVER (PARTITION BY side),
        'spread', 'gathered'
    ) AS route
    FROM history_sizes"""

CLEAN_EVENT_TIMES = f"""{WITH_HISTORIES}
    SELECT id, seq, eventoccurtime, epoch, make_timestamp(epoch * 1000000) AS event_time
    FROM id_events"""

EVENTS_AS_OF = f"""{WITH_HISTORIES}
    SELECT id, cutoff, count(*) FILTER (epoch <= epoch(cutoff)) AS events
    FROM cutoffs LEFT JOIN id_events USING (id) GROUP BY ALL"""

EVENTS_IN_LOOKBACK = f"""{WITH_HISTORIES}
    SELECT id, cutoff,
        count(*) FILTER (epoch < epoch(cutoff) AND epoch(cutoff) - epoch < 721 * 86400) AS events
    FROM cutoffs LEFT JOIN id_events USING (id) GROUP BY ALL"""

JOIN_LINK_HISTORY = f"""{WITH_HISTORIES}
    SELECT spans.id, cutoff, epoch, accountmobile, contact_mobile
    FROM (
        SELECT *, lag(epoch(cutoff), 1, -1) OVER (PARTITION BY id ORDER BY cutoff) AS previous
        FROM cutoffs
    ) AS spans
    LEFT JOIN flat ON side = 'id' AND entity = id AND epoch > previous AND epoch <= epoch(cutoff)"""

ACTION_KEYS = f"""{WITH_HISTORIES}
    SELECT id, partnercode, eventtype, idnumber, accountmobile, epoch // 86400 AS day,
        count(*) AS events
    FROM id_events GROUP BY ALL"""

DEBOUNCE_EVENTS = f"""{WITH_HISTORIES}
    SELECT * EXCLUDE (seq, eventoccurtime, contact_mobile) FROM kept"""

DEBOUNCE_MERGED_EVENTS = f"""{WITH_HISTORIES}
    SELECT * EXCLUDE (seq, eventoccurtime, contact_mobile) FROM ({debounce_sql("merged_events")})"""

GAP_QUANTILES = f"""{WITH_HISTORIES}
    SELECT eventtype, unnest([50, 90, 99]) AS "percent", count(*) AS gaps,
        unnest(quantile_disc(gap, [0.5, 0.9, 0.99])) AS seconds
    FROM (
        SELECT eventtype, epoch - lag(epoch) OVER (PARTITION BY {ACTION_KEY} ORDER BY epoch) AS gap
        FROM id_events
    ) WHERE gap IS NOT NULL GROUP BY eventtype"""

MERGE_FEED_INTO_HISTORIES = f"""{WITH_HISTORIES}
    SELECT side, entity, sum(held)::BIGINT AS events_before, sum(added)::BIGINT AS events_added,
        max(epoch) AS last_epoch
    FROM (
        SELECT side, entity, 1 AS held, 0 AS added, epoch FROM flat
        UNION ALL SELECT side, entity, 0, 0, NULL FROM histories
        UNION ALL SELECT side, entity, 0, 1, epoch FROM added_events
    ) WHERE entity != '' GROUP BY ALL"""

COMPACT_HISTORIES = f"""{WITH_HISTORIES}
    SELECT side, entity, chunk, count(*) AS events, min(epoch) AS first_epoch,
        max(epoch) AS last_epoch
    FROM (
        SELECT *,
            (rank() OVER (PARTITION BY side, entity ORDER BY eventoccurtime) - 1) // 1000 AS chunk
        FROM valid_events
    ) GROUP BY ALL"""


def _normalize_customer_id_sql(column: str) -> str:
    return f"translate(trim({column}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


PURGE_CLOSED_CUSTOMERS = f"""{WITH_HISTORIES},
    due AS (
        SELECT {_normalize_customer_id_sql("id")} AS id FROM loan_outcomes GROUP BY 1
        HAVING count(*) = count(*) FILTER (NOT defaulted AND observed_at < '2023-07-01')
        EXCEPT SELECT {_normalize_customer_id_sql("id")} FROM apps WHERE cutoff >= '2023-07-01'
        EXCEPT VALUES (''), (NULL)
    ),
    claims(source, one, other) AS (
        SELECT 'applications', value, NULL FROM applications
        UNION ALL SELECT 'loan_outcomes', id, NULL FROM loan_outcomes
        UNION ALL SELECT 'event_feed', idnumber, NULL FROM event_feed
        UNION ALL SELECT 'token_documents', docs.id, loan_outcomes.id
        FROM ({WITH_DOCUMENTS} FROM docs) AS docs LEFT JOIN loan_outcomes USING (doc_id)
        UNION ALL SELECT side || '_histories', if(side = 'id', entity, NULL), idnumber FROM flat
    )
    SELECT source, id, sum(n)::BIGINT AS records FROM (
        SELECT source, coalesce(a.id, b.id) AS id, 1 AS n FROM claims
        LEFT JOIN due AS a ON a.id = {_normalize_customer_id_sql("one")}
        LEFT JOIN due AS b ON b.id = {_normalize_customer_id_sql("other")}
        UNION ALL SELECT unnest([
            'applications', 'loan_outcomes', 'event_feed', 'token_documents', 'id_histories',
            'mobile_histories'
        ]), NULL, 0
    ) GROUP BY ALL"""

RECONCILE_HISTORIES = f"""{WITH_HISTORIES},
    by_id AS (SELECT id, accountmobile AS mobile, {ATTRIBUTES} FROM id_events),
    by_mobile AS (SELECT idnumber AS id, mobile, {ATTRIBUTES} FROM mobile_events)
    SELECT id, mobile, count(*) FILTER (found = 'id') AS only_by_id,
        count(*) FILTER (found = 'mobile') AS only_by_mobile,
        count(*) FILTER (found = 'both') AS in_both
    FROM (
        SELECT *, 'id' AS found FROM (FROM by_id EXCEPT FROM by_mobile)
        UNION ALL SELECT *, 'mobile' FROM (FROM by_mobile EXCEPT FROM by_id)
        UNION ALL SELECT *, 'both' FROM (FROM by_id INTERSECT FROM by_mobile)
    ) WHERE id != '' AND mobile != '' GROUP BY ALL HAVING only_by_id + only_by_mobile > 0"""

PARTNER_DATA_QUALITY = f"""{WITH_DOCUMENTS}
    SELECT coalesce(partnercode, '') AS partnercode, strftime(received_at, '%Y-%m') AS month,
        label AS partner,
        count(DISTINCT event_id) AS events,
        count(*) - count(DISTINCT event_id) AS redelivered,
        count(DISTINCT event_id) FILTER ({EPOCH} IS NULL) AS bad_time,
        count(DISTINCT event_id) FILTER (floor(epoch(received_at)) - {EPOCH} > 86400) AS late,
        count(DISTINCT event_id) FILTER (coalesce(idnumber, '') = '') AS no_id,
        count(DISTINCT event_id) FILTER (coalesce(accountmobile, '') = '') AS no_mobile,
        count(DISTINCT event_id) FILTER (contact_mobile != '' AND NOT {IS_VALID_CONTACT_LIST}) AS bad_contacts
    FROM event_feed
    LEFT JOIN dictionary ON file_name = 'partner_map.csv' AND code = coalesce(partnercode, '')
    GROUP BY ALL"""

SHARED_IDENTIFIERS = f"""{WITH_HISTORIES}
    SELECT kind, identifier, count(DISTINCT id) AS ids, count(*) AS events,
        min(epoch) AS first_epoch, max(epoch) AS last_epoch
    FROM id_events
    UNPIVOT (identifier FOR kind IN (accountmobile, deviceid, accountemail, qqnumber))
    WHERE identifier != '' GROUP BY ALL HAVING ids >= 2"""
