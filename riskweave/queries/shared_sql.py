"""Common table expressions for the DuckDB reference queries used to test the Spark queries.

They define each result as directly as possible, with plain range joins and windows over entire
groups, and share no code with the Spark operators. DuckDB skips any CTE that a statement doesn't
reference.
"""

ATTRIBUTES = (
    "eventoccurtime, partnercode, eventtype, idnumber, accountmobile, "
    "deviceid, accountemail, qqnumber, contact_mobile"
)
_ATTRIBUTE_NAMES = ATTRIBUTES.split(", ")
_ATTRIBUTES_FROM_MAP = ", ".join(
    f"event['{name}'] AS {name}" for name in _ATTRIBUTE_NAMES
)
_COALESCED_ATTRIBUTES = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in _ATTRIBUTE_NAMES
)

EPOCH = "if(regexp_matches(eventoccurtime, '^[0-9]{10}'), eventoccurtime[:10]::BIGINT, NULL)"

_CONTACT_ENTRY_PATTERN = (
    r"""(?:u?''(?:[^''\\]|\\.)*''|u?"(?:[^"\\]|\\.)*"|-?(?:0|[1-9][0-9]*))"""
)
IS_VALID_CONTACT_LIST = rf"regexp_full_match(contact_mobile, '\[\s*({_CONTACT_ENTRY_PATTERN}\s*(,\s*{_CONTACT_ENTRY_PATTERN}\s*)*)?\]')"
CONTACTS = rf"""
    CASE WHEN {IS_VALID_CONTACT_LIST} THEN list_distinct([
        regexp_extract(entry, '[0-9]+')
        FOR entry IN regexp_extract_all(contact_mobile, '{_CONTACT_ENTRY_PATTERN}')
        IF regexp_full_match(entry, '[0-9]+|u?''[0-9]+''|u?"[0-9]+"')
    ]) ELSE [] END"""

SIGNATURE_DIGITS = " || ".join(
    f"least(9, count(DISTINCT nullif({name}, '')))::VARCHAR"
    for name in ("accountmobile", "idnumber", "deviceid", "accountemail", "qqnumber")
)
ACTION_KEY = (
    "side, entity, partnercode, eventtype, idnumber, accountmobile, epoch // 86400"
)
STRIPPED_LINE = r"regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"


def debounce_sql(events: str) -> str:
    """Build SQL that selects the events retained after debouncing."""
    return f"""
        SELECT * FROM {events}
        QUALIFY coalesce(epoch - lag(epoch) OVER (
            PARTITION BY {ACTION_KEY} ORDER BY eventoccurtime, seq, deviceid, accountemail, qqnumber
        ) > 18000, true)"""


def signatures(
    entity_cutoffs: str, side: str, events: str = "kept", time: str = "epoch"
) -> str:
    """Build SQL for the signature of each ``<side>, cutoff`` pair with a qualifying event."""
    return f"""
        SELECT {side}, cutoff, {SIGNATURE_DIGITS} AS signature
        FROM (SELECT DISTINCT {side}, cutoff FROM {entity_cutoffs})
        JOIN {events} ON side = '{side}' AND entity = {side}
        WHERE epoch(cutoff) - {time} > 0 AND epoch(cutoff) - {time} < 721 * 86400
        GROUP BY ALL"""


def mentions(events: str, attribute: str = "accountmobile") -> str:
    """Build SQL that returns one row per mention in a relation's ID events."""
    return f"""
        SELECT entity AS id, epoch, {attribute} AS mobile FROM {events}
        WHERE side = 'id' AND {attribute} != ''
        UNION ALL
        SELECT entity, epoch, unnest({CONTACTS}) FROM {events} WHERE side = 'id'"""


def ranked_links_sql(mentions_query: str, condition: str = "true") -> str:
    """Build SQL for the top 50 links per ID and cutoff, ranked by mention count."""
    return f"""
        SELECT id, cutoff, mobile, count(*) AS mentions,
            row_number() OVER (PARTITION BY id, cutoff ORDER BY count(*) DESC, mobile)::INT AS rank
        FROM cutoffs JOIN ({mentions_query}) USING (id)
        WHERE epoch <= epoch(cutoff) AND {condition}
        GROUP BY id, cutoff, mobile
        QUALIFY rank <= 50"""


def edges(links: str) -> str:
    """Build SQL that derives ID-to-mobile edges from a relation of ranked links."""
    return f"""
        SELECT DISTINCT id, linked.mobile
        FROM apps LEFT JOIN {links} AS linked USING (id, cutoff) WHERE id != ''"""


def fingerprint(key: str) -> str:
    """Build the SQL expression that formats a key, cutoff and signature as a fingerprint."""
    return f"coalesce({key} || strftime(cutoff, '_%Y-%m-%d %H:%M:%S_') || signature, 'null')"


def build_history_ctes(
    applications: str = "applications", extra_events: str = ""
) -> str:
    """Build the CTEs that derive all features from applications and optional extra valid events."""
    return rf"""
    apps AS (
        SELECT value AS id, mobile, test_date AS apply_dt,
            CASE WHEN test_date NOT LIKE '0000%' AND regexp_full_match(
                test_date, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
            ) THEN try_cast(test_date AS TIMESTAMP) END AS cutoff
        FROM {applications}
    ),
    cutoffs AS (SELECT DISTINCT id, cutoff FROM apps WHERE id != '' AND cutoff IS NOT NULL),
    histories AS (
        SELECT 'id' AS side, id AS entity, id_value AS elements FROM id_histories
        UNION ALL SELECT 'mobile', mobile, mobile_value FROM mobile_histories
    ),
    history_sizes AS (
        SELECT side, entity, count(*) AS history_rows,
            coalesce(sum(len(elements)), 0)::BIGINT AS events,
            coalesce(max(len(elements)), 0) AS longest_row,
            coalesce(sum(list_sum([strlen(e['contact_mobile']) FOR e IN elements])), 0)::BIGINT
                AS book_bytes
        FROM histories GROUP BY side, entity
    ),
    flat AS (
        SELECT *, {EPOCH} AS epoch FROM (
            SELECT side, entity, seq::INT AS seq, {_ATTRIBUTES_FROM_MAP} FROM (
                SELECT side, entity, unnest(range(len(elements))) AS seq, unnest(elements) AS event
                FROM histories
            )
        )
    ),
    valid_events AS (
        SELECT side, entity, seq, epoch, {_COALESCED_ATTRIBUTES} FROM flat
        WHERE entity != '' AND epoch IS NOT NULL
        {extra_events and f"UNION ALL BY NAME {extra_events}"}
    ),
    id_events AS (SELECT entity AS id, * FROM valid_events WHERE side = 'id'),
    mobile_events AS (SELECT entity AS mobile, * FROM valid_events WHERE side = 'mobile'),
    contacts AS (SELECT id, epoch, unnest({CONTACTS}) AS contact FROM id_events),
    mentioned AS ({mentions("valid_events")}),
    top_links AS ({ranked_links_sql("FROM mentioned")}),
    edges AS ({edges("top_links")}),
    graph AS (FROM edges WHERE mobile IS NOT NULL),
    kept AS ({debounce_sql("valid_events")}),
    id_signatures AS ({signatures("apps", "id")}),
    mobile_signatures AS ({signatures("apps", "mobile")}),
    id_prints AS (
        SELECT *, {fingerprint("id")} AS id_hash
        FROM apps LEFT JOIN id_signatures USING (id, cutoff)
    ),
    mobile_prints AS (
        SELECT *, {fingerprint("mobile")} AS mob_hash FROM apps
        LEFT JOIN (FROM mobile_signatures SEMI JOIN edges USING (mobile)) USING (mobile, cutoff)
    ),
    labelled_edges AS (
        SELECT id, edges.mobile, 'id' AS side, id_hash AS fingerprint
        FROM edges LEFT JOIN id_prints USING (id)
        UNION
        SELECT edges.id, mobile, 'mobile', mob_hash
        FROM edges LEFT JOIN mobile_prints USING (mobile)
    ),
    neighbourhoods AS (
        SELECT 'id' AS side, id AS entity,
            list_sort(list_distinct(list(fingerprint))) AS fingerprints
        FROM labelled_edges AS e WHERE e.side = 'mobile' GROUP BY id
        UNION ALL
        SELECT 'mobile', mobile, list_sort(list_distinct(list(fingerprint)))
        FROM labelled_edges AS e WHERE e.side = 'id' AND mobile IS NOT NULL GROUP BY mobile
    ),
    activity AS (
        SELECT id, cutoff, eventtype,
            count(*) FILTER (epoch >= epoch(date_trunc('month', cutoff))) AS mon0,
            count(*) FILTER (age <= 30 * 86400) AS mon1,
            count(*) FILTER (age <= 90 * 86400) AS mon3,
            count(*) FILTER (age <= 180 * 86400) AS mon6,
            count(*) FILTER (age <= 360 * 86400) AS mon12,
            count(*) AS total,
            floor(max(age) / 86400)::INT AS tenure_days
        FROM (SELECT *, epoch(cutoff) - epoch AS age FROM cutoffs JOIN kept ON entity = id)
        WHERE side = 'id' AND eventtype != '' AND age > 0 AND age < 721 * 86400
        GROUP BY ALL
    ),
    built_documents AS (
        SELECT id, cutoff, concat_ws(
            ' ',
            string_agg(token, ' ' ORDER BY token),
            replace(replace(id, ' ', ''), ',', ''),
            strftime(cutoff, '%Y-%m-%d')
        ) AS sentence
        FROM cutoffs LEFT JOIN (
            SELECT id, cutoff,
                concat_ws('_', if(span = 'total', signature, span), eventtype, least(n, 9)) AS token
            FROM (FROM activity UNPIVOT (n FOR span IN (mon0, mon1, mon3, mon6, mon12, total)))
            JOIN id_signatures USING (id, cutoff)
            WHERE regexp_full_match(eventtype, '[A-Za-z0-9]+')
        ) USING (id, cutoff)
        GROUP BY id, cutoff
    ),
    feed AS (SELECT DISTINCT *, {EPOCH} AS epoch FROM event_feed),
    feed_events AS (
        SELECT * FROM (
            SELECT unnest(['id', 'mobile']) AS side, unnest([idnumber, accountmobile]) AS entity,
                event_id, epoch, {_COALESCED_ATTRIBUTES}
            FROM feed
        ) WHERE entity != '' AND epoch IS NOT NULL
    ),
    added_events AS (
        SELECT *, 2147483647 AS seq FROM (
            SELECT * EXCLUDE (event_id) FROM feed_events
            EXCEPT SELECT * EXCLUDE (seq) FROM valid_events
        )
    ),
    merged_events AS (FROM valid_events UNION ALL BY NAME FROM added_events)"""


def build_document_ctes(
    documents: str = "token_documents", rank_by: str = "norm"
) -> str:
    """Build the CTEs that derive weights, reasons and scores from ``doc_id, sentence`` rows."""
    return rf"""
    norms AS (
        SELECT fields[1] AS token, arg_max(number, line_no) AS norm FROM (
            SELECT line_no, string_split({STRIPPED_LINE}, ',') AS fields, try_cast(regexp_extract(
                fields[2], '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)$', 1
            ) AS DOUBLE) AS number
            FROM norm_lines
        ) WHERE len(fields) = 2 AND isfinite(number) GROUP BY ALL
    ),
    dictionary AS (
        SELECT file_name, fields[1] AS code, arg_max(fields[2], line_no) AS label
        FROM (SELECT *, string_split({STRIPPED_LINE}, ',') AS fields FROM dictionary_lines)
        WHERE len(fields) = 2
            AND file_name IN ('timewindow.csv', 'event_map.csv', 'partner_map.csv')
        GROUP BY ALL
    ),
    event_labels AS (
        SELECT DISTINCT unnest([listed, lowered]) AS code, coalesce(label, '其他') AS label FROM (
            SELECT {STRIPPED_LINE} AS listed, translate(
                listed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS lowered
            FROM dictionary_lines WHERE file_name = 'event.csv'
        ) LEFT JOIN dictionary ON file_name = 'event_map.csv' AND dictionary.code = lowered
    ),
    docs AS (
        SELECT doc_id, string_split(string_split(sentence, ',')[1], ' ') AS pieces,
            nullif(pieces[-2], '') AS id,
            CASE WHEN regexp_full_match(pieces[-1], '\d{{4}}-\d\d-\d\d')
                AND pieces[-1] NOT LIKE '0000%' THEN try_cast(pieces[-1] AS DATE) END AS doc_date,
            coalesce(strftime(doc_date, '%Y-%m'), 'unknown') AS month
        FROM {documents}
    ),
    tokens AS (
        FROM (SELECT doc_id, unnest(pieces[:-3]) AS token FROM docs)
        WHERE token NOT IN ('', chr(10), ';', 'null')
    ),
    weighted AS (
        SELECT *,
            row_number() OVER (PARTITION BY doc_id ORDER BY {rank_by} DESC, token)::INT AS rank
        FROM (
            SELECT *, round(norm * sqrt(tf), 8) AS weight FROM (
                SELECT doc_id, token, count(*) AS tf, round(coalesce(min(norm), 0), 8) AS norm
                FROM tokens LEFT JOIN norms USING (token) GROUP BY ALL
            )
        )
    ),
    vocabulary AS (
        SELECT token, string_split(token, '_') AS p, count(DISTINCT doc_id) AS documents
        FROM tokens GROUP BY token
    ),
    decoded AS (
        SELECT token, documents, coalesce(event_labels.label, p[2]) AS e, CASE
            WHEN len(p) <= 2 AND token LIKE '%id%' THEN 'ID关联账号数'
            WHEN len(p) <= 2 AND token LIKE '%mob%' THEN '手机号关联账号数'
            WHEN len(p) != 3 THEN ''
            WHEN p[1] = 'mon0' AND p[3] != '0' THEN '当月' || e || '次数'
            WHEN p[1] LIKE 'mon%' AND p[3] != '0' THEN '最近' || p[1][4:] || '个月' || e || '次数'
            WHEN dictionary.code IS NOT NULL THEN dictionary.label || '时间' || e || '次数'
            WHEN regexp_full_match(p[1], '\d{{5}}|[+-]\d{{4}}') AND event_labels.code IS NOT NULL
                THEN '用户历史' || e || '总数'
            ELSE '' END AS reason
        FROM vocabulary
        LEFT JOIN event_labels ON event_labels.code = p[2]
        LEFT JOIN dictionary ON file_name = 'timewindow.csv' AND dictionary.code = p[1]
    ),
    ranked_reasons AS (
        SELECT doc_id, reason, min(rank) AS rank FROM weighted JOIN decoded USING (token)
        WHERE rank <= 20 AND reason != '' GROUP BY ALL
    ),
    explained AS (
        SELECT doc_id,
            coalesce(list(reason ORDER BY rank) FILTER (reason IS NOT NULL), [])[:4] AS picked,
            array_to_string((picked || ['', '', '', ''])[:4], '|') AS reasons
        FROM docs LEFT JOIN ranked_reasons USING (doc_id) GROUP BY doc_id
    ),
    probabilities AS (
        SELECT doc_id, label,
            exp(logit) / sum(exp(logit)) OVER (PARTITION BY doc_id) AS probability,
            known_tokens
        FROM (
            SELECT doc_id, label, count(embedding) AS known_tokens,
                coalesce(avg(list_dot_product(embedding, weights)), 0) AS logit
            FROM (FROM docs LEFT JOIN tokens USING (doc_id) LEFT JOIN token_vectors USING (token)),
                class_weights
            GROUP BY ALL
        )
    ),
    risks AS (
        SELECT doc_id, probability AS risk, known_tokens FROM probabilities WHERE label = 'bad'
    ),
    assessed AS (
        SELECT doc_id, id, doc_date, risk, reasons
        FROM docs JOIN risks USING (doc_id) JOIN explained USING (doc_id)
    ),
    scored_loans AS (
        SELECT *, round(risk, 6) AS score FROM risks JOIN loan_outcomes USING (doc_id)
        WHERE defaulted IS NOT NULL
    )"""


WITH_HISTORIES = f"WITH {build_history_ctes()}"
WITH_DOCUMENTS = f"WITH {build_document_ctes()}"
