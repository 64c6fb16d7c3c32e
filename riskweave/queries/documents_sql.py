"""Reference DuckDB SQL for the queries in ``documents``."""

from riskweave.queries.shared_sql import (
    STRIPPED_LINE,
    WITH_DOCUMENTS,
    WITH_HISTORIES,
    build_document_ctes,
)

LOAD_TOKEN_NORMS = f"{WITH_DOCUMENTS} SELECT * FROM norms"

LOAD_LABEL_DICTIONARIES = f"{WITH_DOCUMENTS} SELECT * FROM dictionary"

LOAD_CODES = f"""
    SELECT row_number() OVER (ORDER BY line_no) AS "position", {STRIPPED_LINE} AS code
    FROM dictionary_lines WHERE file_name = 'event.csv'"""

EVENT_LABEL_TABLE = f"{WITH_DOCUMENTS} SELECT * FROM event_labels"

EXPORT_TOKEN_NORMS = r"""
    SELECT token, round(sqrt(list_sum([x * x FOR x IN embedding])), 8) AS norm FROM token_vectors
    WHERE len(embedding) = 16 AND len([x FOR x IN embedding IF isfinite(x)]) = 16
        AND NOT regexp_matches(token, '[,\r\n]|^[\s\v]')"""

TOKENIZE_DOCUMENTS = f"""{WITH_DOCUMENTS}
    SELECT doc_id, unnest(range(len(pieces[:-3])))::INT AS place, unnest(pieces[:-3]) AS token
    FROM docs"""

DROP_STOP_TOKENS = f"{WITH_DOCUMENTS} SELECT * FROM tokens"

TERM_FREQUENCIES = f"{WITH_DOCUMENTS} SELECT doc_id, token, tf FROM weighted"

ATTACH_TOKEN_NORMS = f"{WITH_DOCUMENTS} SELECT doc_id, token, tf, norm FROM weighted"

TOKEN_WEIGHTS = f"{WITH_DOCUMENTS} SELECT * FROM weighted"

TOP_TOKENS = f"{TOKEN_WEIGHTS} WHERE rank <= 20"

ATTACH_TOKEN_LABELS = f"""{WITH_DOCUMENTS}
    SELECT token,
        (SELECT label FROM dictionary WHERE file_name = 'timewindow.csv' AND code = p[1])
            AS window_label,
        (SELECT label FROM event_labels WHERE code = p[-2]) AS event_label,
        (SELECT label FROM dictionary WHERE file_name = 'partner_map.csv' AND code = p[-3])
            AS partner_label
    FROM vocabulary"""

DECODE_REASONS = f"{WITH_DOCUMENTS} SELECT token, reason, documents FROM decoded"

DISTINCT_REASONS = f"{WITH_DOCUMENTS} SELECT * FROM ranked_reasons"

TOP_REASONS = f"{WITH_DOCUMENTS} SELECT doc_id, picked AS reasons FROM explained"

EXPLAIN_DOCUMENTS = f"{WITH_DOCUMENTS} SELECT doc_id, reasons FROM explained"

EXPLAIN_BY_WEIGHT = f"WITH {build_document_ctes(rank_by='weight')} SELECT doc_id, reasons FROM explained"

SCORE_DOCUMENTS = f"{WITH_DOCUMENTS} SELECT * FROM probabilities"

TOKEN_CONTRIBUTIONS = f"""{WITH_DOCUMENTS},
    pulls AS (
        SELECT token, sum(list_dot_product(embedding, weights) * if(label = 'bad', 1, -1)) AS pull
        FROM token_vectors, class_weights GROUP BY token
    )
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY contribution DESC, token)::INT AS rank
    FROM (
        SELECT doc_id, token, pull * tf / sum(tf) OVER (PARTITION BY doc_id) AS contribution
        FROM weighted JOIN pulls USING (token)
    ) WHERE contribution > 0 QUALIFY rank <= 4"""

SCORE_AND_EXPLAIN = f"{WITH_DOCUMENTS} SELECT * FROM assessed"

BUILD_TOKEN_DOCUMENTS = f"{WITH_HISTORIES} SELECT * FROM built_documents"

SCORE_APPLICATIONS = f"""{WITH_HISTORIES},
    numbered AS (SELECT *, row_number() OVER (ORDER BY id, cutoff) AS doc_id FROM built_documents),
    {build_document_ctes("numbered")}
    SELECT id, cutoff, risk, known_tokens, reasons
    FROM numbered JOIN risks USING (doc_id) JOIN explained USING (doc_id)"""
