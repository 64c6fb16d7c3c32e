"""DuckDB reference SQL for the queries in ``reports``."""

from riskweave.queries.shared_sql import (
    SIGNATURE_DIGITS,
    WITH_DOCUMENTS,
    WITH_HISTORIES,
    signatures,
)

REASON_FREQUENCIES = f"""{WITH_DOCUMENTS}
    SELECT month, reason, count(*) AS documents, count(*) FILTER (reason = picked[1]) AS first_slot,
        count(*) / (SELECT count(*) FROM docs WHERE docs.month = given.month) AS "share"
    FROM (SELECT month, picked, unnest(picked) AS reason FROM explained JOIN docs USING (doc_id))
        AS given
    GROUP BY month, reason"""

TOKEN_COVERAGE = f"""{WITH_DOCUMENTS}
    SELECT month, count(DISTINCT doc_id) AS documents, count(token) AS tokens,
        count(token) FILTER (norm IS NULL) AS no_norm,
        count(token) FILTER (embedding IS NULL) AS no_vector,
        count(token) FILTER (reason = '') AS no_reason,
        count(DISTINCT doc_id) FILTER (len(picked) < 4) AS short_documents
    FROM docs JOIN explained USING (doc_id) LEFT JOIN tokens USING (doc_id)
    LEFT JOIN norms USING (token) LEFT JOIN token_vectors USING (token)
    LEFT JOIN decoded USING (token)
    GROUP BY month"""

SCORE_DRIFT = f"""{WITH_DOCUMENTS},
    shares AS (
        SELECT month, band, count(*) AS documents, avg(risk) AS mean_risk,
            (count(*) FILTER (least(floor(10 * risk), 9) = band) + 0.5) / (count(*) + 5) AS part
        FROM (FROM docs JOIN risks USING (doc_id)), range(10) AS bands(band)
        WHERE doc_date IS NOT NULL GROUP BY ALL
    )
    SELECT month, min(documents) AS documents, min(mean_risk) AS mean_risk,
        sum((part - base) * ln(part / base)) AS psi
    FROM (SELECT *, first(part) OVER (PARTITION BY band ORDER BY month) AS base FROM shares)
    GROUP BY month"""

SCORE_QUALITY = f"""{WITH_DOCUMENTS},
    ranked AS (
        SELECT *,
            rank() OVER rising + (count(*) OVER (PARTITION BY period, score) - 1) / 2 AS mid_rank,
            count(*) FILTER (defaulted) OVER rising AS bad_so_far,
            count(*) FILTER (NOT defaulted) OVER rising AS good_so_far,
            nullif(count(*) FILTER (defaulted) OVER (PARTITION BY period), 0) AS bad,
            nullif(count(*) FILTER (NOT defaulted) OVER (PARTITION BY period), 0) AS good
        FROM (SELECT *, unnest(['all', strftime(applied_at, '%Y-%m')]) AS period FROM scored_loans)
        WHERE period IS NOT NULL
        WINDOW rising AS (PARTITION BY period ORDER BY score)
    )
    SELECT period, count(*) AS loans, count(*) FILTER (defaulted) AS "defaults",
        (sum(mid_rank) FILTER (defaulted) - bad * (bad + 1) / 2) / (bad * good) AS auc,
        max(abs(bad_so_far / bad - good_so_far / good)) AS ks
    FROM ranked GROUP BY period, bad, good"""

SCORE_GAINS = f"""{WITH_DOCUMENTS}
    SELECT *, defaults / loans AS default_rate,
        sum(defaults) OVER (ORDER BY decile) / nullif(sum(defaults) OVER (), 0) AS caught
    FROM (
        SELECT decile::INT AS decile, count(*) AS loans, count(*) FILTER (defaulted) AS "defaults",
            min(score) AS min_score
        FROM (
            SELECT *, 10 * (row_number() OVER (ORDER BY score DESC, doc_id) - 1)
                // count(*) OVER () + 1 AS decile
            FROM scored_loans
        ) GROUP BY ALL
    )"""

SIGNATURE_DEFAULT_RATES = f"""{WITH_HISTORIES},
    dated AS (
        SELECT id, applied_at AS cutoff, defaulted FROM loan_outcomes
        WHERE defaulted IS NOT NULL AND applied_at IS NOT NULL
    )
    SELECT coalesce(signature, 'none') AS signature, count(*) AS loans,
        count(*) FILTER (defaulted) AS "defaults", avg(defaulted::INT) AS default_rate,
        avg(defaulted::INT) / (SELECT nullif(avg(defaulted::INT), 0) FROM dated) AS lift
    FROM dated LEFT JOIN ({signatures("dated", "id")}) USING (id, cutoff) GROUP BY 1"""

DEFAULT_VINTAGES = f"""{WITH_DOCUMENTS},
    aged AS (
        SELECT *, unnest(range(date_diff('month', applied_at, DATE '2024-06-01') + 1))::INT AS age
        FROM loan_outcomes LEFT JOIN risks USING (doc_id)
    )
    SELECT *, defaults / loans AS default_rate FROM (
        SELECT strftime(applied_at, '%Y-%m') AS vintage,
            if(risk IS NULL, NULL, least(floor(10 * risk), 9))::INT AS band, age, count(*) AS loans,
            count(*) FILTER (
                defaulted AND observed_at < date_trunc('month', applied_at) + to_months(age + 1)
            ) AS "defaults"
        FROM aged GROUP BY 1, 2, 3
    )"""

PARTNER_CONTRIBUTIONS = f"""{WITH_HISTORIES},
    qualifying AS (
        FROM cutoffs JOIN kept ON side = 'id' AND entity = id
        WHERE epoch(cutoff) - epoch > 0 AND epoch(cutoff) - epoch < 721 * 86400
    ),
    present AS (
        SELECT DISTINCT id, cutoff, partnercode AS leaving FROM qualifying WHERE partnercode != ''
    ),
    remaining AS (
        SELECT id, cutoff, leaving, {SIGNATURE_DIGITS} AS rest FROM present JOIN qualifying USING (id, cutoff)
        WHERE partnercode != leaving GROUP BY ALL
    )
    SELECT leaving AS partnercode, count(*) AS applications,
        count(*) FILTER (rest IS DISTINCT FROM signature) AS changed,
        count(*) FILTER (rest IS NULL) AS lost
    FROM present JOIN id_signatures USING (id, cutoff)
    LEFT JOIN remaining USING (id, cutoff, leaving) GROUP BY leaving"""

FEATURE_INFORMATION_VALUES = f"""{WITH_DOCUMENTS},
    loans AS (FROM loan_outcomes SEMI JOIN docs USING (doc_id) WHERE defaulted IS NOT NULL),
    held AS (
        SELECT doc_id, regexp_replace(token, '_[0-9]{{1,9}}$', '') AS feature, max(
            coalesce(try_cast(regexp_extract(token, '_([0-9]{{1,9}})$', 1) AS INT), -1)
        ) AS bucket
        FROM tokens SEMI JOIN loans USING (doc_id) GROUP BY ALL
    ),
    counted AS (
        SELECT feature, bucket, count(*) AS loans, count(*) FILTER (defaulted) AS "defaults"
        FROM (FROM loans, (SELECT DISTINCT feature FROM held))
        LEFT JOIN held USING (doc_id, feature) GROUP BY ALL
    ),
    shares AS (
        SELECT *, (defaults + 0.5) / sum(defaults + 0.5) OVER whole AS bad,
            (loans - defaults + 0.5) / sum(loans - defaults + 0.5) OVER whole AS good
        FROM counted WINDOW whole AS (PARTITION BY feature)
    )
    SELECT feature, bucket, loans, defaults, ln(good / bad) AS woe,
        sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value
    FROM shares"""
