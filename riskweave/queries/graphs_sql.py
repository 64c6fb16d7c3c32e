"""Reference DuckDB SQL for the non-iterative queries in ``graphs``."""

from riskweave.queries.shared_sql import WITH_HISTORIES

APPLICANTS_SHARING_MOBILES = f"""{WITH_HISTORIES},
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM graph)
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared,
        count(*) / (a.size + b.size - count(*)) AS overlap
    FROM sized AS a JOIN sized AS b ON a.mobile = b.mobile AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING shared >= 3"""
