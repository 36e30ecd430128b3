-- Status, match total and page size of every logged directory listing request.
, entries AS (SELECT DISTINCT CNPJ, RazaoSocial, UF FROM validated),
reqs AS (
    SELECT request_id, requested_at, COALESCE(page, 1) AS page, COALESCE("limit", 10) AS lim, NULLIF(q, '') AS q
    FROM (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE path = '/api/operadoras')
),
totals AS (
    SELECT t.q, (SELECT COUNT(*) FROM entries e
                 WHERE COALESCE(contains(lower(e.RazaoSocial), lower(t.q)), false) OR COALESCE(contains(e.CNPJ, lower(t.q)), false)) AS total
    FROM (SELECT DISTINCT q FROM reqs WHERE q IS NOT NULL) t
)
SELECT r.request_id, r.requested_at,
    CASE WHEN r.page < 1 OR r.lim < 1 OR r.lim > 100 THEN 'invalid' ELSE 'ok' END AS status,
    CAST(r.page AS INTEGER) AS page, CAST(r.lim AS INTEGER) AS "limit",
    CASE WHEN r.page < 1 OR r.lim < 1 OR r.lim > 100 THEN NULL
         WHEN r.q IS NULL THEN (SELECT COUNT(*) FROM entries) ELSE t.total END AS total,
    CASE WHEN r.page < 1 OR r.lim < 1 OR r.lim > 100 THEN NULL
         ELSE CAST(greatest(0, least(r.lim, COALESCE(t.total, (SELECT COUNT(*) FROM entries)) - (r.page - 1) * r.lim)) AS INTEGER) END AS returned
FROM reqs r LEFT JOIN totals t ON r.q = t.q
