-- standalone
-- Requests, time span, active days and share per (client, endpoint kind).
WITH reqs AS (
    SELECT DISTINCT ON (request_id) *,
        CASE WHEN path = '/api/operadoras' THEN 'list'
             WHEN starts_with(path, '/api/operadoras/') AND ends_with(path, '/despesas') THEN 'history'
             WHEN starts_with(path, '/api/operadoras/') THEN 'detail'
             WHEN path = '/api/estatisticas' THEN 'stats' ELSE 'other' END AS kind
    FROM api_requests
)
SELECT client_id, kind, COUNT(*) AS requests, MIN(requested_at) AS first_at, MAX(requested_at) AS last_at,
    COUNT(DISTINCT CAST(requested_at AS DATE)) AS active_days,
    CAST(COUNT(*) AS DOUBLE) / CAST((SELECT COUNT(*) FROM reqs) AS DOUBLE) AS share
FROM reqs GROUP BY client_id, kind
