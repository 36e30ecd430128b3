-- standalone
-- Requests and distinct clients per UTC hour and endpoint kind, each request id once.
SELECT date_trunc('hour', requested_at) AS window_start,
    CASE WHEN path = '/api/operadoras' THEN 'list'
         WHEN starts_with(path, '/api/operadoras/') AND ends_with(path, '/despesas') THEN 'history'
         WHEN starts_with(path, '/api/operadoras/') THEN 'detail'
         WHEN path = '/api/estatisticas' THEN 'stats' ELSE 'other' END AS kind,
    COUNT(*) AS requests, COUNT(DISTINCT client_id) AS clients
FROM (SELECT DISTINCT ON (request_id) * FROM api_requests)
GROUP BY ALL
