-- Whether each logged detail or history request finds its operator, and its history size.
, reqs AS (
    SELECT request_id, regexp_extract(path, '^/api/operadoras/([^/]+)(/despesas)?$', 1) AS cnpj,
        CASE WHEN ends_with(path, '/despesas') THEN 'history' ELSE 'detail' END AS kind
    FROM (SELECT DISTINCT ON (request_id) * FROM api_requests)
    WHERE regexp_full_match(path, '/api/operadoras/([^/]+)(/despesas)?')
), firsts AS (
    SELECT CNPJ, RazaoSocial, UF, n FROM (
        SELECT CNPJ, RazaoSocial, UF, COUNT(*) OVER (PARTITION BY CNPJ) AS n,
            ROW_NUMBER() OVER (PARTITION BY CNPJ ORDER BY Ano NULLS LAST, Trimestre NULLS LAST, RazaoSocial NULLS LAST, UF NULLS LAST, Modalidade NULLS LAST) AS rn
        FROM validated WHERE CNPJ IS NOT NULL
    ) WHERE rn = 1
)
SELECT r.request_id, r.kind, r.cnpj, f.CNPJ IS NOT NULL AS found, f.RazaoSocial, f.UF,
    CASE WHEN r.kind = 'history' THEN COALESCE(f.n, 0) END AS history_lines
FROM reqs r LEFT JOIN firsts f ON r.cnpj = f.CNPJ
