-- Operator ids held by two or more registry rows.
, keyed AS (
    SELECT regexp_replace(REGISTRO_OPERADORA, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS k, * FROM operator_registry
)
SELECT k AS REGISTRO_OPERADORA, COUNT(*) AS registry_rows,
    COUNT(DISTINCT NULLIF(CNPJ, '')) AS distinct_cnpj, COUNT(DISTINCT Razao_Social) AS distinct_names,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM keyed k2 WHERE k2.k = keyed.k)) AS exact_copies
FROM keyed GROUP BY k HAVING COUNT(*) >= 2
