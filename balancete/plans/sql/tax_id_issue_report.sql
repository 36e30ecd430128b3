-- standalone
-- Row and operator counts and row share per tax-id problem class.
SELECT issue, COUNT(*) AS registry_rows,
    COUNT(DISTINCT regexp_replace(REGISTRO_OPERADORA, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS operators,
    CAST(COUNT(*) AS DOUBLE) / CAST((SELECT COUNT(*) FROM operator_registry) AS DOUBLE) AS share
FROM (
    SELECT *, CASE
        WHEN CNPJ IS NULL OR regexp_replace(CNPJ, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 'missing'
        WHEN regexp_full_match(CNPJ, '[0-9]{14}') THEN 'ok'
        WHEN length(regexp_replace(CNPJ, '[^0-9]', '', 'g')) = 14 THEN 'masked_ok'
        WHEN length(regexp_replace(CNPJ, '[^0-9]', '', 'g')) < 14 THEN 'short'
        ELSE 'long' END AS issue
    FROM operator_registry
) GROUP BY issue
