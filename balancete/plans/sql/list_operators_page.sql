-- First page (10 entries) of the distinct directory, with the total entry count.
, entries AS (SELECT DISTINCT CNPJ, RazaoSocial, UF FROM validated)
SELECT CNPJ, RazaoSocial, UF, (SELECT COUNT(*) FROM entries) AS total, CAST(1 AS INTEGER) AS page, CAST(10 AS INTEGER) AS "limit"
FROM entries ORDER BY RazaoSocial NULLS LAST, CNPJ NULLS LAST, UF NULLS LAST LIMIT 10
