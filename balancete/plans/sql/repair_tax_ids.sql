-- standalone
-- Tax ids restored to 14 digits where both check digits are right.
WITH padded AS (
    SELECT REGISTRO_OPERADORA, CNPJ, regexp_replace(CNPJ, '[^0-9]', '', 'g') AS found FROM operator_registry
), digits AS (
    SELECT *, CASE WHEN length(found) BETWEEN 1 AND 14 THEN lpad(found, 14, '0') END AS d FROM padded
), sums AS (
    SELECT *, list_sum([CAST(d[i] AS INT) * (2 + (12 - i) % 8) for i in range(1, 13)]) % 11 AS r13,
        list_sum([CAST(d[i] AS INT) * (2 + (13 - i) % 8) for i in range(1, 14)]) % 11 AS r14
    FROM digits
)
SELECT REGISTRO_OPERADORA, CNPJ, CASE WHEN d <> repeat('0', 14)
    AND CAST(d[13] AS INT) = CASE WHEN r13 < 2 THEN 0 ELSE 11 - r13 END
    AND CAST(d[14] AS INT) = CASE WHEN r14 < 2 THEN 0 ELSE 11 - r14 END THEN d END AS CNPJ_reparado
FROM sums
