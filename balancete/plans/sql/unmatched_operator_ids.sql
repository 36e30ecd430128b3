-- Ids of consolidated lines matching no registry row.
, keys AS (SELECT DISTINCT reg_key FROM registry WHERE reg_key IS NOT NULL),
lines AS (SELECT regexp_replace(REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS k, * FROM consolidated)
SELECT k AS REG_ANS, COUNT(*) AS lines, CAST(SUM(ValorDespesas) AS DECIMAL(28,2)) AS total,
    COUNT(DISTINCT (Ano, Trimestre)) FILTER (WHERE Ano IS NOT NULL AND Trimestre IS NOT NULL) AS quarters,
    regexp_full_match(k, '[0-9]{1,5}') AND lpad(k, 6, '0') IN (SELECT reg_key FROM keys) AS looks_like_lost_zeros
FROM lines WHERE k IS NOT NULL AND k NOT IN (SELECT reg_key FROM keys)
GROUP BY k
