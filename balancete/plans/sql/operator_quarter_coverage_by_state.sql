-- Operators of each state without expense lines in a quarter, by comparing every operator with every quarter.
, quarters AS (
    SELECT DISTINCT Ano, Trimestre FROM consolidated WHERE Ano IS NOT NULL AND Trimestre IS NOT NULL
), filed AS (
    SELECT DISTINCT regexp_replace(REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS id, (Ano, Trimestre) AS q
    FROM consolidated WHERE Ano IS NOT NULL AND Trimestre IS NOT NULL
), members AS (
    SELECT DISTINCT reg_key AS id, UF FROM registry
), bounds AS (
    SELECT id, MIN(q) AS a, MAX(q) AS b FROM filed WHERE id IS NOT NULL GROUP BY id
)
SELECT m.UF, Ano, Trimestre, COUNT(*) AS operators, CAST(COUNT(*) FILTER (f.id IS NULL) AS BIGINT) AS not_filed,
    CAST(COUNT(*) FILTER (f.id IS NULL AND a < (Ano, Trimestre) AND (Ano, Trimestre) < b) AS BIGINT) AS gaps,
    CAST(COUNT(*) FILTER (a IS NULL) AS BIGINT) AS never_filed
FROM members m CROSS JOIN quarters LEFT JOIN filed f ON f.id = m.id AND f.q = (Ano, Trimestre) LEFT JOIN bounds b ON b.id = m.id
GROUP BY ALL
