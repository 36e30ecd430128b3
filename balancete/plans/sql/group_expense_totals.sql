-- Valid positive totals per economic group (ids linked through shared 8-digit tax-id roots) and quarter.
, edges AS (
    SELECT DISTINCT regexp_replace(REGISTRO_OPERADORA, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS id,
        left(regexp_replace(CNPJ, '[^0-9]', '', 'g'), 8) AS root
    FROM operator_registry WHERE length(regexp_replace(CNPJ, '[^0-9]', '', 'g')) = 14
), nodes AS (
    SELECT DISTINCT reg_key AS id FROM registry WHERE reg_key IS NOT NULL
), reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT r.id, e2.id FROM reach r JOIN edges e1 ON e1.id = r.other JOIN edges e2 ON e2.root = e1.root
), groups AS (
    SELECT id, MIN(other) AS group_id FROM reach GROUP BY id
)
SELECT g.group_id, v.Ano, v.Trimestre, CAST(SUM(v.ValorDespesas_num) AS DECIMAL(28,2)) AS total, COUNT(*) AS lines, COUNT(DISTINCT v.REG_ANS) AS operators
FROM validated v JOIN groups g ON v.REG_ANS = g.id
WHERE v.ValorDespesas_num > 0
GROUP BY g.group_id, v.Ano, v.Trimestre
