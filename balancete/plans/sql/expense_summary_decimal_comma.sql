-- The expense summary when amounts use a decimal comma ('.' groups thousands).
SELECT RazaoSocial, UF,
    CAST(SUM(v) AS DECIMAL(28,2)) AS TotalDespesas,
    CAST(SUM(v) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS MediaDespesas,
    STDDEV_SAMP(CAST(v AS DOUBLE)) AS DesvioPadrao
FROM (
    SELECT e.*, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS v
    FROM (SELECT l.*, replace(replace(regexp_replace(l.VL_SALDO_FINAL, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', ''), ',', '.') AS t,
                 regexp_replace(l.REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS k
          FROM ledger_files l
          WHERE in_extraido AND readable
            AND COALESCE(contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento'), false)) e
)
JOIN registry_keyed r ON k = r.reg_key
WHERE v > 0
  AND COALESCE(regexp_replace(r.RazaoSocial, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') <> '', false)
  AND COALESCE(regexp_replace(r.UF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') <> '', false)
GROUP BY r.RazaoSocial, r.UF
ORDER BY TotalDespesas DESC, RazaoSocial, UF
