-- Expenses, revenue and their ratio per operator and quarter, by the nature of the accounts.
, statement_lines AS (
    SELECT regexp_replace(l.REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS REG_ANS,
        Ano, Trimestre, account_code, nature, amount, VL_SALDO_INICIAL
    FROM (SELECT * FROM read_lines QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC, VL_SALDO_FINAL DESC NULLS LAST, DATA DESC NULLS LAST,
        REG_ANS DESC NULLS LAST, CD_CONTA_CONTABIL DESC NULLS LAST, DESCRICAO DESC NULLS LAST, VL_SALDO_INICIAL DESC NULLS LAST) = 1) l
    JOIN chart_of_accounts ON account_code = regexp_replace(CD_CONTA_CONTABIL, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
    WHERE l.REG_ANS IS NOT NULL AND Ano IS NOT NULL AND Trimestre IS NOT NULL
)
SELECT *, CASE WHEN receitas > 0 THEN CAST(despesas AS DOUBLE) / CAST(receitas AS DOUBLE) END AS ratio
FROM (
    SELECT REG_ANS, Ano, Trimestre, COALESCE(SUM(amount) FILTER (nature = 'despesa'), 0) AS despesas, COALESCE(SUM(amount) FILTER (nature = 'receita'), 0) AS receitas
    FROM statement_lines WHERE amount IS NOT NULL AND nature IN ('despesa', 'receita') GROUP BY ALL
)
