-- Expenses per operator and quarter without accounts that a stated account above them includes.
, statement_lines AS (
    SELECT regexp_replace(l.REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS REG_ANS,
        Ano, Trimestre, account_code, nature, amount, VL_SALDO_INICIAL
    FROM (SELECT * FROM read_lines QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC, VL_SALDO_FINAL DESC NULLS LAST, DATA DESC NULLS LAST,
        REG_ANS DESC NULLS LAST, CD_CONTA_CONTABIL DESC NULLS LAST, DESCRICAO DESC NULLS LAST, VL_SALDO_INICIAL DESC NULLS LAST) = 1) l
    JOIN chart_of_accounts ON account_code = regexp_replace(CD_CONTA_CONTABIL, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
    WHERE l.REG_ANS IS NOT NULL AND Ano IS NOT NULL AND Trimestre IS NOT NULL
), expenses AS (
    SELECT * FROM statement_lines WHERE nature = 'despesa' AND amount IS NOT NULL
), above AS (
    SELECT account_code, parent_code AS upper FROM chart_of_accounts
    UNION
    SELECT above.account_code, c.parent_code FROM above JOIN chart_of_accounts c ON c.account_code = above.upper
), included AS (
    SELECT DISTINCT e.REG_ANS, e.Ano, e.Trimestre, e.account_code
    FROM expenses e JOIN above a ON a.account_code = e.account_code AND a.upper <> e.account_code
    JOIN expenses u ON (u.REG_ANS, u.Ano, u.Trimestre, u.account_code) = (e.REG_ANS, e.Ano, e.Trimestre, a.upper)
)
SELECT e.REG_ANS, e.Ano, e.Trimestre, COALESCE(SUM(amount) FILTER (i.account_code IS NULL), 0) AS despesas, SUM(amount) AS despesas_todas,
    COUNT(*) FILTER (i.account_code IS NULL) AS linhas_contadas, COUNT(*) AS linhas
FROM expenses e LEFT JOIN included i ON (i.REG_ANS, i.Ano, i.Trimestre, i.account_code) = (e.REG_ANS, e.Ano, e.Trimestre, e.account_code)
GROUP BY ALL
