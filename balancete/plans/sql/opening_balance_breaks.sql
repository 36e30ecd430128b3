-- Balance-sheet accounts whose opening balance differs from the closing balance of the quarter before.
, statement_lines AS (
    SELECT regexp_replace(l.REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS REG_ANS,
        Ano, Trimestre, account_code, nature, amount, VL_SALDO_INICIAL
    FROM (SELECT * FROM read_lines QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC, VL_SALDO_FINAL DESC NULLS LAST, DATA DESC NULLS LAST,
        REG_ANS DESC NULLS LAST, CD_CONTA_CONTABIL DESC NULLS LAST, DESCRICAO DESC NULLS LAST, VL_SALDO_INICIAL DESC NULLS LAST) = 1) l
    JOIN chart_of_accounts ON account_code = regexp_replace(CD_CONTA_CONTABIL, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')
    WHERE l.REG_ANS IS NOT NULL AND Ano IS NOT NULL AND Trimestre IS NOT NULL
), openings AS (
    SELECT *, regexp_replace(VL_SALDO_INICIAL, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS opening_text
    FROM statement_lines WHERE nature IN ('ativo', 'passivo') AND Trimestre IN ('1T' || Ano, '2T' || Ano, '3T' || Ano, '4T' || Ano)
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(opening_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(opening_text AS DECIMAL(18,2)) END AS opening FROM openings
), balances AS (
    SELECT REG_ANS, account_code, Ano, Trimestre, Ano * 4 + CAST(left(Trimestre, 1) AS INTEGER) AS number,
        CASE WHEN COUNT(opening) = COUNT(*) THEN SUM(opening) END AS opening, CASE WHEN COUNT(amount) = COUNT(*) THEN SUM(amount) END AS closing
    FROM parsed GROUP BY ALL
)
SELECT b.REG_ANS, b.account_code, b.Ano, b.Trimestre, a.closing AS saldo_anterior, b.opening AS saldo_inicial, b.opening - a.closing AS diferenca
FROM balances b JOIN balances a ON a.REG_ANS = b.REG_ANS AND a.account_code = b.account_code AND a.number = b.number - 1
WHERE a.closing <> b.opening
