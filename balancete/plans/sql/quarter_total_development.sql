-- Expense total of each quarter from the lines that had landed 0, 30, 60 ... days after its close.
, landed AS (
    SELECT *, epoch_us(loaded_at) - epoch_us(make_timestamptz(
        CASE WHEN left(Trimestre, 1) = '4' THEN Ano + 1 ELSE Ano END,
        CASE left(Trimestre, 1) WHEN '1' THEN 4 WHEN '2' THEN 7 WHEN '3' THEN 10 WHEN '4' THEN 1 END,
        1, 0, 0, 0, 'UTC')) + 1 AS late
    FROM read_lines WHERE Ano IS NOT NULL AND left(Trimestre, 1) IN ('1', '2', '3', '4')
), cuts AS (
    SELECT Ano, Trimestre, unnest(range(0, last_step * 30 + 1, 30)) AS dias
    FROM (SELECT Ano, Trimestre, greatest(0, CAST(ceil(MAX(late) / 2592000000000) AS BIGINT)) AS last_step FROM landed GROUP BY ALL)
), versions AS (
    SELECT c.dias, l.* FROM cuts c JOIN landed l ON l.Ano = c.Ano AND l.Trimestre = c.Trimestre AND l.late <= c.dias * 86400000000
    QUALIFY row_number() OVER (PARTITION BY c.dias, source_file, line_no ORDER BY loaded_at DESC, VL_SALDO_FINAL DESC NULLS LAST, DATA DESC NULLS LAST,
        REG_ANS DESC NULLS LAST, CD_CONTA_CONTABIL DESC NULLS LAST, DESCRICAO DESC NULLS LAST, VL_SALDO_INICIAL DESC NULLS LAST) = 1
), totals AS (
    SELECT c.Ano, c.Trimestre, c.dias, COUNT(v.line_no) AS linhas, COALESCE(SUM(v.amount), 0) AS total
    FROM cuts c LEFT JOIN versions v ON v.Ano = c.Ano AND v.Trimestre = c.Trimestre AND v.dias = c.dias
        AND (contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento'))
    GROUP BY ALL
)
SELECT *, CAST(total AS DOUBLE) / NULLIF(CAST(last(total) OVER (PARTITION BY Ano, Trimestre ORDER BY dias ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE), 0) AS share
FROM totals
