-- First and current expense totals of groups in which a line changed since its first delivery.
, versions AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at, VL_SALDO_FINAL DESC NULLS LAST, DATA DESC NULLS LAST,
            REG_ANS DESC NULLS LAST, CD_CONTA_CONTABIL DESC NULLS LAST, DESCRICAO DESC NULLS LAST, VL_SALDO_INICIAL DESC NULLS LAST) = 1 AS is_first,
        row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC, VL_SALDO_FINAL DESC NULLS LAST, DATA DESC NULLS LAST,
            REG_ANS DESC NULLS LAST, CD_CONTA_CONTABIL DESC NULLS LAST, DESCRICAO DESC NULLS LAST, VL_SALDO_INICIAL DESC NULLS LAST) = 1 AS is_current
    FROM read_lines
), per_line AS (
    SELECT regexp_replace(REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS REG_ANS, Ano, Trimestre, source_file, line_no,
        COALESCE(SUM(amount) FILTER (is_first), 0) AS first_amount, COALESCE(SUM(amount) FILTER (is_current), 0) AS current_amount
    FROM versions
    WHERE (is_first OR is_current) AND (contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento'))
    GROUP BY ALL
)
SELECT REG_ANS, Ano, Trimestre, CAST(SUM(first_amount) AS DECIMAL(28,2)) AS total_first, CAST(SUM(current_amount) AS DECIMAL(28,2)) AS total_current,
    CAST(SUM(current_amount) - SUM(first_amount) AS DECIMAL(28,2)) AS difference, COUNT(*) FILTER (first_amount <> current_amount) AS changed_lines
FROM per_line GROUP BY 1, 2, 3
HAVING COUNT(*) FILTER (first_amount <> current_amount) > 0
