-- standalone
-- One row per file line: its latest delivery.
SELECT DISTINCT source_file, line_no, DATA, REG_ANS, CD_CONTA_CONTABIL, DESCRICAO, VL_SALDO_INICIAL, VL_SALDO_FINAL, loaded_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC, VL_SALDO_FINAL DESC NULLS LAST, DATA DESC NULLS LAST, REG_ANS DESC NULLS LAST, CD_CONTA_CONTABIL DESC NULLS LAST, DESCRICAO DESC NULLS LAST, VL_SALDO_INICIAL DESC NULLS LAST) AS rn
    FROM ledger_lines
) WHERE rn = 1
