-- Latest delivery of every file line, then consolidated; non-expense or unread identities are absent.
, latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC, VL_SALDO_FINAL DESC NULLS LAST, DATA DESC NULLS LAST, REG_ANS DESC NULLS LAST, CD_CONTA_CONTABIL DESC NULLS LAST, DESCRICAO DESC NULLS LAST, VL_SALDO_INICIAL DESC NULLS LAST) AS rn
        FROM read_lines
    ) WHERE rn = 1
)
SELECT source_file, line_no, loaded_at, REG_ANS, amount AS ValorDespesas, Ano, Trimestre, COALESCE(amount <= 0, false) AS flag_valor_zero_ou_negativo
FROM latest
WHERE COALESCE(contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento'), false)
