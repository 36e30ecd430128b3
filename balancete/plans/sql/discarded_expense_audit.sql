-- Validated lines that the expense summary does not use, by operator, quarter and fault.
, faults AS (
    SELECT *, COALESCE(regexp_replace(UF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '', true) AS flag_uf_vazia FROM validated
)
SELECT REG_ANS, Ano, Trimestre, COUNT(*) AS descartadas, COUNT(*) FILTER (flag_valor_invalido) AS n_valor_invalido,
    COUNT(*) FILTER (flag_valor_negativo_ou_zero) AS n_valor_negativo_ou_zero, COUNT(*) FILTER (flag_sem_cadastro) AS n_sem_cadastro,
    COUNT(*) FILTER (flag_razao_vazia) AS n_razao_vazia, COUNT(*) FILTER (flag_uf_vazia) AS n_uf_vazia,
    COALESCE(SUM(ValorDespesas_num) FILTER (ValorDespesas_num > 0), 0) AS valor_perdido
FROM faults WHERE flag_valor_invalido OR flag_valor_negativo_ou_zero OR flag_razao_vazia OR flag_uf_vazia
GROUP BY ALL
