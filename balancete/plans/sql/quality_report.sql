-- Stage row counts and flag counts of one ledger run, as a single row.
SELECT
    (SELECT COUNT(*) FROM consolidated) AS linhas_consolidadas,
    COUNT(*) AS linhas_validadas,
    COUNT(*) FILTER (WHERE flag_valor_zero_ou_negativo) AS n_valor_zero_ou_negativo,
    COUNT(*) FILTER (WHERE flag_valor_invalido) AS n_valor_invalido,
    COUNT(*) FILTER (WHERE flag_valor_negativo_ou_zero) AS n_valor_negativo_ou_zero,
    COUNT(*) FILTER (WHERE flag_sem_cadastro) AS n_sem_cadastro,
    COUNT(*) FILTER (WHERE flag_reg_ans_duplicado_cad) AS n_reg_ans_duplicado_cad,
    COUNT(*) FILTER (WHERE flag_cnpj_invalido) AS n_cnpj_invalido,
    COUNT(*) FILTER (WHERE flag_razao_vazia) AS n_razao_vazia,
    (SELECT COUNT(*) FROM summary_lines) AS linhas_validas
FROM validated
