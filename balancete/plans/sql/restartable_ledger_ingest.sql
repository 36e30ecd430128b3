-- Every landed line consolidated once, with its file, line number and load time.
SELECT source_file, line_no, loaded_at, REG_ANS, amount AS ValorDespesas, Ano, Trimestre, COALESCE(amount <= 0, false) AS flag_valor_zero_ou_negativo
FROM read_lines
WHERE COALESCE(contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento'), false)
