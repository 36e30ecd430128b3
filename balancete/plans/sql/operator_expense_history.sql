-- Every line of the least registry tax id, not summed.
SELECT Ano, Trimestre, ValorDespesas_num FROM validated
WHERE CNPJ = (SELECT MIN(NULLIF(CNPJ, '')) FROM operator_registry)
ORDER BY Ano NULLS LAST, Trimestre NULLS LAST, ValorDespesas_num NULLS LAST
