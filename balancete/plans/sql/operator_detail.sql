-- Registry facts of the first line of the least registry tax id.
SELECT CNPJ, RazaoSocial, Modalidade, UF FROM validated
WHERE CNPJ = (SELECT MIN(NULLIF(CNPJ, '')) FROM operator_registry)
ORDER BY Ano NULLS LAST, Trimestre NULLS LAST, RazaoSocial NULLS LAST, UF NULLS LAST, Modalidade NULLS LAST LIMIT 1
