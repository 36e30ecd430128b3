-- Lines numbered within each tax id and quarter by amount.
SELECT CNPJ, Ano, Trimestre, row_number() OVER (PARTITION BY CNPJ, Ano, Trimestre ORDER BY ValorDespesas_num NULLS LAST) AS posicao, ValorDespesas_num
FROM validated WHERE CNPJ IS NOT NULL
