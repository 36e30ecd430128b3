-- Every tax id's lines as one ordered list.
SELECT CNPJ, COUNT(*) AS lines,
    list({'Ano': Ano, 'Trimestre': Trimestre, 'ValorDespesas_num': ValorDespesas_num}
         ORDER BY Ano NULLS LAST, Trimestre NULLS LAST, ValorDespesas_num NULLS LAST) AS historico
FROM validated WHERE CNPJ IS NOT NULL GROUP BY CNPJ
