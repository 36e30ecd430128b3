-- Every directory entry with line count, positive total and reported quarters.
SELECT CNPJ, RazaoSocial, UF, COUNT(*) AS lines,
    CAST(COALESCE(SUM(ValorDespesas_num) FILTER (WHERE ValorDespesas_num > 0), 0) AS DECIMAL(28,2)) AS total_positivo,
    COUNT(DISTINCT (Ano, Trimestre)) FILTER (WHERE Ano IS NOT NULL AND Trimestre IS NOT NULL) AS quarters
FROM validated GROUP BY CNPJ, RazaoSocial, UF
