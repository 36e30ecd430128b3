-- Total and line count per (name, state, year, quarter); NULLs are group values.
SELECT RazaoSocial, UF, Ano, Trimestre, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total_tri, COUNT(*) AS lines
FROM validated WHERE ValorDespesas_num IS NOT NULL GROUP BY ALL
