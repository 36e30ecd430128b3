-- Total and line count of numeric amounts per exact state.
SELECT UF, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total_despesas_uf, COUNT(*) AS lines
FROM validated WHERE ValorDespesas_num IS NOT NULL GROUP BY UF
