-- Five states with the largest total of numeric amounts; NULL state is a group.
SELECT UF, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total_despesas_uf
FROM validated WHERE ValorDespesas_num IS NOT NULL
GROUP BY UF ORDER BY total_despesas_uf DESC, UF ASC NULLS FIRST LIMIT 5
