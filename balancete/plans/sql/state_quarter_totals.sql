-- Total, line count and distinct operator ids per (state, quarter).
SELECT UF, Ano, Trimestre, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total, COUNT(*) AS lines, COUNT(DISTINCT REG_ANS) AS operators
FROM validated WHERE ValorDespesas_num IS NOT NULL GROUP BY UF, Ano, Trimestre
