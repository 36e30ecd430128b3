-- Valid positive totals, means and operator counts per operator type.
SELECT Modalidade, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total, COUNT(*) AS lines,
    CAST(SUM(ValorDespesas_num) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS media, COUNT(DISTINCT REG_ANS) AS operators
FROM summary_lines GROUP BY Modalidade ORDER BY total DESC, Modalidade ASC NULLS FIRST
