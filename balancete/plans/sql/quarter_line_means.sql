-- Per quarter: total, line count and per-line mean of numeric amounts.
SELECT Ano, Trimestre, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total, COUNT(*) AS lines,
    CAST(SUM(ValorDespesas_num) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS media_tri
FROM validated WHERE ValorDespesas_num IS NOT NULL GROUP BY Ano, Trimestre
