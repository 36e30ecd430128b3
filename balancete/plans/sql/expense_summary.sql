-- Total, mean and sample deviation of valid positive lines per (name, state).
SELECT RazaoSocial, UF,
    CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS TotalDespesas,
    CAST(SUM(ValorDespesas_num) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS MediaDespesas,
    STDDEV_SAMP(CAST(ValorDespesas_num AS DOUBLE)) AS DesvioPadrao
FROM summary_lines
GROUP BY RazaoSocial, UF
ORDER BY TotalDespesas DESC, RazaoSocial, UF
