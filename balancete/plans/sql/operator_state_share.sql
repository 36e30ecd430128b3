-- Each group's share of its state's valid expense total.
SELECT UF, RazaoSocial, TotalDespesas,
    CAST(TotalDespesas AS DOUBLE) / CAST(SUM(TotalDespesas) OVER (PARTITION BY UF) AS DOUBLE) AS share
FROM (SELECT UF, RazaoSocial, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS TotalDespesas FROM summary_lines GROUP BY UF, RazaoSocial)
