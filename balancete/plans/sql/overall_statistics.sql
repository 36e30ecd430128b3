-- Overall total and mean of positive lines and the five largest (tax id, name) totals.
, pos AS (SELECT * FROM validated WHERE ValorDespesas_num > 0),
top AS (
    SELECT CNPJ, RazaoSocial, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS TotalDespesas FROM pos
    WHERE CNPJ IS NOT NULL AND RazaoSocial IS NOT NULL GROUP BY CNPJ, RazaoSocial
    ORDER BY TotalDespesas DESC, CNPJ, RazaoSocial LIMIT 5
)
SELECT CAST(COALESCE(SUM(ValorDespesas_num), 0) AS DECIMAL(28,2)) AS total_despesas,
    CASE WHEN COUNT(*) > 0 THEN CAST(SUM(ValorDespesas_num) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) END AS media_despesas,
    (SELECT COALESCE(list({'CNPJ': CNPJ, 'RazaoSocial': RazaoSocial, 'TotalDespesas': TotalDespesas} ORDER BY TotalDespesas DESC, CNPJ, RazaoSocial), []) FROM top) AS top5_operadoras
FROM pos
