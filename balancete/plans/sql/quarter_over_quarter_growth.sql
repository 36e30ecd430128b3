-- Percent change of each group's total from one reported quarter to the next.
SELECT * FROM (
    SELECT RazaoSocial, UF, periodo,
        LAG(periodo) OVER w AS periodo_anterior,
        total,
        LAG(total) OVER w AS total_anterior,
        CASE WHEN LAG(total) OVER w > 0 THEN CAST(total - LAG(total) OVER w AS DOUBLE) / CAST(LAG(total) OVER w AS DOUBLE) * 100 END AS variacao_percentual
    FROM (SELECT RazaoSocial, UF, CAST(Ano AS VARCHAR) || '_' || Trimestre AS periodo, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total
          FROM validated
          WHERE ValorDespesas_num IS NOT NULL AND RazaoSocial IS NOT NULL AND UF IS NOT NULL AND Ano IS NOT NULL AND Trimestre IS NOT NULL
          GROUP BY RazaoSocial, UF, Ano, Trimestre)
    WINDOW w AS (PARTITION BY RazaoSocial, UF ORDER BY periodo)
) WHERE periodo_anterior IS NOT NULL
