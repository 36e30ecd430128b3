-- Total and per-line mean of every (state, name) group.
SELECT UF, RazaoSocial, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total_operadora_uf,
    CAST(SUM(ValorDespesas_num) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS media_operadora_uf
FROM validated WHERE ValorDespesas_num IS NOT NULL
GROUP BY UF, RazaoSocial ORDER BY UF ASC NULLS FIRST, total_operadora_uf DESC, RazaoSocial
