-- State and name breakdown grouping keys without case, accents or trailing spaces.
SELECT MIN(UF) AS UF, MIN(RazaoSocial) AS RazaoSocial, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS total_operadora_uf,
    CAST(SUM(ValorDespesas_num) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS media_operadora_uf
FROM validated WHERE ValorDespesas_num IS NOT NULL
GROUP BY lower(strip_accents(rtrim(UF, ' '))), lower(strip_accents(rtrim(RazaoSocial, ' ')))
