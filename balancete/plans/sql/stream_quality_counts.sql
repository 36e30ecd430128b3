-- Per quarter of consolidated lines: lines, unparsable and non-positive amounts, total.
SELECT Ano, Trimestre, COUNT(*) AS lines, COUNT(*) FILTER (WHERE ValorDespesas IS NULL) AS invalid_amounts,
    COUNT(*) FILTER (WHERE flag_valor_zero_ou_negativo) AS nonpositive_amounts, CAST(SUM(ValorDespesas) AS DECIMAL(28,2)) AS total
FROM consolidated GROUP BY Ano, Trimestre
