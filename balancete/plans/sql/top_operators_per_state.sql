-- The five largest valid-total groups inside every state.
SELECT UF, CAST(rank AS INTEGER) AS rank, RazaoSocial, TotalDespesas FROM (
    SELECT UF, RazaoSocial, CAST(SUM(ValorDespesas_num) AS DECIMAL(28,2)) AS TotalDespesas,
        ROW_NUMBER() OVER (PARTITION BY UF ORDER BY SUM(ValorDespesas_num) DESC, RazaoSocial ASC) AS rank
    FROM summary_lines GROUP BY UF, RazaoSocial
) WHERE rank <= 5
