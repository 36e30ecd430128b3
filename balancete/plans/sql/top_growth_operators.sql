-- The five operators that grew most from the first quarter they reported to the last.
, series AS (
    SELECT RazaoSocial, UF, Ano || '_' || Trimestre AS quarter, SUM(ValorDespesas_num) AS amount
    FROM validated
    WHERE ValorDespesas_num IS NOT NULL AND RazaoSocial IS NOT NULL AND UF IS NOT NULL AND Ano IS NOT NULL AND Trimestre IS NOT NULL
    GROUP BY ALL
), ends AS (
    SELECT RazaoSocial, UF, ARG_MIN(amount, quarter) AS total_primeiro, ARG_MAX(amount, quarter) AS total_ultimo FROM series GROUP BY ALL
)
SELECT RazaoSocial, UF, total_primeiro::DECIMAL(28,2) AS total_primeiro, total_ultimo::DECIMAL(28,2) AS total_ultimo,
    CASE WHEN total_primeiro > 0 THEN (total_ultimo - total_primeiro)::DOUBLE / total_primeiro::DOUBLE * 100 END AS crescimento_percentual
FROM ends
ORDER BY crescimento_percentual DESC NULLS LAST, RazaoSocial, UF
LIMIT 5
