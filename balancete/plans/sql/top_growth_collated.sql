-- Top growth where names and states that differ in case, accents or trailing spaces are one operator.
, series AS (
    SELECT lower(strip_accents(rtrim(RazaoSocial, ' '))) AS name_key, lower(strip_accents(rtrim(UF, ' '))) AS state_key,
        Ano || '_' || Trimestre AS quarter, SUM(ValorDespesas_num) AS amount, MIN(RazaoSocial) AS name, MIN(UF) AS state
    FROM validated
    WHERE ValorDespesas_num IS NOT NULL AND RazaoSocial IS NOT NULL AND UF IS NOT NULL AND Ano IS NOT NULL AND Trimestre IS NOT NULL
    GROUP BY 1, 2, 3
), ends AS (
    SELECT MIN(name) AS RazaoSocial, MIN(state) AS UF, ARG_MIN(amount, quarter) AS total_primeiro, ARG_MAX(amount, quarter) AS total_ultimo
    FROM series GROUP BY name_key, state_key
)
SELECT RazaoSocial, UF, total_primeiro::DECIMAL(28,2) AS total_primeiro, total_ultimo::DECIMAL(28,2) AS total_ultimo,
    CASE WHEN total_primeiro > 0 THEN (total_ultimo - total_primeiro)::DOUBLE / total_primeiro::DOUBLE * 100 END AS crescimento_percentual
FROM ends
ORDER BY crescimento_percentual DESC NULLS LAST, RazaoSocial, UF
LIMIT 5
