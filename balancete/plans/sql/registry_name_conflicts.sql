-- Names that are equal but for case, accents and trailing spaces, held by several operators in several spellings.
, names AS (
    SELECT DISTINCT reg_key AS REG_ANS, RazaoSocial AS Razao_Social, UF, lower(strip_accents(rtrim(RazaoSocial, ' '))) AS name_key, lower(strip_accents(rtrim(UF, ' '))) AS state_key
    FROM registry
    WHERE regexp_replace(RazaoSocial, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') <> ''
), conflicts AS (
    SELECT name_key, MIN(Razao_Social) AS nome_grupo FROM names GROUP BY name_key
    HAVING COUNT(DISTINCT Razao_Social) > 1 AND COUNT(DISTINCT REG_ANS) > 1
)
SELECT nome_grupo, REG_ANS, Razao_Social, UF, EXISTS (
    SELECT 1 FROM names o WHERE o.name_key = n.name_key AND o.state_key IS NOT DISTINCT FROM n.state_key
        AND o.REG_ANS <> n.REG_ANS AND o.Razao_Social <> n.Razao_Social
) AS merged
FROM names n JOIN conflicts USING (name_key)
