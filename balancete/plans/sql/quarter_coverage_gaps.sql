-- Groups that skip quarters between their first and last reported quarter.
, idx AS (
    SELECT RazaoSocial, UF, Ano * 4 + CAST(left(Trimestre, 1) AS INTEGER) AS i, MIN(Trimestre) AS tri
    FROM validated
    WHERE ValorDespesas_num IS NOT NULL AND Ano IS NOT NULL AND regexp_full_match(Trimestre, '[1-4]T[0-9]{4}')
    GROUP BY ALL
), g AS (
    SELECT RazaoSocial, UF, arg_min(tri, i) AS primeiro, arg_max(tri, i) AS ultimo, MIN(i) AS lo, MAX(i) AS hi, list(i) AS seen
    FROM idx GROUP BY RazaoSocial, UF
)
SELECT RazaoSocial, UF, primeiro, ultimo,
    list_transform(list_sort(list_filter(range(lo, hi + 1), lambda x: NOT list_contains(seen, x))),
        lambda x: CAST(x - ((x - 1) // 4) * 4 AS VARCHAR) || 'T' || CAST((x - 1) // 4 AS VARCHAR)) AS missing
FROM g WHERE hi - lo + 1 > len(seen)
