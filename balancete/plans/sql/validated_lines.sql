-- Validated expense lines in DuckDB: files by path rules, keyword filter,
-- amount parsing, left join to the registry by stripped id, quality flags.
-- Used as the common prefix of the other statements in this folder.
WITH RECURSIVE ledger_files AS (
    SELECT *,
        CAST(list_filter(string_split(source_file, '/'), lambda x: regexp_full_match(x, '[0-9]{4}'))[-1] AS INTEGER) AS Ano,
        regexp_replace(list_filter(string_split(source_file, '/'), lambda x: contains(x, 'T') AND ends_with(x, '.csv'))[-1], '\.csv$', '') AS Trimestre,
        contains(regexp_extract(source_file, '^(.*)/', 1), 'extraido') AS in_extraido,
        (ends_with(lower(string_split(source_file, '/')[-1]), '.csv') OR ends_with(lower(string_split(source_file, '/')[-1]), '.txt')) AS readable,
        regexp_replace(VL_SALDO_FINAL, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS amount_text
    FROM ledger_lines
),
read_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS amount
    FROM ledger_files
    WHERE in_extraido AND readable
),
consolidated AS (
    SELECT REG_ANS, amount AS ValorDespesas, Ano, Trimestre, COALESCE(amount <= 0, false) AS flag_valor_zero_ou_negativo
    FROM read_lines
    WHERE COALESCE(contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento'), false)
),
registry AS (
    SELECT regexp_replace(REGISTRO_OPERADORA, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS reg_key,
        NULLIF(CNPJ, '') AS CNPJ, NULLIF(Razao_Social, '') AS RazaoSocial, NULLIF(Modalidade, '') AS Modalidade, NULLIF(UF, '') AS UF
    FROM operator_registry
),
registry_keyed AS (
    SELECT *, COUNT(*) OVER (PARTITION BY reg_key) AS key_rows FROM registry WHERE reg_key IS NOT NULL
),
enriched AS (
    SELECT c.REG_ANS, c.ValorDespesas, c.Ano, c.Trimestre, c.flag_valor_zero_ou_negativo,
        r.CNPJ, r.RazaoSocial, r.Modalidade, r.UF,
        r.CNPJ IS NULL AS flag_sem_cadastro, COALESCE(r.key_rows > 1, false) AS flag_reg_ans_duplicado_cad
    FROM (SELECT * REPLACE (regexp_replace(REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS REG_ANS) FROM consolidated) c
    LEFT JOIN registry_keyed r ON c.REG_ANS = r.reg_key
),
validated AS (
    SELECT *,
        ValorDespesas AS ValorDespesas_num,
        ValorDespesas IS NULL AS flag_valor_invalido,
        COALESCE(ValorDespesas <= 0, false) AS flag_valor_negativo_ou_zero,
        regexp_replace(CNPJ, '[^0-9]', '', 'g') AS CNPJ_limpo,
        COALESCE(length(regexp_replace(CNPJ, '[^0-9]', '', 'g')) <> 14, true) AS flag_cnpj_invalido,
        COALESCE(regexp_replace(RazaoSocial, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '', true) AS flag_razao_vazia
    FROM enriched
),
summary_lines AS (
    SELECT * FROM validated
    WHERE ValorDespesas_num > 0
      AND COALESCE(regexp_replace(RazaoSocial, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') <> '', false)
      AND COALESCE(regexp_replace(UF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') <> '', false)
)
