-- Consolidated lines with damaged operator ids, amounts in other notations and missing periods repaired.
, expenses AS (
    SELECT source_file, line_no, regexp_replace(REG_ANS, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS id, amount, amount_text, Ano, Trimestre,
        regexp_replace(DATA, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS date_text
    FROM read_lines
    WHERE contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento')
), candidates AS (
    SELECT *, CASE WHEN regexp_full_match(id, '[0-9]{1,6}(\.0)?') THEN lpad(regexp_replace(id, '\.0$', ''), 6, '0') END AS padded,
        CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+,[0-9]+') OR regexp_full_match(amount_text, '[+-]?[0-9]{1,3}(\.[0-9]{3})+,[0-9]+')
                THEN TRY_CAST(replace(replace(amount_text, '.', ''), ',', '.') AS DECIMAL(18,2))
            WHEN regexp_full_match(amount_text, '[+-]?[0-9]{1,3}(,[0-9]{3})+\.[0-9]+') THEN TRY_CAST(replace(amount_text, ',', '') AS DECIMAL(18,2)) END AS other_amount,
        CASE WHEN Ano IS NULL OR Trimestre IS NULL THEN CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE)
            WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END END AS dated
    FROM expenses
), checked AS (
    SELECT *, padded IN (SELECT reg_key FROM registry_keyed) AND id NOT IN (SELECT reg_key FROM registry_keyed) AS mend FROM candidates
)
SELECT source_file, line_no, CASE WHEN mend THEN padded ELSE id END AS REG_ANS, COALESCE(amount, other_amount) AS ValorDespesas,
    CASE WHEN dated IS NULL THEN Ano ELSE year(dated) END AS Ano, CASE WHEN dated IS NULL THEN Trimestre ELSE quarter(dated) || 'T' || year(dated) END AS Trimestre,
    COALESCE(mend, false) AS reg_ans_reparado, amount IS NULL AND other_amount IS NOT NULL AS valor_reparado, dated IS NOT NULL AS periodo_reparado
FROM checked
