-- standalone
-- File lines delivered more than once: exact copies, re-sends or corrections.
WITH per_line AS (
    SELECT source_file, line_no, COUNT(*) AS copies,
        COUNT(DISTINCT VL_SALDO_FINAL) + MAX(CASE WHEN VL_SALDO_FINAL IS NULL THEN 1 ELSE 0 END) AS distinct_values,
        MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
    FROM ledger_lines GROUP BY source_file, line_no HAVING COUNT(*) >= 2
), versions AS (
    SELECT source_file, line_no, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM ledger_lines) GROUP BY source_file, line_no
)
SELECT p.source_file, p.line_no, copies, v.versions, distinct_values, first_loaded_at, last_loaded_at,
    CASE WHEN v.versions = 1 THEN 'exact' WHEN distinct_values > 1 THEN 'correction' ELSE 'resend' END AS kind
FROM per_line p JOIN versions v ON p.source_file = v.source_file AND p.line_no = v.line_no
