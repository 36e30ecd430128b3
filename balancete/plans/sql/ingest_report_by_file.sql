-- Per file read: lines, expense lines, bad and non-positive amounts, load times.
SELECT source_file, ANY_VALUE(Ano) AS Ano, ANY_VALUE(Trimestre) AS Trimestre, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE is_expense) AS expense_lines,
    COUNT(*) FILTER (WHERE is_expense AND amount IS NULL) AS invalid_amounts,
    COUNT(*) FILTER (WHERE is_expense AND amount <= 0) AS nonpositive_amounts,
    MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM (SELECT *, COALESCE(contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento'), false) AS is_expense FROM read_lines)
GROUP BY source_file
