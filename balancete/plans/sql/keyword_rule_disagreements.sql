-- Per chart account: lines the keyword rule keeps though not an expense, and expense lines it misses.
SELECT c.account_code, c.nature, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE kept AND c.nature <> 'despesa') AS false_keeps,
    COUNT(*) FILTER (WHERE c.nature = 'despesa' AND NOT kept) AS misses
FROM (SELECT *, COALESCE(contains(lower(DESCRICAO), 'despesa') OR contains(lower(DESCRICAO), 'sinistro') OR contains(lower(DESCRICAO), 'evento'), false) AS kept,
             regexp_replace(CD_CONTA_CONTABIL, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS code
      FROM read_lines) l
JOIN chart_of_accounts c ON l.code = c.account_code
GROUP BY c.account_code, c.nature
HAVING COUNT(*) FILTER (WHERE kept AND c.nature <> 'despesa') + COUNT(*) FILTER (WHERE c.nature = 'despesa' AND NOT kept) > 0
