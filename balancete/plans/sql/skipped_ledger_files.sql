-- Files consolidation ignores, with the reason and their line count.
SELECT source_file, CASE WHEN NOT ANY_VALUE(in_extraido) THEN 'outside_extraido' ELSE 'unsupported_extension' END AS reason, COUNT(*) AS lines
FROM ledger_files WHERE NOT (in_extraido AND readable) GROUP BY source_file
