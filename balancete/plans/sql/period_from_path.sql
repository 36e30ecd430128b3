-- Year, quarter, eligibility and line count of every distinct landed file.
SELECT source_file, ANY_VALUE(Ano) AS Ano, ANY_VALUE(Trimestre) AS Trimestre, ANY_VALUE(in_extraido) AS in_extraido,
    ANY_VALUE(readable) AS readable, COUNT(*) AS lines
FROM ledger_files GROUP BY source_file
