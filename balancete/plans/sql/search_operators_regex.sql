-- Directory entries whose lower-cased name or tax id matches the pattern sa[uú]de.
SELECT DISTINCT CNPJ, RazaoSocial, UF FROM validated
WHERE COALESCE(regexp_matches(lower(RazaoSocial), 'sa[uú]de'), false) OR COALESCE(regexp_matches(CNPJ, 'sa[uú]de'), false)
