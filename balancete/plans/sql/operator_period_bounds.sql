-- First and last period key and number of reported quarters per (name, state).
SELECT RazaoSocial, UF, MIN(p) AS primeiro, MAX(p) AS ultimo, COUNT(DISTINCT p) AS quarters
FROM (SELECT RazaoSocial, UF, CAST(Ano AS VARCHAR) || '_' || Trimestre AS p FROM validated
      WHERE ValorDespesas_num IS NOT NULL AND RazaoSocial IS NOT NULL AND UF IS NOT NULL AND Ano IS NOT NULL AND Trimestre IS NOT NULL)
GROUP BY RazaoSocial, UF
