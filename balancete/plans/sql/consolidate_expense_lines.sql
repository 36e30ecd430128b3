-- Expense lines of eligible files in the five-column consolidated form.
SELECT REG_ANS, ValorDespesas, Ano, Trimestre, flag_valor_zero_ou_negativo FROM consolidated
