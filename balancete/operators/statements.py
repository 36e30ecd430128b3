"""What the operators' current statements say: expense ratios, expenses without double counting, opening balances.

All three read the latest version of each ledger line and go by the chart of
accounts, not by words in the descriptions. Operators are told apart by their
stripped id and need no registry row; lines without an id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_amount, ratio
from balancete.functions.text import strip_ws
from balancete.operators.accounts import EXPENSE_NATURE, account_ancestors, chart_lines
from balancete.operators.joins import bounded_broadcast

REVENUE_NATURE = "receita"
BALANCE_NATURES = ("ativo", "passivo")
TOTAL = "decimal(28,2)"
QUARTER = ["REG_ANS", "Ano", "Trimestre"]
# What expense ratios and expenses counted once read of a line, beside its file.
CLOSING_COLUMNS = ["REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_FINAL"]


def _statement_lines(latest_lines: DataFrame, chart: DataFrame, *natures: str) -> DataFrame:
    """Lines with operator and quarter on accounts of these natures."""
    lines = chart_lines(latest_lines, chart.filter(F.col("nature").isin(*natures)))
    return lines.dropna(subset=QUARTER).withColumn("REG_ANS", strip_ws("REG_ANS"))


def operator_expense_ratio(latest_lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Expenses, revenue and their ratio per operator and quarter; no ratio unless revenue is positive."""
    lines = _statement_lines(latest_lines, chart, EXPENSE_NATURE, REVENUE_NATURE).withColumn("amount", parse_amount("VL_SALDO_FINAL"))

    def total(nature: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("nature") == nature, F.col("amount"))), F.lit(0)).cast(TOTAL)

    totals = lines.filter("amount is not null").groupBy(*QUARTER).agg(total(EXPENSE_NATURE).alias("despesas"), total(REVENUE_NATURE).alias("receitas"))
    return totals.withColumn("ratio", F.when(F.col("receitas") > 0, ratio(F.col("despesas"), F.col("receitas"))))


def expenses_counted_once(latest_lines: DataFrame, chart: DataFrame, paths: DataFrame) -> DataFrame:
    """Expenses per operator and quarter, leaving out accounts that a stated account above them includes.

    ``paths`` are the chart's hierarchy paths. Lines are summed per account
    first. Each sum then meets those of the accounts above it under the key of
    the upper account, so no task holds more than one account's branch.
    """
    lines = _statement_lines(latest_lines, chart, EXPENSE_NATURE).withColumn("amount", parse_amount("VL_SALDO_FINAL"))
    stated = lines.filter("amount is not null").groupBy(*QUARTER, "account_code").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    branches = stated.join(bounded_broadcast(account_ancestors(paths)), "account_code")
    own = F.col("ancestor") == F.col("account_code")
    upper_stated = F.max(own).over(Window.partitionBy(*QUARTER, "ancestor"))
    accounts = branches.withColumn("included", upper_stated & ~own).groupBy(*QUARTER, "account_code").agg(
        F.max("included").alias("included"), F.first("amount").alias("amount"), F.first("n").alias("n")
    )
    counts = ~F.col("included")
    return accounts.groupBy(*QUARTER).agg(
        F.sum(F.when(counts, F.col("amount")).otherwise(0)).cast(TOTAL).alias("despesas"),
        F.sum("amount").cast(TOTAL).alias("despesas_todas"),
        F.sum(F.when(counts, F.col("n")).otherwise(0)).alias("linhas_contadas"),
        F.sum("n").alias("linhas"),
    )


def opening_balance_breaks(latest_lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Balance-sheet accounts that open a quarter with another balance than they closed the one before.

    A balance with an amount that can't be read is unknown and breaks with
    nothing. Quarters whose name and year disagree are left out.
    """

    def balance(column: str) -> Column:
        amount = parse_amount(column)
        return F.when(F.count(amount) == F.count(F.lit(1)), F.sum(amount))

    named = F.col("Trimestre").rlike("^[1-4]T") & (F.substring("Trimestre", 3, 100) == F.col("Ano").cast("string"))
    lines = _statement_lines(latest_lines, chart, *BALANCE_NATURES).filter(named)
    balances = lines.groupBy("REG_ANS", "account_code", "Ano", "Trimestre").agg(
        balance("VL_SALDO_INICIAL").alias("saldo_inicial"), balance("VL_SALDO_FINAL").alias("closing")
    )
    number = F.col("Ano") * 4 + F.left("Trimestre", F.lit(1)).cast("int")
    by_quarter = Window.partitionBy("REG_ANS", "account_code").orderBy("number")
    followed = balances.withColumn("number", number).withColumns({
        "saldo_anterior": F.when(F.lag("number").over(by_quarter) == F.col("number") - 1, F.lag("closing").over(by_quarter)),
    })
    return followed.filter("saldo_inicial != saldo_anterior").select(
        "REG_ANS", "account_code", "Ano", "Trimestre", "saldo_anterior", "saldo_inicial",
        (F.col("saldo_inicial") - F.col("saldo_anterior")).cast(TOTAL).alias("diferenca"),
    )
