"""Expense lines that the batch chain loses or discards: repaired where the data allow it, counted otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_mixed_amount
from balancete.functions.text import is_blank, strip_ws
from balancete.operators.joins import bounded_broadcast
from balancete.operators.ledger import consolidate, usable_in_summary

ID_DIGITS = 6


def _written_date(text: Column) -> Column:
    """Date written as yyyy-mm-dd or dd/mm/yyyy; NULL for anything else."""
    text = strip_ws(text)
    day_first = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date")).when(
        text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), day_first.try_cast("date")
    )


def recover_expense_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Consolidated lines with operator id, amount and period repaired where they were unusable.

    An id that is not registered may have lost its leading zeros or gained a
    '.0'; the repaired id counts only if it is registered. Amounts may use a
    decimal comma or grouped digits. A missing year or quarter comes from the
    line's date. Registered ids, readable amounts and whole periods stay.
    """
    expenses = consolidate(lines, keep=("source_file", "line_no", "DATA", "VL_SALDO_FINAL"))
    ids = bounded_broadcast(registry.select(strip_ws("REGISTRO_OPERADORA").alias("id")).dropna().distinct())
    known, restored = ids.select(F.col("id").alias("known")), ids.select(F.col("id").alias("restored"))
    plain = F.regexp_replace("REG_ANS", r"\.0$", "")
    padded = F.when(plain.rlike(f"^[0-9]{{1,{ID_DIGITS}}}$"), F.lpad(plain, ID_DIGITS, "0"))
    found = expenses.withColumn("REG_ANS", strip_ws("REG_ANS")).withColumn("padded", padded)
    found = found.join(known, F.col("REG_ANS") == F.col("known"), "left").join(restored, F.col("padded") == F.col("restored"), "left")

    repaired_id = F.col("known").isNull() & F.col("restored").isNotNull()
    found = found.withColumns({
        "date": F.when(F.col("Ano").isNull() | F.col("Trimestre").isNull(), _written_date(F.col("DATA"))),
        "amount": F.coalesce("ValorDespesas", parse_mixed_amount("VL_SALDO_FINAL")),
    })
    dated, year = F.col("date").isNotNull(), F.year("date")
    return found.select(
        "source_file",
        "line_no",
        F.when(repaired_id, F.col("restored")).otherwise(F.col("REG_ANS")).alias("REG_ANS"),
        F.col("amount").alias("ValorDespesas"),
        F.when(dated, year).otherwise(F.col("Ano")).alias("Ano"),
        F.when(dated, F.concat(F.quarter("date"), F.lit("T"), year)).otherwise(F.col("Trimestre")).alias("Trimestre"),
        repaired_id.alias("reg_ans_reparado"),
        (F.col("ValorDespesas").isNull() & F.col("amount").isNotNull()).alias("valor_reparado"),
        dated.alias("periodo_reparado"),
    )


def discarded_lines(validated: DataFrame) -> DataFrame:
    """Validated lines that the expense summary does not use, with a flag for a missing state as well."""
    return validated.filter(~F.coalesce(usable_in_summary(), F.lit(False))).withColumn("flag_uf_vazia", is_blank("UF"))


def discarded_expense_audit(discarded: DataFrame) -> DataFrame:
    """Discarded lines per operator and quarter: how many, for which faults, and the money they hold.

    A line with several faults counts under each of them.
    """
    faults = ["valor_invalido", "valor_negativo_ou_zero", "sem_cadastro", "razao_vazia", "uf_vazia"]
    amount = F.col("ValorDespesas_num")
    return discarded.groupBy("REG_ANS", "Ano", "Trimestre").agg(
        F.count(F.lit(1)).alias("descartadas"),
        *(F.count_if(f"flag_{fault}").alias(f"n_{fault}") for fault in faults),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("decimal(28,2)").alias("valor_perdido"),
    )
