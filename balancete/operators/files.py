"""Per-file views of landed ledger lines: period, eligibility, ingest counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_amount
from balancete.functions.keywords import is_expense_description
from balancete.operators.ledger import with_file_period


def period_from_path(lines: DataFrame) -> DataFrame:
    """Year, quarter, eligibility and line count of every distinct landed file.

    Lines are counted per file first, so the path rules run once per file.
    """
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return with_file_period(per_file).select("source_file", "Ano", "Trimestre", "in_extraido", "readable", "lines")


def skipped_ledger_files(lines: DataFrame) -> DataFrame:
    """Files consolidation ignores, with the reason and their line count."""
    return (
        period_from_path(lines)
        .filter(~(F.col("in_extraido") & F.col("readable")))
        .select(
            "source_file",
            F.when(~F.col("in_extraido"), "outside_extraido").otherwise("unsupported_extension").alias("reason"),
            "lines",
        )
    )


def ingest_report_by_file(lines: DataFrame) -> DataFrame:
    """Per file read: lines, expense lines, unparsable and non-positive amounts, load times."""
    expense = is_expense_description("DESCRICAO")
    amount = parse_amount("VL_SALDO_FINAL")
    return (
        with_file_period(lines)
        .filter(F.col("in_extraido") & F.col("readable"))
        .groupBy("source_file", "Ano", "Trimestre")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(expense).alias("expense_lines"),
            F.count_if(expense & amount.isNull()).alias("invalid_amounts"),
            F.count_if(expense & (amount <= 0)).alias("nonpositive_amounts"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
