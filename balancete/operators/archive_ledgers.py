"""Ledger files inside downloaded archives: consolidation and conflicting deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import nonpositive_flag, parse_amount
from balancete.functions.keywords import is_expense_description
from balancete.functions.paths import quarter_from_member, year_from_path


def expense_records(records: DataFrame) -> DataFrame:
    """Records of expense lines, and the rows that tell of a problem."""
    return records.filter(F.col("problem").isNotNull() | is_expense_description("descricao"))


def consolidate_records(records: DataFrame, decimal_sep: str = ".") -> DataFrame:
    """Expense lines of every usable ledger file, in the consolidated form.

    ``records`` are those that ``sources.archives.ledger_records`` reads. Ano is
    the last four-digit component of the archive path; Trimestre comes from the
    member name.
    """
    return (
        expense_records(records).filter(F.col("problem").isNull())
        .select(
            "path",
            "member",
            F.col("reg_ans").alias("REG_ANS"),
            parse_amount("valor", decimal_sep).alias("ValorDespesas"),
            year_from_path("path").alias("Ano"),
            quarter_from_member("member").alias("Trimestre"),
        )
        .withColumn("flag_valor_zero_ou_negativo", nonpositive_flag("ValorDespesas"))
    )


def skipped_sources(records: DataFrame) -> DataFrame:
    """(path, member, problem, copies) of unreadable archives (member NULL) and of ledger files left out."""
    return records.filter(F.col("problem").isNotNull()).groupBy("path", "member", "problem").agg(F.count(F.lit(1)).alias("copies"))


def archive_member_duplicates(digests: DataFrame) -> DataFrame:
    """Ledger files that two or more archives deliver with different contents, one row for each content.

    Files are the same when year and member name are. ``digests`` are those that
    ``sources.archives.member_digests`` computes; repeated archive rows change
    nothing.
    """
    contents = digests.withColumn("Ano", year_from_path("path")).groupBy("Ano", "member", "sha256", "path").agg(
        F.max("bytes").alias("bytes"), F.min("modificationTime").alias("first_modified"), F.max("modificationTime").alias("last_modified")
    )
    per_content = contents.groupBy("Ano", "member", "sha256").agg(
        F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("archives"), F.min("path").alias("first_path"),
        F.min("first_modified").alias("first_modified"), F.max("last_modified").alias("last_modified"), F.max("path").alias("_last_path"),
    )
    conflicts = per_content.groupBy(F.col("Ano").alias("_ano"), F.col("member").alias("_member")).agg(
        F.count(F.lit(1)).alias("_contents"), F.min("first_path").alias("_first"), F.max("_last_path").alias("_last")
    ).filter("_contents > 1 and _first != _last")
    same = F.col("Ano").eqNullSafe(F.col("_ano")) & (F.col("member") == F.col("_member"))
    return per_content.join(conflicts, same, "left_semi").select(
        "Ano", "member", "sha256", "bytes", "archives", "first_path", "first_modified", "last_modified"
    )
