"""Repeated deliveries of ledger lines and lines that arrive late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.amounts import MONEY, parse_amount, ratio
from balancete.functions.keywords import is_expense_description
from balancete.functions.text import strip_ws
from balancete.operators.ledger import read_files
from balancete.sources.tables import LEDGER_LINES

LINE_COLUMNS = [f.name for f in LEDGER_LINES.fields]
IDENTITY = ["source_file", "line_no"]


def by_file_line(lines: DataFrame) -> DataFrame:
    """The same rows with all deliveries of a file line in one partition.

    Most lines are delivered once, so combining rows before the shuffle would
    sort and spill them all for little. Here each row moves once, as it is;
    grouping by ``IDENTITY`` and any further columns then needs no shuffle.
    """
    return lines.repartition(*IDENTITY)


def duplicate_ledger_lines(lines: DataFrame) -> DataFrame:
    """File lines delivered more than once: exact copies, re-sends or corrections.

    Whole rows are grouped NULL-safely first; the second aggregation works on
    distinct versions only.
    """
    versions = by_file_line(lines).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*IDENTITY)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            (F.count_distinct("VL_SALDO_FINAL") + F.max(F.col("VL_SALDO_FINAL").isNull().cast("int"))).alias(
                "distinct_values"
            ),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("copies") >= 2)
        .withColumn(
            "kind",
            F.when(F.col("versions") == 1, "exact").when(F.col("distinct_values") > 1, "correction").otherwise("resend"),
        )
    )


# What decides between deliveries of one line with the same load time, first
# column first, so the chosen version is deterministic.
TIE_BREAK = ["VL_SALDO_FINAL", "DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_INICIAL"]


def version_order(ties: Sequence[str] = TIE_BREAK) -> Column:
    """Sort key of a delivery: later loaded_at wins, then the greater amount text (NULL lowest).

    Remaining ties go to the greater values of the other columns (NULL lowest).
    """
    parts = [F.col("loaded_at").alias("_t")]
    for i, c in enumerate(ties):
        parts += [F.col(c).isNotNull().alias(f"_h{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*parts)


def latest_line_versions(lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """One row per file line: its latest delivery, values unchanged.

    ``columns`` names those to return beside ``IDENTITY``. Ties that only
    columns ranked below all of these could break leave the same values
    whichever delivery wins, so those columns are not shuffled.
    """
    others = [c for c in LINE_COLUMNS if c in columns and c not in IDENTITY]
    ties = TIE_BREAK[: max((TIE_BREAK.index(c) + 1 for c in others if c in TIE_BREAK), default=0)]
    return (
        by_file_line(lines.select(*IDENTITY, "loaded_at", *ties)).groupBy(*IDENTITY)
        .agg(F.max_by(F.struct(*others), version_order(ties)).alias("_latest"))
        .select(*IDENTITY, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )


def quarter_end_micros(ano: Column, trimestre: Column) -> Column:
    """Microseconds since the epoch of the last instant of the quarter (UTC)."""
    q = F.substring(trimestre, 1, 1)
    end_month = F.when(q == "1", 3).when(q == "2", 6).when(q == "3", 9).when(q == "4", 12)
    next_start = F.make_timestamp(
        F.when(end_month == 12, ano + 1).otherwise(ano),
        F.when(end_month == 12, F.lit(1)).otherwise(end_month + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
    )
    return F.unix_micros(next_start) - 1


MICROS_PER_DAY = 86_400_000_000


def late_arriving_lines(lines_with_period: DataFrame, days: int = 90) -> DataFrame:
    """Lines that landed more than ``days`` days after their quarter closed.

    ``lines_with_period`` carries Ano and Trimestre derived from the path.
    """
    end = quarter_end_micros(F.col("Ano"), F.col("Trimestre"))
    late_by = F.unix_micros("loaded_at") - end
    return (
        lines_with_period.filter(F.col("Ano").isNotNull() & F.col("Trimestre").isNotNull())
        .withColumn("_late_by", late_by)
        .filter(F.col("_late_by") > F.lit(days) * MICROS_PER_DAY)
        .select(
            "source_file", "line_no", "Ano", "Trimestre", "loaded_at",
            F.floor(F.col("_late_by") / MICROS_PER_DAY).cast("int").alias("days_late"),
        )
    )


def quarter_restatements(lines: DataFrame) -> DataFrame:
    """Expense totals per operator and quarter as first delivered and as they are now, where lines changed.

    A line's first and current versions come from one aggregation. A version
    counts in the group of its own operator id, so a corrected id moves its
    amount from one group to another. An amount that can't be read counts as 0.
    """
    order = version_order()
    first = F.struct((-F.unix_micros("loaded_at")).alias("_first"), order)
    version = F.struct(
        is_expense_description("DESCRICAO").alias("counts"),
        strip_ws("REG_ANS").alias("id"),
        F.coalesce(parse_amount("VL_SALDO_FINAL"), F.lit(0).cast(MONEY)).alias("amount"),
    )
    ends = read_files(by_file_line(lines)).groupBy(*IDENTITY, "Ano", "Trimestre").agg(F.max_by(version, first).alias("a"), F.max_by(version, order).alias("b"))
    zero = F.lit(0).cast(MONEY)
    part = lambda id, first, current: F.struct(id.alias("REG_ANS"), first.alias("first"), current.alias("current"))
    a, b = F.col("a"), F.col("b")
    parts = F.when(a["counts"] & b["counts"] & a["id"].eqNullSafe(b["id"]), F.array(part(a["id"], a["amount"], b["amount"]))).otherwise(
        F.concat(F.when(a["counts"], F.array(part(a["id"], a["amount"], zero))).otherwise(F.array()),
                 F.when(b["counts"], F.array(part(b["id"], zero, b["amount"]))).otherwise(F.array()))
    )
    totals = ends.select("Ano", "Trimestre", F.explode(parts).alias("p")).groupBy("p.REG_ANS", "Ano", "Trimestre").agg(
        F.sum("p.first").alias("total_first"), F.sum("p.current").alias("total_current"), F.count_if(F.col("p.first") != F.col("p.current")).alias("changed_lines")
    )
    difference = (F.col("total_current") - F.col("total_first")).cast("decimal(28,2)")
    return totals.filter("changed_lines > 0").select("REG_ANS", "Ano", "Trimestre", "total_first", "total_current", difference.alias("difference"), "changed_lines")


def quarter_total_development(lines: DataFrame, days: int = 30) -> DataFrame:
    """Each quarter's expense total as it stood at its close and every ``days`` days after, until all lines had landed.

    A line's latest version within each stretch of days replaces the one before.
    So the totals follow from the changes that each stretch brought, and every
    line is read once, whatever the number of cut-offs.
    """
    end, span = quarter_end_micros(F.col("Ano"), F.col("Trimestre")), days * MICROS_PER_DAY
    landed = read_files(by_file_line(lines)).withColumn("late", F.unix_micros("loaded_at") - end).filter("late is not null")
    landed = landed.withColumn("step", F.expr(f"greatest(0, (late + {span - 1}) div {span})").cast("int"))
    counts = is_expense_description("DESCRICAO")
    version = F.struct(
        F.when(counts, 1).otherwise(0).alias("n"),
        F.when(counts, F.coalesce(parse_amount("VL_SALDO_FINAL"), F.lit(0).cast(MONEY))).otherwise(F.lit(0).cast(MONEY)).alias("amount"),
    )
    quarter = ["Ano", "Trimestre"]
    latest = landed.groupBy(*IDENTITY, *quarter, "step").agg(F.max_by(version, version_order()).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*IDENTITY).orderBy("step"))
    changes = latest.withColumn("before", before).groupBy(*quarter, "step").agg(
        F.sum(F.col("now.n") - F.coalesce("before.n", F.lit(0))).alias("n"),
        F.sum(F.col("now.amount") - F.coalesce("before.amount", F.lit(0))).alias("amount"),
    )
    steps = Window.partitionBy(*quarter).orderBy("step")
    so_far = steps.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.when(F.lag("step").over(steps).isNull(), 0).otherwise(F.col("step"))
    last = F.coalesce(F.lead("step").over(steps) - 1, F.col("step"))
    totals = changes.select(
        *quarter, "step", F.sum("n").over(so_far).alias("n"), F.sum("amount").over(so_far).alias("amount"), F.sum("amount").over(Window.partitionBy(*quarter)).alias("final"),
        F.sequence(first, last).alias("cuts"),
    ).withColumn("cut", F.explode("cuts"))
    has_landed = F.col("cut") >= F.col("step")
    total = F.when(has_landed, F.col("amount")).otherwise(0).cast("decimal(28,2)")
    return totals.select(
        *quarter,
        (F.col("cut") * days).alias("dias"),
        F.when(has_landed, F.col("n")).otherwise(0).alias("linhas"),
        total.alias("total"),
        F.when(F.col("final") != 0, ratio(total, F.col("final"))).alias("share"),
    )
