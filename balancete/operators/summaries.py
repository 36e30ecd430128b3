"""Aggregations over validated expense lines.

Totals are exact decimal sums; means and shares are one division of two exact
values converted to double. Grouping keys are exact text unless a query says
otherwise, and NULL is a group value of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from balancete.functions.amounts import ratio
from balancete.functions.paths import period_key
from balancete.functions.text import comparable
from balancete.operators.ledger import valid_for_summary

V = "ValorDespesas_num"

def _numeric(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col(V).isNotNull())


def _group_keys(collated: bool) -> list[Column]:
    key = comparable if collated else F.col
    return [key("RazaoSocial").alias("_kR"), key("UF").alias("_kU")]


def expense_summary(validated: DataFrame) -> DataFrame:
    """Total, mean and sample deviation of valid positive lines per (name, state).

    Groups are exact and untrimmed; lines repeated by duplicate registry keys
    count each time. Largest total first, then name and state.
    """
    v = F.col(V)
    return in_summary_order(
        valid_for_summary(validated)
        .groupBy("RazaoSocial", "UF")
        .agg(
            F.sum(v).alias("TotalDespesas"),
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp(v.cast("double")).alias("_sd"),
        )
        .select(
            "RazaoSocial",
            "UF",
            "TotalDespesas",
            ratio(F.col("TotalDespesas"), F.col("_n")).alias("MediaDespesas"),
            F.col("_sd").alias("DesvioPadrao"),
        )
    )


def in_summary_order(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.desc("TotalDespesas"), "RazaoSocial", "UF")


def quarter_totals(validated: DataFrame, require_names: bool = True) -> DataFrame:
    """Sum and line count per exact (RazaoSocial, UF, Ano, Trimestre)."""
    df = _numeric(validated)
    if require_names:
        df = df.filter(
            F.col("RazaoSocial").isNotNull() & F.col("UF").isNotNull()
            & F.col("Ano").isNotNull() & F.col("Trimestre").isNotNull()
        )
    return df.groupBy("RazaoSocial", "UF", "Ano", "Trimestre").agg(
        F.sum(V).alias("total_tri"), F.count(F.lit(1)).alias("lines")
    )


def operator_quarter_totals(validated: DataFrame) -> DataFrame:
    """Expense total and line count of every name and state in every quarter."""
    return quarter_totals(validated, require_names=False)


def top_growth(validated: DataFrame, k: int = 5, collated: bool = False) -> DataFrame:
    """The k groups with the largest growth between their own first and last quarter.

    A group's first and last quarter are its least and greatest period key
    ``<Ano>_<Trimestre>``; growth is NULL unless the first total is positive.
    With ``collated``, names and states are equal when they differ only in case,
    accents or trailing spaces, and each group reports the least spellings.
    """
    spellings = quarter_totals(validated).withColumn("_period", period_key("Ano", "Trimestre"))
    per_quarter = spellings.groupBy(*_group_keys(collated), "_period").agg(
        F.sum("total_tri").alias("total"), F.min("RazaoSocial").alias("_name"), F.min("UF").alias("_state")
    ) if collated else spellings.select(*_group_keys(False), "_period", F.col("total_tri").alias("total"), F.col("RazaoSocial").alias("_name"), F.col("UF").alias("_state"))
    bounds = per_quarter.groupBy("_kR", "_kU").agg(
        F.min_by("total", "_period").alias("total_primeiro"),
        F.max_by("total", "_period").alias("total_ultimo"),
        F.min("_name").alias("RazaoSocial"),
        F.min("_state").alias("UF"),
    )
    growth = F.when(
        F.col("total_primeiro") > 0,
        ratio(F.col("total_ultimo") - F.col("total_primeiro"), F.col("total_primeiro")) * 100,
    )
    return (
        bounds.select(
            "RazaoSocial",
            "UF",
            F.col("total_primeiro").cast("decimal(28,2)").alias("total_primeiro"),
            F.col("total_ultimo").cast("decimal(28,2)").alias("total_ultimo"),
            growth.alias("crescimento_percentual"),
        )
        .orderBy(F.desc_nulls_last("crescimento_percentual"), "RazaoSocial", "UF")
        .limit(k)
    )


def top_states(validated: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest total of numeric amounts; NULL state is a group."""
    return (
        _numeric(validated)
        .groupBy("UF")
        .agg(F.sum(V).alias("total_despesas_uf"))
        .orderBy(F.desc("total_despesas_uf"), F.asc_nulls_first("UF"))
        .limit(k)
    )


def state_totals(validated: DataFrame) -> DataFrame:
    """Total and line count of numeric amounts per exact state, NULL included."""
    return _numeric(validated).groupBy("UF").agg(
        F.sum(V).alias("total_despesas_uf"), F.count(F.lit(1)).alias("lines")
    )


def state_breakdown(validated: DataFrame, collated: bool = False) -> DataFrame:
    """Total and per-line mean of every (state, name) group.

    Ordered by state (NULL first), total descending, then name. With
    ``collated``, texts that differ only in case, accents or trailing spaces
    are equal, and each group reports the least spelling of each key.
    """
    grouped = _numeric(validated).groupBy("UF", "RazaoSocial").agg(
        F.sum(V).alias("total_operadora_uf"), F.count(F.lit(1)).alias("_n")
    )
    if collated:
        total = F.sum("total_operadora_uf").cast("decimal(28,2)")
        grouped = grouped.groupBy(*_group_keys(True)).agg(
            F.min("UF").alias("UF"), F.min("RazaoSocial").alias("RazaoSocial"), total.alias("total_operadora_uf"), F.sum("_n").alias("_n")
        )
    return grouped.select(
        "UF",
        "RazaoSocial",
        "total_operadora_uf",
        ratio(F.col("total_operadora_uf"), F.col("_n")).alias("media_operadora_uf"),
    ).orderBy(F.asc_nulls_first("UF"), F.desc("total_operadora_uf"), "RazaoSocial")


def quarter_line_means(validated: DataFrame) -> DataFrame:
    """Per quarter: total, line count and per-line mean of numeric amounts."""
    return (
        _numeric(validated)
        .groupBy("Ano", "Trimestre")
        .agg(F.sum(V).alias("total"), F.count(F.lit(1)).alias("lines"))
        .withColumn("media_tri", ratio(F.col("total"), F.col("lines")))
    )


def above_average(validated: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Groups whose quarter total beat that quarter's per-line mean often enough.

    One aggregation gives each (name, state, quarter) total and line count. The
    sums of a quarter are taken over those rows, so the lines are read once, and
    a quarter's window holds one row for each name and state. A quarter counts
    when total * lines_q > sum_q, which is exact in decimals.
    """
    df = _numeric(validated).filter(F.col("Ano").isNotNull() & F.col("Trimestre").isNotNull())
    totals = df.groupBy("RazaoSocial", "UF", "Ano", "Trimestre").agg(
        F.sum(V).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    quarter = Window.partitionBy("Ano", "Trimestre")
    joined = totals.withColumns({"_sum_q": F.sum("_total").over(quarter), "_n_q": F.sum("_n").over(quarter)})
    return (
        joined.groupBy("RazaoSocial", "UF")
        .agg(F.count_if(F.col("_total") * F.col("_n_q") > F.col("_sum_q")).alias("qtde_trimestres_acima_media"))
        .filter(F.col("qtde_trimestres_acima_media") >= min_quarters)
    )


def operator_period_bounds(validated: DataFrame) -> DataFrame:
    """First and last period key of each (name, state) and how many quarters it reported."""
    keyed = (
        _numeric(validated)
        .filter(F.col("RazaoSocial").isNotNull() & F.col("UF").isNotNull())
        .withColumn("_period", period_key("Ano", "Trimestre"))
        .filter(F.col("_period").isNotNull())
    )
    return keyed.groupBy("RazaoSocial", "UF").agg(
        F.min("_period").alias("primeiro"),
        F.max("_period").alias("ultimo"),
        F.count_distinct("_period").alias("quarters"),
    )


def state_quarter_totals(validated: DataFrame) -> DataFrame:
    """Total, line count and distinct operator ids per (state, quarter)."""
    return _numeric(validated).groupBy("UF", "Ano", "Trimestre").agg(
        F.sum(V).alias("total"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("REG_ANS").alias("operators"),
    )


def modality_summary(validated: DataFrame) -> DataFrame:
    """Valid positive totals, means and operator counts per operator type."""
    return (
        valid_for_summary(validated)
        .groupBy("Modalidade")
        .agg(
            F.sum(V).alias("total"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("REG_ANS").alias("operators"),
        )
        .select("Modalidade", "total", "lines", ratio(F.col("total"), F.col("lines")).alias("media"), "operators")
        .orderBy(F.desc("total"), F.asc_nulls_first("Modalidade"))
    )


def _summary_groups(validated: DataFrame) -> DataFrame:
    return valid_for_summary(validated).groupBy("RazaoSocial", "UF").agg(F.sum(V).alias("TotalDespesas"))


def top_operators_per_state(validated: DataFrame, k: int = 5) -> DataFrame:
    """The k largest (name) groups by valid total inside every state.

    The window runs over already aggregated groups, one row per operator name
    and state, so no partition holds raw lines.
    """
    w = Window.partitionBy("UF").orderBy(F.desc("TotalDespesas"), F.asc("RazaoSocial"))
    return (
        _summary_groups(validated)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("UF", "rank", "RazaoSocial", "TotalDespesas")
    )


def operator_state_share(validated: DataFrame) -> DataFrame:
    """Each group's share of its state's valid expense total."""
    w = Window.partitionBy("UF")
    return _summary_groups(validated).select(
        "UF",
        "RazaoSocial",
        "TotalDespesas",
        ratio(F.col("TotalDespesas"), F.sum("TotalDespesas").over(w)).alias("share"),
    )


def quarter_over_quarter_growth(validated: DataFrame) -> DataFrame:
    """Percent change of each group's total from one reported quarter to the next."""
    q = quarter_totals(validated, require_names=True).withColumn("periodo", period_key("Ano", "Trimestre"))
    w = Window.partitionBy("RazaoSocial", "UF").orderBy("periodo")
    prev = q.select(
        "RazaoSocial",
        "UF",
        "periodo",
        F.lag("periodo").over(w).alias("periodo_anterior"),
        F.col("total_tri").alias("total"),
        F.lag("total_tri").over(w).alias("total_anterior"),
    ).filter(F.col("periodo_anterior").isNotNull())
    change = F.when(
        F.col("total_anterior") > 0,
        ratio(F.col("total") - F.col("total_anterior"), F.col("total_anterior")) * 100,
    )
    return prev.withColumn("variacao_percentual", change)


def quarter_coverage_gaps(validated: DataFrame) -> DataFrame:
    """Groups that skip quarters between their first and last reported quarter.

    A quarter's index is Ano*4 + quarter digit. Per group the reported indexes
    are at most the number of quarters in the data, so the per-group set stays
    small however many lines the group has.
    """
    df = (
        _numeric(validated)
        .filter(F.col("Ano").isNotNull() & F.col("Trimestre").rlike("^[1-4]T[0-9]{4}$"))
        .withColumn("_idx", F.col("Ano") * 4 + F.substring("Trimestre", 1, 1).cast("int"))
    )
    per_idx = df.groupBy("RazaoSocial", "UF", "_idx").agg(F.min("Trimestre").alias("_tri"))
    groups = per_idx.groupBy("RazaoSocial", "UF").agg(
        F.min_by("_tri", "_idx").alias("primeiro"),
        F.max_by("_tri", "_idx").alias("ultimo"),
        F.min("_idx").alias("_first"),
        F.max("_idx").alias("_last"),
        F.collect_set("_idx").alias("_seen"),
    )
    missing_idx = F.array_except(F.sequence(F.col("_first"), F.col("_last")), F.col("_seen"))
    as_text = F.transform(
        F.array_sort(missing_idx),
        lambda i: F.concat(
            (i - F.floor((i - 1) / 4) * 4).cast("string"), F.lit("T"), F.floor((i - 1) / 4).cast("string")
        ),
    )
    return (
        groups.withColumn("missing", as_text)
        .filter(F.size("missing") > 0)
        .select("RazaoSocial", "UF", "primeiro", "ultimo", "missing")
    )
