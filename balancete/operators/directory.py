"""The operator directory and per-operator lookups served by the read API.

The directory is the distinct (CNPJ, RazaoSocial, UF) of validated lines, with
NULLs comparing equal. Lookups use the tax id exactly as stored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import ratio
from balancete.session import stage

V = "ValorDespesas_num"
MAX_LIMIT = 100


def directory(validated: DataFrame) -> DataFrame:
    """Distinct (CNPJ, RazaoSocial, UF) entries."""
    return validated.select("CNPJ", "RazaoSocial", "UF").distinct()


def check_paging(page: int, limit: int) -> None:
    """Reject a page below 1 or a page size outside 1..100."""
    if page is None or page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if limit is None or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit}")


def literal_match(term: str) -> Column:
    """Lower-cased term occurs literally in the lower-cased name or in the stored tax id."""
    t = F.lit(term.lower())
    return F.coalesce(F.lower("RazaoSocial").contains(t), F.lit(False)) | F.coalesce(
        F.col("CNPJ").contains(t), F.lit(False)
    )


def regex_match(pattern: str) -> Column:
    """Lower-cased pattern finds a match in the lower-cased name or the stored tax id."""
    p = pattern.lower()
    return F.coalesce(F.lower("RazaoSocial").rlike(p), F.lit(False)) | F.coalesce(F.col("CNPJ").rlike(p), F.lit(False))


def list_operators_page(validated: DataFrame, page: int = 1, limit: int = 10, q: str | None = None) -> DataFrame:
    """One page of the directory with the number of matching entries.

    Entries are ordered by name, tax id and state, NULLs last. ``total`` is a
    scalar subquery over the filtered directory, so no global window or
    cross join is needed.
    """
    check_paging(page, limit)
    entries = directory(validated)
    if q:
        entries = entries.filter(literal_match(q))
    total = entries.select(F.count(F.lit(1))).scalar()
    rows = (
        entries.orderBy(F.asc_nulls_last("RazaoSocial"), F.asc_nulls_last("CNPJ"), F.asc_nulls_last("UF"))
        .offset((page - 1) * limit)
        .limit(limit)
    )
    return rows.select(
        "CNPJ",
        "RazaoSocial",
        "UF",
        total.alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("limit"),
    )


def search_operators_regex(validated: DataFrame, q: str | None) -> DataFrame:
    """Directory entries matched by a regular expression; an empty term keeps all.

    The pattern is checked before the job runs, so an invalid one such as
    ``(`` fails fast with ``ValueError``.
    """
    entries = directory(validated)
    if not q:
        return entries
    try:
        re.compile(q.lower())
    except re.error as err:
        raise ValueError(f"invalid search pattern {q!r}: {err}") from err
    return entries.filter(regex_match(q))


def _first_row_order() -> list[Column]:
    return [F.asc_nulls_last(c) for c in ("Ano", "Trimestre", "RazaoSocial", "UF", "Modalidade")]


def operator_detail(validated: DataFrame, cnpj: str) -> DataFrame:
    """Registry facts of the first validated line with exactly this tax id; no row if none."""
    return (
        validated.filter(F.col("CNPJ") == F.lit(cnpj))
        .orderBy(*_first_row_order())
        .limit(1)
        .select("CNPJ", "RazaoSocial", "Modalidade", "UF")
    )


def operator_expense_history(validated: DataFrame, cnpj: str) -> DataFrame:
    """Every validated line of the tax id, not summed, by quarter and amount."""
    return (
        validated.filter(F.col("CNPJ") == F.lit(cnpj))
        .select("Ano", "Trimestre", V)
        .orderBy(F.asc_nulls_last("Ano"), F.asc_nulls_last("Trimestre"), F.asc_nulls_last(V))
    )


def _first_row_key() -> Column:
    """A struct that sorts like the first-row order, NULLs last in every field."""
    parts = []
    for c in ("Ano", "Trimestre", "RazaoSocial", "UF", "Modalidade"):
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def operator_facts_by_cnpj(validated: DataFrame) -> DataFrame:
    """Per non-NULL tax id: the first line's name, state and type, and its line count."""
    return (
        validated.filter(F.col("CNPJ").isNotNull())
        .groupBy("CNPJ")
        .agg(
            F.min_by(F.struct("RazaoSocial", "UF", "Modalidade"), _first_row_key()).alias("_first"),
            F.count(F.lit(1)).alias("history_lines"),
        )
        .select("CNPJ", "_first.RazaoSocial", "_first.UF", "_first.Modalidade", "history_lines")
    )


def overall_statistics(validated: DataFrame, k: int = 5) -> DataFrame:
    """Overall total and mean of positive lines and the top-k (CNPJ, name) totals.

    One row. A single aggregation by (CNPJ, name), NULL keys included, is written
    once and feeds both the overall sums and the ranking, so the lines are read
    once; the top list is cut to k groups before it is gathered into an array.
    """
    groups = stage(
        validated.filter(F.col(V) > 0)
        .groupBy("CNPJ", "RazaoSocial")
        .agg(F.sum(V).alias("TotalDespesas"), F.count(F.lit(1)).alias("_n")),
        "operator-totals",
    )
    totals = groups.agg(F.sum("TotalDespesas").cast("decimal(28,2)").alias("_sum"), F.sum("_n").alias("_n"))
    top_groups = (
        groups.filter(F.col("CNPJ").isNotNull() & F.col("RazaoSocial").isNotNull())
        .orderBy(F.desc("TotalDespesas"), "CNPJ", "RazaoSocial")
        .limit(k)
    )
    ranked = top_groups.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("TotalDespesas")).alias("o"), "CNPJ", "RazaoSocial", "TotalDespesas"))
        ).alias("_ranked")
    ).select(
        F.transform(
            "_ranked",
            lambda s: F.struct(
                s["CNPJ"].alias("CNPJ"), s["RazaoSocial"].alias("RazaoSocial"), s["TotalDespesas"].alias("TotalDespesas")
            ),
        ).alias("_top")
    )
    top = ranked.select("_top").scalar()
    return totals.select(
        F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(28,2)")).alias("total_despesas"),
        F.when(F.col("_n") > 0, ratio(F.col("_sum"), F.col("_n"))).alias("media_despesas"),
        top.alias("top5_operadoras"),
    )


def operator_directory(validated: DataFrame) -> DataFrame:
    """Every directory entry with its line count, positive total and reported quarters."""
    v = F.col(V)
    return validated.groupBy("CNPJ", "RazaoSocial", "UF").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0).cast("decimal(28,2)")).alias("total_positivo"),
        F.count_distinct("Ano", "Trimestre").alias("quarters"),
    )


def operator_history_all(validated: DataFrame) -> DataFrame:
    """Every tax id's expense history as one nested, ordered list.

    This is a bulk export: each tax id's list is built in one task, so a tax
    id with a very large share of lines makes one large row.
    """
    key = F.struct(
        F.col("Ano").isNull().alias("a0"), F.col("Ano").alias("a1"),
        F.col("Trimestre").isNull().alias("t0"), F.col("Trimestre").alias("t1"),
        F.col(V).isNull().alias("v0"), F.col(V).alias("v1"),
    )
    return (
        validated.filter(F.col("CNPJ").isNotNull())
        .groupBy("CNPJ")
        .agg(F.sort_array(F.collect_list(key)).alias("_h"))
        .select(
            "CNPJ",
            F.size("_h").cast("bigint").alias("lines"),
            F.transform(
                "_h",
                lambda s: F.struct(s["a1"].alias("Ano"), s["t1"].alias("Trimestre"), s["v1"].alias(V)),
            ).alias("historico"),
        )
    )
