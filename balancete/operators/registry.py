"""Checks of the operator registry and of ids that do not reach it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import ratio
from balancete.functions.text import comparable, empty_to_null, is_blank, only_ascii_digits, strip_ws
from balancete.operators.joins import bounded_broadcast
from balancete.session import stage
from balancete.sources.tables import REGISTRY_COLUMNS


def registry_duplicate_keys(registry: DataFrame) -> DataFrame:
    """Operator ids held by two or more registry rows, with what differs between them.

    Whole rows are compared NULL-safely by grouping on every column first.
    """
    key = strip_ws("REGISTRO_OPERADORA").alias("_key")
    whole_rows = registry.groupBy(key, *REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        whole_rows.groupBy("_key")
        .agg(
            F.sum("_copies").alias("registry_rows"),
            F.count_distinct(F.when(F.col("CNPJ") != "", F.col("CNPJ"))).alias("distinct_cnpj"),
            F.count_distinct("Razao_Social").alias("distinct_names"),
            F.count(F.lit(1)).alias("_distinct_rows"),
        )
        .filter(F.col("registry_rows") >= 2)
        .select(
            F.col("_key").alias("REGISTRO_OPERADORA"),
            "registry_rows",
            "distinct_cnpj",
            "distinct_names",
            (F.col("registry_rows") - F.col("_distinct_rows")).alias("exact_copies"),
        )
    )


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct stripped operator ids of the registry."""
    return registry.select(strip_ws("REGISTRO_OPERADORA").alias("_key")).filter(F.col("_key").isNotNull()).distinct()


def unmatched_operator_ids(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Ids of consolidated lines that match no registry row, with counts and amounts.

    looks_like_lost_zeros: the id is all digits, shorter than six, and its
    zero-padding to six characters is registered.
    """
    keys = bounded_broadcast(registry_keys(registry))
    per_key = (
        consolidated.withColumn("REG_ANS", strip_ws("REG_ANS"))
        .filter(F.col("REG_ANS").isNotNull())
        .groupBy("REG_ANS")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("ValorDespesas").alias("total"),
            F.count_distinct("Ano", "Trimestre").alias("quarters"),
        )
    )
    unmatched = per_key.join(keys, per_key["REG_ANS"] == keys["_key"], "left_anti")
    padded = F.when(
        F.col("REG_ANS").rlike("^[0-9]{1,5}$"), F.lpad("REG_ANS", 6, "0")
    )
    with_pad = unmatched.withColumn("_padded", padded)
    pad_keys = keys.select(F.col("_key").alias("_pad_key"), F.lit(True).alias("_pad_hit"))
    return (
        with_pad.join(pad_keys, with_pad["_padded"] == pad_keys["_pad_key"], "left")
        .select(
            "REG_ANS", "lines", "total", "quarters",
            F.coalesce(F.col("_pad_hit"), F.lit(False)).alias("looks_like_lost_zeros"),
        )
    )


def tax_id_issues(registry: DataFrame) -> DataFrame:
    """Registry rows with their tax-id problem class."""
    digits = only_ascii_digits("CNPJ")
    issue = (
        F.when(F.col("CNPJ").isNull() | (strip_ws("CNPJ") == ""), "missing")
        .when(F.col("CNPJ").rlike("^[0-9]{14}$"), "ok")
        .when(F.length(digits) == 14, "masked_ok")
        .when(F.length(digits) < 14, "short")
        .otherwise("long")
    )
    return registry.withColumn("issue", issue)


def tax_id_issue_report(registry: DataFrame) -> DataFrame:
    """Row and operator counts and row share per tax-id problem class."""
    counted = tax_id_issues(registry).groupBy("issue").agg(
        F.count(F.lit(1)).alias("registry_rows"),
        F.count_distinct(strip_ws("REGISTRO_OPERADORA")).alias("operators"),
    )
    all_rows = registry.select(F.count(F.lit(1))).scalar()
    return counted.withColumn("share", ratio(F.col("registry_rows"), all_rows))


def registry_name_conflicts(registry: DataFrame) -> DataFrame:
    """Legal names that collated queries take for one although several operators spell them differently.

    Names are equal when they differ only in case, accents or trailing spaces.
    ``merged`` tells whether a row meets another operator's spelling in an equal
    state, so that collated totals add up both.
    """
    rows = registry.filter(~is_blank("Razao_Social")).select(
        strip_ws("REGISTRO_OPERADORA").alias("REG_ANS"), "Razao_Social", empty_to_null("UF").alias("UF")
    ).distinct()
    state = F.coalesce(F.concat(F.lit("="), comparable("UF")), F.lit(""))
    keyed = rows.withColumns({"_name": comparable("Razao_Social"), "_state": state})
    sets = keyed.groupBy("_name").agg(
        F.min("Razao_Social").alias("nome_grupo"), F.max("Razao_Social").alias("_other"), F.min("REG_ANS").alias("_a"), F.max("REG_ANS").alias("_b")
    ).filter("nome_grupo != _other and _a != _b").select("_name", "nome_grupo")
    # all pairs of operator and spelling in a state, less those that share either with the row
    conflicts = keyed.join(sets, "_name")
    pairs = conflicts.select("_name", "_state", "REG_ANS", "Razao_Social").distinct()
    others = F.lit(1)
    for i, (shared, sign) in enumerate([([], 1), (["REG_ANS"], -1), (["Razao_Social"], -1)]):
        keys = ["_name", "_state", *shared]
        conflicts = conflicts.join(pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_n{i}")), keys)
        others = others + F.lit(sign) * F.col(f"_n{i}")
    return conflicts.select("nome_grupo", "REG_ANS", "Razao_Social", "UF", (others > 0).alias("merged"))


def _check_digit(digits: Column, weights: list[int]) -> Column:
    """The check digit that follows the leading digits: their weighted sum, modulo 11."""
    total = sum((F.substring(digits, i, 1).cast("int") * w for i, w in enumerate(weights, start=1)), F.lit(0))
    rest = total % 11
    return F.when(rest < 2, 0).otherwise(11 - rest)


def repaired_tax_id(tax_id: Column) -> Column:
    """The 14 digits of a masked or shortened tax id if its two check digits prove them, else NULL."""
    found = only_ascii_digits(tax_id)
    digits = F.when(F.length(found).between(1, 14), F.lpad(found, 14, "0"))
    weights = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    first, second = _check_digit(digits, weights), _check_digit(digits, [6, *weights])
    right = (F.substring(digits, 13, 1).cast("int") == first) & (F.substring(digits, 14, 1).cast("int") == second)
    return F.when(right & (digits != "0" * 14), digits)


def repair_tax_ids(registry: DataFrame) -> DataFrame:
    """Every registry row's tax id as stored and repaired."""
    return registry.select("REGISTRO_OPERADORA", "CNPJ", repaired_tax_id(F.col("CNPJ")).alias("CNPJ_reparado"))


def operator_quarter_coverage(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Per state and quarter: registered operators, those that filed no expense line, and why.

    ``gaps`` filed both earlier and later, ``never_filed`` in no quarter at all.
    An operator belongs to every state of its registry rows. Each operator's
    quarters form one small set; operators with equal sets are counted together
    before they are set against the quarters in which anybody filed.
    """
    quarter = F.struct("Ano", "Trimestre")
    filings = consolidated.filter(F.col("Ano").isNotNull() & F.col("Trimestre").isNotNull()).select(strip_ws("REG_ANS").alias("id"), quarter.alias("quarter")).distinct()
    filings = stage(filings, "operator-quarters")
    all_quarters = filings.agg(F.sort_array(F.collect_set("quarter"))).scalar()
    sets = filings.groupBy("id").agg(F.sort_array(F.collect_set("quarter")).alias("filed"))
    members = registry.select(strip_ws("REGISTRO_OPERADORA").alias("id"), empty_to_null("UF").alias("UF")).distinct()
    alike = members.join(sets, "id", "left").groupBy("UF", "filed").agg(F.count(F.lit(1)).alias("n"))
    missed = F.when(F.col("filed").isNull(), True).otherwise(~F.array_contains("filed", F.col("quarter")))
    between = (F.get("filed", F.lit(0)) < F.col("quarter")) & (F.col("quarter") < F.element_at("filed", -1))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return alike.withColumn("quarter", F.explode(all_quarters)).groupBy("UF", "quarter.Ano", "quarter.Trimestre").agg(
        F.sum("n").alias("operators"), count(missed).alias("not_filed"), count(missed & between).alias("gaps"), count(F.col("filed").isNull()).alias("never_filed")
    )
