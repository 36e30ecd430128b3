"""Economic groups of operators linked through shared tax-id roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.text import only_ascii_digits, strip_ws
from balancete.operators.components import connected_components
from balancete.operators.joins import bounded_broadcast
from balancete.session import stage


def tax_root_edges(registry: DataFrame) -> DataFrame:
    """(id, root) for registry rows whose tax id has exactly 14 digits; root = first 8."""
    digits = only_ascii_digits("CNPJ")
    return (
        registry.select(strip_ws("REGISTRO_OPERADORA").alias("id"), digits.alias("_d"))
        .filter(F.col("id").isNotNull() & (F.length("_d") == 14))
        .select("id", F.substring("_d", 1, 8).alias("root"))
        .distinct()
    )


def operator_groups_by_tax_root(registry: DataFrame) -> DataFrame:
    """Groups of ids connected, directly or through others, by shared roots.

    Every id is linked to the smallest id of each of its roots, which gives one
    edge for each registered root instead of one for each pair of ids.
    """
    edges = stage(tax_root_edges(registry), "tax-roots")
    hubs = edges.groupBy("root").agg(F.min("id").alias("hub"))
    linked = connected_components(edges.join(hubs, "root"), "id", "hub")
    nodes = registry.select(strip_ws("REGISTRO_OPERADORA").alias("id")).filter(F.col("id").isNotNull()).distinct()
    labels = stage(nodes.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("label")), "tax-groups")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    group_roots = (
        edges.join(labels, "id").groupBy("label").agg(F.array_sort(F.collect_set("root")).alias("roots"))
    )
    return (
        labels.join(sizes, "label")
        .join(group_roots, "label", "left")
        .select(
            F.col("id").alias("REG_ANS"),
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce("roots", F.array().cast("array<string>")).alias("roots"),
        )
    )


def group_expense_totals(validated: DataFrame, groups: DataFrame) -> DataFrame:
    """Valid positive totals, lines and distinct ids per (group, quarter)."""
    g = bounded_broadcast(groups.select("REG_ANS", "group_id"))
    return (
        validated.filter(F.col("ValorDespesas_num") > 0)
        .join(g, "REG_ANS")
        .groupBy("group_id", "Ano", "Trimestre")
        .agg(
            F.sum("ValorDespesas_num").alias("total"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("REG_ANS").alias("operators"),
        )
    )
