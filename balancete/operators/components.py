"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.session import stage


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id that stands on an edge; component is the smallest id it reaches.

    Every round first links each larger neighbour of a node to the node's
    smallest neighbour, then each node's smaller neighbours to the smallest of
    them, until no edge changes. The number of rounds grows with the logarithm
    of a component's size, not with its diameter. Smallest neighbours are
    aggregated before they are shuffled and joined back, so a node with very
    many neighbours is never gathered in one task. Edges with a NULL end are
    ignored; an id linked only to itself forms its own component.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    current = stage(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    loops = current.filter(F.col("u") == F.col("v")).select(F.col("u").alias("id"), F.col("u").alias("component"))
    current = current.filter(F.col("u") != F.col("v"))
    seen = _checksum(current)
    while seen[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.join(least, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = stage(small.union(least).distinct(), "components")
        now = _checksum(current)
        if now == seen:
            break
        seen = now
    linked = current.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("id"), F.col("v").alias("component"))
    return linked.union(roots).union(loops).groupBy("id").agg(F.min("component").alias("component"))
