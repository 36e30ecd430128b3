"""Positions and running totals within groups of any size.

A window over a whole group would sort the group in one task. Here a group may
spread over many tasks: each numbers or sums its own part of the order, and what
the parts before it hold is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.joins import bounded_broadcast
from balancete.session import stage


def running_total(rows: DataFrame, group: list[str], span: str, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the row's group.

    ``span`` must rise with ``order`` within a group and take a bounded number
    of values there (some thousands). Column names beginning with ``_before``
    are used in between. Neither group columns nor span may be NULL.
    """
    sums = rows.groupBy(*group, span).agg(F.sum(amount).alias("_before_sum"))
    spans = Window.partitionBy(*group).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, span, F.coalesce(F.sum("_before_sum").over(spans), F.lit(0)).alias("_before_span"))
    own = Window.partitionBy(*group, span).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_before_own", F.coalesce(F.sum(amount).over(own), F.lit(0)))
        .join(before, [*group, span])
        .withColumn(name, F.col("_before_span") + F.col("_before_own"))
        .drop("_before_own", "_before_span")
    )


def numbered(rows: DataFrame, group: str, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: the row's place in its group's order, from 0 without gaps.

    All rows are sorted over all tasks by group and order, NULLs first, and
    written in that order; a row's place follows from where its file begins.
    Equal rows take successive places. Unlike ``running_total`` this needs no
    spans, whatever the values are like. Column names beginning with ``_at`` are
    used in between. The group may not be NULL.
    """
    keys = [group, *order, "_at_first"]
    ordered = rows.withColumn("_at_first", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stage(ordered.drop("_at_first").withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    placed = placed.withColumn("_at_part", F.shiftright("_at", 33))
    parts = placed.groupBy(group, "_at_part").agg(F.min("_at").alias("_at_least"), F.count(F.lit(1)).alias("_at_rows"))
    earlier = Window.partitionBy(group).orderBy("_at_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_at_rows").over(earlier), F.lit(0)) - F.col("_at_least")
    shifts = parts.select(group, "_at_part", shift.alias("_at_shift"))
    return (
        placed.join(bounded_broadcast(shifts), [group, "_at_part"])
        .withColumn(name, F.col("_at") + F.col("_at_shift"))
        .drop("_at", "_at_part", "_at_shift")
    )
