"""Mix corpora to target weights under a token budget.

The budget runs down a tree, for instance domain, language, source. At every
node it is shared among the children by weight. A child that cannot use its
share, because it has too few tokens even when repeated, gets what it can use,
and the rest goes to its siblings; only what the whole family cannot use is left
for relatives further up.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.ranks import running_total
from balancete.session import stage

SPANS = 1_024


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text by a rule of thumb, four UTF-8 bytes each and at least one; 0 for NULL."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.ceil(F.greatest(F.octet_length(text), F.lit(1)) / F.lit(4))).cast("long")


def share_budget(nodes: DataFrame, family: list[str]) -> DataFrame:
    """Add ``share``: the part of ``budget`` that each node gets of its family's budget.

    ``nodes`` has weight, capacity and, equal within a family, budget. Everyone
    gets the same amount for each unit of weight, except for those who reach
    their capacity before. Taking nodes in the order in which they do so, the
    amount left for a unit of weight rises with each that is full and falls
    after the first that is not: its highest value is what all others get.
    """
    by_need = Window.partitionBy(*family).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    highest = F.max("_level").over(Window.partitionBy(*family))
    return nodes.withColumn("_level", level).withColumn("share", F.least("capacity", highest * F.col("weight"))).drop("_level")


def node_weights(nodes: DataFrame, node: list[str], evenness: float, targets: DataFrame | None = None) -> DataFrame:
    """Add ``weight`` to ``nodes``, which have the columns of ``node`` and tokens.

    A node named in ``targets`` weighs its share. Its siblings without a share
    split what the shares leave of 1, by their token counts to the power of one
    less ``evenness``. Families without any share go by that power alone.
    """
    power = F.pow("tokens", F.lit(1.0 - evenness))
    if targets is None:
        return nodes.withColumn("weight", power)
    family = Window.partitionBy(*node[:-1])
    given = F.sum("_share").over(family)
    others = F.sum(F.when(F.col("_share").isNull(), power)).over(family)
    left = F.greatest(F.round(F.lit(1.0) - given, 9), F.lit(0.0))
    by_size = F.when(given.isNull(), power).otherwise(left * power / others)
    shares = targets.groupBy(*node).agg(F.sum("share").cast("double").alias("_share"))
    return nodes.join(shares, node, "left").withColumn("weight", F.coalesce("_share", by_size)).drop("_share")


def leaf_budgets(
    leaves: DataFrame, levels: list[str], budget: float, max_epochs: int, evenness: float, targets: DataFrame | None = None
) -> DataFrame:
    """(levels, tokens, budget) for each leaf of the tree; ``leaves`` has the levels and their tokens.

    Weights are set from the leaves up, so that a node is never given tokens
    for children that weigh nothing; budgets then run from the top down.
    """
    tree, nodes = [], leaves
    for depth in range(len(levels), 0, -1):
        node = levels[:depth]
        named = None
        if targets is not None:
            deeper = [F.col(c).isNull() for c in levels[depth:]]
            named = targets.filter(reduce(and_, deeper, F.col(node[-1]).isNotNull()))
        nodes = nodes.groupBy(*node).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
        nodes = node_weights(nodes, node, evenness, named).filter("weight > 0")
        tree.append(nodes)
    total = None
    for depth, nodes in enumerate(reversed(tree), 1):
        node, family = levels[:depth], levels[: depth - 1]
        children = nodes.select(
            *node, "tokens", "weight", (F.col("tokens") * F.lit(float(max_epochs))).alias("capacity"), F.col(node[-1]).alias("node")
        )
        if total is None:
            children, family = children.withColumn("budget", F.lit(float(budget))).withColumn("_root", F.lit(0)), ["_root"]
        else:
            children = children.join(total.drop("tokens"), family)
        total = share_budget(children, family).select(*node, "tokens", F.col("share").alias("budget"))
    return total


def mix_to_weights(
    docs: DataFrame,
    levels: dict[str, Column],
    budget_ratio: float = 1.0,
    max_epochs: int = 4,
    evenness: float = 0.3,
    seed: int = 0,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Choose documents so that tokens follow the target weights.

    ``levels`` names the tree's levels from the top with the expression of each.
    ``targets`` gives nodes their share of what their parent gets, such as 0.5
    for web and 0.3 for books: its columns are the levels, as text and NULL below
    the node that a row names, and share. Shares of 0 leave a node out, rows that
    name the same node add up, and nodes that the corpus lacks leave their share to
    their siblings. Siblings without a share split what is left of 1. Where no
    share is given, a child's weight is its token count to the power of one less
    ``evenness``: 0 keeps the corpus as it is, 1 weighs all siblings alike. The
    budget is ``budget_ratio`` times the tokens of ``docs``. Each leaf repeats
    its documents in full epochs and takes the last, partial epoch from the
    beginning of an order shuffled anew by ``seed`` and epoch, up to the document
    with which it comes closest to its budget.

    Returns one row for each time a document is taken: doc_id, text_hash, the
    levels, tokens and epoch from 0. A NULL level counts as a value of its own,
    shown as an empty text. Rows without text have no tokens and are not taken.
    Repeated rows count as often as they occur.
    """
    names = list(levels)
    text = F.col("text").cast("string")
    rows = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        estimated_tokens(text).alias("tokens"),
        *(F.coalesce(e.cast("string"), F.lit("")).alias(n) for n, e in levels.items()),
    ).filter("tokens > 0")
    rows = stage(rows, "mix-rows")
    leaves = stage(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = stage(leaf_budgets(leaves, names, total * budget_ratio, max_epochs, evenness, targets), "mix-budgets")
    planned = rows.join(
        budgets.select(
            *names,
            F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9)).cast("int").alias("full"),
            F.col("budget").alias("_budget"),
            F.col("tokens").alias("_total"),
        ),
        names,
    )
    planned = planned.withColumn("place", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "full", "doc_id", "text_hash"), 11) / F.lit(float(1 << 53)))
    planned = planned.withColumn("span", F.floor(F.col("place") * SPANS).cast("int"))
    ordered = running_total(planned, names, "span", [F.col("place"), F.col("doc_id"), F.col("text_hash")], F.col("tokens"), "taken")
    partial = F.col("taken") + F.col("tokens") / 2 <= F.col("_budget") - F.col("full") * F.col("_total")
    times = F.col("full") + F.when(partial, 1).otherwise(0)
    return (
        ordered.withColumn("times", times)
        .filter("times > 0")
        .select("doc_id", "text_hash", *names, "tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
    )
