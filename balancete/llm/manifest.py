"""A manifest of a dataset: Merkle trees over its rows, with a proof for every row.

A row's leaf is the digest of its fields. The rows of a group, in order, are the
leaves of one tree, in which every two neighbours become the digest of both; the
groups' roots are the leaves of a last tree, whose root stands for the whole
dataset. Anyone who holds the root can check a row with its proof alone, the
digests beside the way from its leaf to the root.

The trees are stored as records that lead from a node's digest to the digests
below it, some levels at once. Equal parts of the data share their records.
Proofs come from going down: requests for rows start at the root, find the record
of the digest they stand at, turn by the digits of their rank, and collect the
children that they leave aside. Requests that share a way go it together. What was
collected is then reversed, as a proof reads from the leaf up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.operators.joins import bounded_broadcast
from balancete.operators.ranks import numbered
from balancete.session import stage

# Levels of a tree that one record spans; it holds up to 2**LEVELS nodes of the lowest.
LEVELS = 5


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row's fields, each with its length, so that no two rows read the same; NULL is ``-``."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _parents(nodes: Column) -> Column:
    """The level above: every two neighbours become one, and so does a last one alone."""
    last = F.floor((F.size(nodes) - 1) / 2).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def plant(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build one tree for each value of ``tree`` over leaves (tree, rank from 0 without gaps, digest).

    Returns the records (step: how many records lie below on a way to a leaf;
    head; levels: the digests below the head, the lowest level first) and the
    roots (tree, height, root).
    """
    last = leaves.groupBy("tree").agg(F.max("rank").alias("_last"))
    height = F.when(F.col("_last") == 0, 0).otherwise(F.length(F.bin("_last")))
    nodes = leaves.join(bounded_broadcast(last.select("tree", height.alias("height"))), "tree").select("tree", "height", "rank", "digest")
    highest = last.agg(F.max("_last")).first()[0] or 0
    roots = nodes.filter("height = 0").select("tree", "height", F.col("digest").alias("root"))
    records = None
    for done in range(0, highest.bit_length(), LEVELS):
        rows = nodes.filter(F.col("height") > done).groupBy("tree", "height", F.shiftright("rank", LEVELS).alias("above"))
        grown = rows.agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("_0"))
        for i in range(1, LEVELS + 1):
            below = F.col(f"_{i - 1}")
            grown = grown.withColumn(f"_{i}", F.when(F.col("height") >= done + i, _parents(below)).otherwise(below))
        levels = F.array(*(f"_{i}" for i in range(LEVELS)))
        grown = stage(grown.select("tree", "height", F.col("above").alias("rank"), F.get(f"_{LEVELS}", F.lit(0)).alias("digest"), levels.alias("levels")), "manifest-records")
        found = grown.select(F.lit(done // LEVELS).alias("step"), F.col("digest").alias("head"), "levels")
        records = found if records is None else records.union(found)
        roots = roots.union(grown.filter(F.col("height") <= done + LEVELS).select("tree", "height", F.col("digest").alias("root")))
        nodes = grown.drop("levels")
    if records is None:
        records = leaves.sparkSession.createDataFrame([], "step int, head string, levels array<array<string>>")
    return records.dropDuplicates(["step", "head"]), stage(roots, "manifest-roots")


def proofs(records: DataFrame, heads: DataFrame, requests: DataFrame) -> DataFrame:
    """Add to every request (tree, rank, any more columns) the digest it leads to and its proof.

    ``heads`` has one row for each tree: tree, height, digest (its root) and
    proof (what lies above that root; empty if nothing does). A proof lists,
    from the leaf up, the digest beside each node (empty if it has none) and
    whether the node is the right one of both.
    """
    highest = heads.agg(F.max("height")).first()[0] or 0
    ways = [requests]
    for _ in range(1, -(-highest // LEVELS)):
        ways.append(ways[-1].select("tree", F.shiftright("rank", LEVELS).alias("rank")).distinct())
    aside = F.expr("""transform(reverse(sequence(0, _open - 1)), i -> named_struct(
        'beside', coalesce(get(_levels[i], int(shiftright(_digits, i)) ^ 1), ''), 'right', shiftright(_digits, i) % 2 = 1))""")
    reached = heads.select("tree", F.col("height").alias("_height"), F.lit(0).cast("long").alias("_at"), F.col("digest").alias("_node"), F.reverse("proof").alias("_way"))
    for step in reversed(range(len(ways))):
        # a tree that is lower than this step stays at its root for now
        opening = F.least(F.greatest(F.col("_height") - step * LEVELS, F.lit(0)), F.lit(LEVELS))
        reached = reached.withColumn("_open", opening)
        below = records.filter(F.col("step") == step).select(F.col("head").alias("_head"), F.col("levels").alias("_levels"))
        opened = reached.join(below, F.when(F.col("_open") > 0, F.col("_node")) == F.col("_head"), "left").drop("_head")
        asked = ways[step].withColumns({"_at": F.shiftright("rank", LEVELS), "_digits": F.col("rank") % (1 << LEVELS)})
        down = asked.join(opened, ["tree", "_at"]).withColumns({
            "_way": F.when(F.col("_open") > 0, F.concat("_way", aside)).otherwise(F.col("_way")),
            "_node": F.when(F.col("_open") > 0, F.expr("_levels[0][int(_digits)]")).otherwise(F.col("_node")),
        })
        reached = down.select("tree", "_height", F.col("rank").alias("_at"), "_node", "_way")
    return down.withColumns({"digest": F.col("_node"), "proof": F.reverse("_way")}).select(*requests.columns, "digest", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    up = lambda node, s: F.when(s["right"], digest(s["beside"], node)).otherwise(digest(node, s["beside"]))
    return F.aggregate(proof, leaf, up)


def checked_rows(
    rows: DataFrame,
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    order: str = "doc_id",
    received: dict[str, Column] | None = None,
) -> DataFrame:
    """The manifest of ``rows`` and, by it, a check of how every row was received.

    ``received`` gives, over the same rows, the values with which fields arrived
    elsewhere; other fields arrived as they are. Returns ``order``, leaf,
    subroot (root of the row's group), root, proof (from the leaf up: beside,
    right), folded_root (where the row as received leads to with that proof)
    and verified (whether that is the root).

    Groups stand in the order of their UTF-8 bytes, NULL first. Within a group,
    NULLs in ``order`` come first and rows of equal order are sorted by leaf;
    repeated rows have a leaf each. NULL fields and empty ones differ. Columns
    other than those named are not read. No rows give no rows.
    """
    arrived = [(received or {}).get(f, F.col(f)) for f in fields]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("key"), row_digest([F.col(f) for f in fields]).alias("leaf"), row_digest(arrived).alias("arrived"))
    leaves = stage(numbered(leaves, "tree", ["key", "leaf"]), "manifest-leaves")
    records, groups = plant(leaves.select("tree", "rank", F.col("leaf").alias("digest")))

    named = numbered(groups.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "height", "root"), "tree", ["part"])
    tops, whole = plant(named.select("tree", "rank", F.col("root").alias("digest")))
    above = F.lit(None).cast("array<struct<beside: string, right: boolean>>")
    start = whole.select("tree", "height", F.col("root").alias("digest"), F.coalesce(above, F.array()).alias("proof"))
    parts = proofs(tops, start, named.select("tree", "rank", "part", "height"))
    heads = stage(parts.select(F.col("part").alias("tree"), "height", "digest", "proof"), "manifest-groups")

    found = proofs(records, heads, leaves.select("tree", "rank", "key", "arrived"))
    found = found.join(bounded_broadcast(groups.select("tree", F.col("root").alias("subroot"))), "tree")
    top = whole.first()
    out = found.select(
        F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot",
        F.lit(top and top["root"]).alias("root"), "proof", fold(F.col("arrived"), F.col("proof")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
