"""Training shards that each hold the sources in the proportions of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.joins import bounded_broadcast
from balancete.operators.ranks import numbered
from balancete.session import stage


def _shuffled(*columns: str, seed: int):
    """A pseudo-random position from 0 up to 1, fixed by the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def interleaved_shards(docs: DataFrame, shards: int = 24, seed: int = 0, stratum: str = "source") -> DataFrame:
    """Deal every row to a shard so that shards have equal row counts and equal mixtures.

    Rows are shuffled within their stratum and numbered; the number as a
    fraction of the stratum's size says where in the corpus the row stands. Each
    stratum begins at a shuffled place of its own, so that many small ones
    spread over all shards.
    Sorted by that fraction, any stretch of the corpus holds the strata in their
    overall proportions, and cutting it into equal stretches gives the shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and
    slot (place in the shard, from 0 without gaps). Row counts of shards differ
    by one at most. NULL in the stratum column is a stratum of its own; a NULL
    text has no bytes; NULL ids and repeated rows get a slot each. Other columns
    are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"),
    )
    rows = stage(rows.withColumn("place", _shuffled("doc_id", "text_crc32", seed=seed)), "shard-rows")
    totals = bounded_broadcast(rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("total")))
    fraction = (F.col("rank") + _shuffled("stratum", seed=seed)) / F.col("total")
    spread = numbered(rows, "stratum", ["place", "doc_id", "text_crc32"]).join(totals, "stratum").withColumn("fraction", fraction)
    order = ["fraction", "place", "stratum", "doc_id", "text_crc32"]
    placed = numbered(spread.select(*order, "size", F.lit(0).alias("corpus")), "corpus", order, "position")
    n = rows.count()
    exact = F.expr(f"position * {shards}L div {max(n, 1)}L")
    first = F.expr(f"(shard * {n}L + {shards - 1}L) div {shards}L")
    return (
        placed.withColumn("shard", exact)
        .withColumn("slot", F.col("position") - first)
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
    )
