"""Find benchmark passages in training documents, also with some words replaced.

A spaced seed is a mask over consecutive words that looks at some and ignores
the others. Where a passage was copied with a word replaced, a seed still hits
at the places where its ignored position covers that word. Every hit is then
verified by comparing the words around it one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.operators.joins import bounded_broadcast
from balancete.session import stage

# 1 marks a word that must be equal, 0 one that is ignored.
SEEDS = ("1110111", "11010011")
# Words that are compared, and how many of them must be equal.
OVERLAP_WORDS, OVERLAP_SHARE = 20, 0.8
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>\n\t\r"
MAX_BROADCAST_SEEDS = 1_000_000


def _words(text: str) -> Column:
    """Hashes of a text's lower-case words, without the punctuation around and in them."""
    plain = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    words = F.array_remove(F.split(F.translate(plain, PUNCTUATION, " " * len(PUNCTUATION)), " "), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed_hashes(words: str, at: str, seeds: tuple[str, ...]) -> list[Column]:
    """Hash of the words that each seed looks at, from position ``at`` on; NULL where it passes the end."""
    hashes = [
        F.when(
            F.col(at) + len(seed) <= F.size(words),
            F.xxhash64(F.lit(k), *(F.get(words, F.col(at) + i) for i, bit in enumerate(seed) if bit == "1")),
        )
        for k, seed in enumerate(seeds)
    ]
    # a text shorter than every seed only meets its equals
    short = (F.col(at) == 0) & (F.size(words) < min(map(len, seeds)))
    return [F.when(short, F.xxhash64(F.lit(-1), words)).otherwise(hashes[0]), *hashes[1:]]


def _windows(rows: DataFrame, seeds: tuple[str, ...]) -> DataFrame:
    """Every position of every text, once for each seed, with the seed's hash there."""
    words = rows.select("doc_id", "row", _words("text").alias("words"))
    positions = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    placed = words.select("doc_id", "row", "words", F.explode(positions).alias("at"))
    return placed.select("doc_id", "row", "words", "at", F.explode(F.array(*_seed_hashes("words", "at", seeds))).alias("seed"))


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: tuple[str, ...] = SEEDS,
    overlap_words: int = OVERLAP_WORDS,
    overlap_share: float = OVERLAP_SHARE,
) -> DataFrame:
    """Documents that repeat a stretch of a benchmark item: doc_id, item_id, the largest share of equal words, first word.

    A stretch is ``overlap_words`` consecutive words, or the whole item if that is
    shorter; at least ``overlap_share`` of them must stand in the same order and
    distance in the document. All stretches that hold a hit are tried. Words are
    compared in lower case without punctuation. An item of fewer words than a
    seed, which any text may hold by chance, only matches documents that consist
    of it. NULL and empty texts match nothing; a row without doc_id can match and
    is returned without it. Repeated rows give one result. Other columns are not
    read. ``overlap_words`` may be 34 at most.

    A first pass over all texts only looks for documents that a seed hits, and a
    second verifies these. The benchmark side is broadcast if its seeds are few,
    else joined by shuffle.
    """
    items = benchmark.select("item_id", _words("text").alias("item_words")).filter(F.size("item_words") > 0)
    places = items.select("item_id", "item_words", F.posexplode("item_words").alias("item_at", "_word")).drop("_word")
    known = places.select("item_id", "item_words", "item_at", F.explode(F.array(*_seed_hashes("item_words", "item_at", seeds))).alias("seed"))
    width = F.least(F.lit(overlap_words), F.size("item_words"))
    reach = 2 * overlap_words - min(map(len, seeds))  # words of all stretches that hold a seed
    start = F.greatest(F.lit(0), F.col("item_at") + min(map(len, seeds)) - overlap_words)
    known = known.filter("seed is not null").select(
        "seed", "item_id", "item_at", start.alias("start"), width.alias("width"), F.slice("item_words", start + 1, reach).alias("stretch")
    )
    known = stage(known.dropDuplicates(["seed", "item_id", "stretch", "item_at"]), "benchmark-seeds")
    known = bounded_broadcast(known, MAX_BROADCAST_SEEDS)

    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    hit = stage(_windows(rows, seeds).select("row", "seed").join(bounded_broadcast(known.select("seed").distinct(), MAX_BROADCAST_SEEDS), "seed", "left_semi").select("row").distinct(), "seed-hits")
    # Only the words that a stretch around the position may need go through the join.
    before = overlap_words - min(map(len, seeds))
    first = F.greatest(F.col("at") - before, F.lit(0))
    placed = _windows(rows.join(bounded_broadcast(hit), "row", "left_semi"), seeds)
    placed = placed.select("doc_id", "at", "seed", first.alias("first"), F.slice("words", first + 1, before + reach).alias("near"))
    hits = placed.join(known, "seed")
    begin = F.col("at") - F.col("item_at") + F.col("start")
    # One bit for each equal word, written out word by word so that generated code compares them.
    bits = (F.when(F.get("stretch", F.lit(i)) == F.get("near", begin - F.col("first") + i), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i in range(reach))
    compared = hits.select("doc_id", "item_id", begin.alias("begin"), "width", F.size("stretch").alias("size"), sum(bits, F.lit(0).cast("long")).alias("equal"))
    compared = compared.filter(F.bit_count("equal") / F.col("width") >= overlap_share)  # else no stretch can have enough
    window = F.expr("shiftleft(1L, width) - 1")
    shares = [
        F.when(F.col("width") + i <= F.greatest("size", "width"), F.struct((F.bit_count(F.shiftright("equal", i).bitwiseAND(window)) / F.col("width")).alias("overlap"), F.lit(-i).alias("place")))
        for i in range(reach - overlap_words + 1)
    ]
    best = compared.withColumn("best", F.greatest(*shares))
    place = F.when(F.col("best.overlap") >= overlap_share, F.greatest(F.col("begin") - F.col("best.place"), F.lit(0)))
    # Filtered after the aggregation: before it, the filter would move into the join and compute all shares for every hit.
    found = best.groupBy("doc_id", "item_id").agg(F.max("best.overlap").alias("overlap"), F.min(place).alias("first_word"))
    return found.filter(F.col("overlap") >= overlap_share)
