"""Repeated lines across documents, also with one character inserted, deleted or replaced.

Two lines within one edit become equal when the right character is left out of
one or both. So every line gives the hash of each variant with one character
deleted, and equal variants meet. Most lines have no partner, and that shows
sooner: one edit leaves the first or the second half of a line as it was, so
only lines that share a half with a line of about the same length give variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.joins import bounded_broadcast, has_at_most
from balancete.session import stage

BATCH_ROWS = 100_000
# So few rows of undecided lines are settled by one task.
FEW_ROWS = 50_000


def split_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no from 1, line without the white space around it, key) for every line that is not blank."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", F.col("line_no") + 1, F.btrim("line", F.lit(" \t\r\x0b\x0c")).alias("line")).toDF("doc_id", "line_no", "line").filter("line != ''")
    return lines.withColumn("key", F.struct(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g")))


def _half_keys(line: str) -> Column:
    """Hashes that lines within one edit share: of either half, cut for the line's length and for one less."""
    keys = []
    for shorter in (0, 1):
        least = F.char_length(line) - shorter
        half = F.floor(least / 2).cast("int")
        keys.append(F.xxhash64(F.lit("begin"), least, F.left(F.col(line), half)))
        keys.append(F.xxhash64(F.lit("end"), least, F.right(F.col(line), least - half)))
    return F.array(*keys)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Numbers that look random, one for each number of ``x`` (the last steps of the generator SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def variant_hashes(line: str) -> np.ndarray:
    """Hashes of the line, and of the line without its first, second and each further character.

    A text's hash is the sum of one number for each character at its place. A
    missing character moves those behind it by one place, so all hashes follow
    from running sums, in time that grows with the line's length only.
    """
    chars = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) << np.uint64(40)
    places = np.arange(len(chars), dtype=np.uint64)
    here, moved = _mixed(chars | places), _mixed(chars[1:] | places[:-1])
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(here)])
    after = np.concatenate([np.cumsum(moved[::-1])[::-1], np.zeros(1, np.uint64)])
    return np.concatenate([before[-1:], before[:-1] + after[: len(chars)]]).view(np.int64)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, variant, left_out) for a line and each of its variants; left_out is -1 for the line itself."""

    def batch_of(keys: list[tuple], variants: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = [len(v) for v in variants]
        parts = [pa.array(np.repeat(np.array(part, dtype=np.int64), sizes)) for part in zip(*keys)]
        places = np.concatenate([np.arange(-1, n - 1, dtype=np.int32) for n in sizes])
        columns = [pa.StructArray.from_arrays(parts, names=["h", "g"]), pa.array(np.concatenate(variants)), pa.array(places)]
        whole = pa.RecordBatch.from_arrays(columns, names=["key", "variant", "left_out"])
        for at in range(0, len(whole), BATCH_ROWS):
            yield whole.slice(at, BATCH_ROWS)

    keys, variants, rows = [], [], 0
    for batch in batches:
        for h, g, line in zip(*(c.to_pylist() for c in (*batch.column(0).flatten(), batch.column(1)))):
            keys.append((h, g))
            variants.append(variant_hashes(line))
            rows += len(line) + 1
            if rows >= BATCH_ROWS:
                yield from batch_of(keys, variants)
                keys, variants, rows = [], [], 0
    if keys:
        yield from batch_of(keys, variants)


def _earliest_near(rows: DataFrame, place: Column) -> Column:
    """The smallest ``place`` among the lines one edit away that a row of ``rows`` meets, and maybe its own."""
    equal, same_place = Window.partitionBy("variant"), Window.partitionBy("variant", "left_out")
    # equal after deleting at the same place: one replacement apart; equal to a whole line: one insertion apart
    replaced = F.min(place).over(same_place)
    whole = F.min(F.when(F.col("left_out") < 0, place)).over(equal)
    longer = F.min(F.when(F.col("left_out") >= 0, place)).over(equal)
    return F.when(F.col("left_out") >= 0, F.least(replaced, whole)).otherwise(longer)


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key) of the lines that stay, of rows in the order of their lines' places."""
    near, staying = set(), []

    def settle(key: dict, met: list[tuple[int, int]]) -> None:
        if not any((v, at) in near or (v, -1) in near if at >= 0 else (v, None) in near for v, at in met):
            staying.append(key)
            near.update(met)
            near.update((v, None) for v, at in met if at >= 0)

    last, met = None, []
    for batch in batches:
        for key, variant, at in zip(*(c.to_pylist() for c in batch.columns)):
            if key != last:
                if met:
                    settle(last, met)
                last, met = key, []
            met.append((variant, at))
    if met:
        settle(last, met)
    yield pa.RecordBatch.from_arrays([pa.array(staying, pa.struct([("h", pa.int64()), ("g", pa.int64())]))], names=["key"])


def _staying(meetings: DataFrame) -> DataFrame:
    """(key) of the lines that have no earlier line within one edit that stays.

    In each round the lines without an earlier undecided neighbour stay and
    their neighbours go. Once few rows are undecided, one task settles them in order.
    """
    place, found = F.struct("first", "key"), None
    undecided = meetings
    while not has_at_most(undecided, FEW_ROWS):
        earliest = undecided.select("key", place.alias("place"), _earliest_near(undecided, place).alias("near"))
        stays = earliest.groupBy("key").agg(F.min(F.coalesce("near", "place") >= F.col("place")).alias("stays")).filter("stays")
        stays = stage(stays.select("key"), "staying-lines")
        found = stays if found is None else found.union(stays)
        marked = undecided.join(stays.withColumn("stays", F.lit(1)), "key", "left")
        beside = marked.select("key", _earliest_near(marked, F.when(F.col("stays") == 1, 1)).alias("beside"), "stays")
        done = beside.filter("beside = 1 or stays = 1").select("key").distinct()
        undecided = stage(undecided.join(done, "key", "left_anti"), "undecided-lines")
    rest = undecided.repartition(1).sortWithinPartitions("first", "key").select("key", "variant", "left_out")
    rest = stage(rest.mapInArrow(_decide, "key struct<h:long,g:long>"), "staying-lines")
    return rest if found is None else found.union(rest)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one character inserted, deleted or replaced turns ``a`` into ``b``, in time that grows with their length only."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    x, y = (np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in (a, b))
    least = min(len(x), len(y))
    differ = x[:least] != y[:least]
    at = int(differ.argmax()) if differ.any() else least
    return np.array_equal(x[at + (len(x) >= len(y)) :], y[at + (len(y) >= len(x)) :])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, kept) of the rows whose two lines are one edit apart."""
    for batch in batches:
        same = [one_edit_apart(a, b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))


def near_lines(candidates: DataFrame) -> DataFrame:
    """(key, kept) for every line that comes after a line one edit away that stays; kept is the place of the earliest such line.

    ``candidates`` has one row for each distinct line: key, line and first, its earliest place.
    """
    spread = candidates.select("key", "line").repartition("key")
    variants = spread.mapInArrow(_variants, "key struct<h:long,g:long>, variant long, left_out int").join(candidates.select("key", "first"), "key")
    equal = Window.partitionBy("variant")
    several = variants.select("*", F.min("key").over(equal).alias("_a"), F.max("key").over(equal).alias("_b")).filter("_a != _b")
    meetings = stage(several.drop("_a", "_b"), "meeting-lines")

    marked = meetings.join(_staying(meetings).withColumn("stays", F.lit(1)), "key", "left")
    kept = _earliest_near(marked, F.when(F.col("stays") == 1, F.struct("first", "key")))
    links = marked.select("key", "stays", kept.alias("kept")).filter("stays is null and kept is not null").groupBy("key").agg(F.min("kept").alias("kept"))
    texts = candidates.select(F.col("key").alias("kept_key"), F.col("line").alias("kept_line"))
    checked = links.select("key", F.col("kept.key").alias("kept_key"), F.col("kept.first").alias("kept")).join(candidates.select("key", "line"), "key").join(texts, "kept_key")
    return checked.select("key", "kept", "line", "kept_line").mapInArrow(_verified, checked.select("key", "kept").schema)


def repeated_lines(docs: DataFrame, min_near_chars: int = 20) -> DataFrame:
    """Lines to remove: doc_id, line_no, edits (0 or 1), and the place of the earlier line that stays for them.

    A line is removed if an equal line stands earlier, by doc_id and line number,
    or if its first occurrence comes after a line one edit away that stays. Lines under
    ``min_near_chars`` characters are only compared for equality, as one edit
    can change all they say. White space around a line does not count, and
    blank lines are never removed. Rows without doc_id come first. Rows
    that repeat a doc_id count as one document at the same place. Columns other than doc_id and
    text are not read.
    """
    lines = split_lines(docs)
    place = F.struct("doc_id", "line_no")
    first = lines.select("key", place.alias("place"), F.when(F.char_length("line") >= min_near_chars, _half_keys("line")).alias("halves"))
    first = stage(first.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.first("halves").alias("halves")), "distinct-lines")
    long = first.filter("halves is not null")
    halves = long.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b")).filter("a != b").select("half")
    partnered = stage(halves.join(shared, "half", "left_semi").select("key").distinct(), "lines-sharing-a-half")
    texts = lines.join(bounded_broadcast(partnered), "key", "left_semi").groupBy("key").agg(F.first("line").alias("line"))
    near = stage(near_lines(stage(texts.join(first.select("key", "first"), "key"), "candidate-lines")), "near-lines")

    known = first.join(near, "key", "left").filter("n > 1 or kept is not null").select("key", "first", "kept")
    numbered = lines.select("doc_id", "line_no", "key").join(bounded_broadcast(known), "key")
    is_first = F.struct("doc_id", "line_no").eqNullSafe(F.col("first"))
    removed = numbered.withColumn("is_first", is_first).filter("not is_first or kept is not null")
    kept = F.coalesce("kept", "first")
    return removed.select(
        "doc_id",
        "line_no",
        F.when(F.col("kept").isNull(), 0).otherwise(1).alias("edits"),
        kept["doc_id"].alias("kept_doc_id"),
        kept["line_no"].alias("kept_line_no"),
    )
