"""Long passages that repeat across or within documents, word for word or nearly so.

A passage may begin and end anywhere, so the paragraphs that are compared are all
windows of some words, over line breaks. A window's band key is its MinHash, the
least hash of its word sequences; neighbouring windows mostly share it, which
leaves one key for about every eighth word. The window is tuned to the wanted
similarity: any passage that is similar enough holds a window without a changed
word, so that no similar pair is missed.

Where keys collide, the words around them are compared one by one, and what is
equal is joined over changed words in between. Each repeat refers to the earliest
occurrence, and documents that share passages form a connected component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.components import connected_components
from balancete.session import stage

# Words in the sequences that a window's MinHash is taken over.
SEQUENCE = 10
BATCH_TEXTS = 256
KNOWN_WORDS = 500_000


def unchanged_words(min_words: int, similarity: float, shingle: int = 5) -> int:
    """Words in a row that stay unchanged in any passage of this length and Jaccard similarity of word shingles.

    Each changed word can spoil as many shingles as a shingle has words. Longer
    passages have longer unchanged parts.
    """
    changed = int((min_words - shingle + 1) * (1 - similarity) / (1 + similarity) / shingle + 1e-9)
    return -(-(min_words - changed) // (changed + 1))


def _word_hashes(text: str, known: dict[bytes, int]) -> np.ndarray:
    words = text.lower().encode().split()
    if len(known) > KNOWN_WORDS:
        known.clear()
    for word in set(words):
        if word not in known:
            known[word] = xxhash.xxh3_64_intdigest(word)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The least or greatest of every ``span`` values in a row."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def _sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length if len(hashes) else 0):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(hashes)]
    return hashes ^ hashes >> np.uint64(32)


def window_keys(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position and value of the MinHashes of all windows, each once, with a hash of some words before and after it.

    So many words are taken there that at least one of both hashes lies in the
    window with the key. In a text that goes in circles only the first key counts.
    """
    hashes, span = _sequence_hashes(words, SEQUENCE), window - SEQUENCE + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64), hashes[:0], hashes[:0], hashes[:0]
    # a sequence is the least of some window if none of its windows has a greater minimum than its own hash
    minima = np.pad(_sliding(np.minimum, hashes, span), span - 1)
    at = np.flatnonzero(_sliding(np.maximum, minima, span) == hashes)
    at = at[np.append(True, hashes[at[1:]] != hashes[at[:-1]])]
    beside = span // 2
    sides = np.pad(_sequence_hashes(words, beside), beside + SEQUENCE)  # position i stands at i + beside + SEQUENCE
    return at, hashes[at], sides[at + SEQUENCE], sides[at + beside + 2 * SEQUENCE]


def _keys(rows: DataFrame, window: int) -> DataFrame:
    """(doc_id, row, at, key, beside) for every key of every text; beside holds 16 bits of either side's hash."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in (batch.slice(at, BATCH_TEXTS) for at in range(0, batch.num_rows, BATCH_TEXTS)):
                found = [window_keys(_word_hashes(text.as_py(), known), window) for text in part.column(2)]
                own = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                at, key, before, after = (np.concatenate(c) for c in zip(*found))
                columns = [part.column(0).take(own), part.column(1).take(own), pa.array(at.astype(np.int32)), pa.array(key.view(np.int64))]
                beside = before << np.uint64(16) & np.uint64(0xFFFF_0000) | after & np.uint64(0xFFFF)
                columns.append(pa.array(beside.astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "at", "key", "beside"])

    return rows.mapInArrow(keyed, f"doc_id {dict(rows.dtypes)['doc_id']}, row long, at int, key long, beside int")


def _surroundings(rows: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """Words beside the keys at ``places`` (row, at, forward), as four bytes each: those after it, or before it from the nearest on."""
    wanted = places.groupBy("row").agg(F.collect_list(F.struct("at", "forward")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        last = None
        for batch in batches:
            out = []
            for row, text, asked in zip(*(batch.column(i) for i in range(3))):
                if row == last:
                    continue
                last = row
                words, row = _word_hashes(text.as_py(), known).astype("<u4"), row.as_py()
                for place in asked.as_py():
                    at = place["at"]
                    beside = words[at + SEQUENCE : at + SEQUENCE + reach] if place["forward"] else words[max(at - reach, 0) : at][::-1]
                    out.append((row, at, place["forward"], beside.tobytes()))
            names, types = ["row", "at", "forward", "words"], [pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)], names=names)

    # a merge join brings repeated rows one after another, of which the first is enough
    asked = rows.select("row", "text").join(wanted.hint("merge"), "row").select("row", "text", "places")
    return asked.mapInArrow(read, "row long, at int, forward boolean, words binary")


def common_words(a: np.ndarray, b: np.ndarray, after_change: int) -> tuple[int, int]:
    """How far two lists of words agree from their beginning, over single words that were changed, added or dropped.

    At least ``after_change`` equal words must follow on each of these.
    """
    i = j = 0

    def equal(i: int, j: int) -> int:
        both = max(min(len(a) - i, len(b) - j), 0)
        differ = np.flatnonzero(a[i : i + both] != b[j : j + both])
        return int(differ[0]) if len(differ) else both

    run = equal(0, 0)
    while True:
        i, j = i + run, j + run
        run, di, dj = max((equal(i + di, j + dj), di, dj) for di, dj in ((1, 1), (1, 0), (0, 1)))
        if run < after_change:
            return i, j
        i, j = i + di, j + dj


def _extended(pairs: DataFrame, after_change: int) -> DataFrame:
    """Replace ``mine`` and ``theirs``, the words beside two keys, by how many of them agree."""
    names = [c for c in pairs.columns if c not in ("mine", "theirs")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([np.frombuffer(w.as_buffer(), "<u4") for w in batch.column(k)] for k in ("mine", "theirs"))
            found = np.array([common_words(a, b, after_change) for a, b in zip(*sides)], np.int32).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(found[:, 0]), pa.array(found[:, 1])], names=[*names, "mine", "theirs"])

    kinds = dict(pairs.dtypes)
    return pairs.select(*names, "mine", "theirs").mapInArrow(compare, ", ".join([*(f"{n} {kinds[n]}" for n in names), "mine int", "theirs int"]))


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Every passage of at least ``min_words`` words that occurs earlier in the same or another document.

    Returns doc_id, first_word (from 1) and n_words of the repeat, kept_doc_id and
    kept_first_word of the earliest occurrence, which stays, and group_id: equal
    for all documents that are connected by shared passages. Documents are in
    order of doc_id, those without one first. Words are what white space
    separates, in lower case. Parts of a passage may have different earliest
    occurrences if these overlap; the longest part's is told. Rows that repeat
    both doc_id and text count as one; a NULL text has no words. A text that goes
    in circles is not a repeated passage. Columns other than doc_id and text are
    not read.
    """
    window = max(unchanged_words(min_words, similarity), SEQUENCE)
    reach = window - SEQUENCE  # an equal stretch goes on so far at most beyond its outermost keys
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    keys = stage(_keys(rows, window), "window-keys")
    shared = keys.groupBy("key").agg(F.min(F.struct("doc_id", "row", "at", "beside")).alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # a key alone says little: words on one side of it must be equal too
    same_place = (F.col("row") == F.col("kept.row")) & (F.col("at") == F.col("kept.at"))
    differ = F.col("beside").bitwiseXOR(F.col("kept.beside"))
    same_words = (F.shiftrightunsigned(differ, 16) == 0) | (differ.bitwiseAND(F.lit(0xFFFF)) == 0)
    hits = keys.join(shared, "key").filter(~same_place & same_words).select(
        "doc_id", "row", "at", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.row").alias("kept_row"), (F.col("at") - F.col("kept.at")).alias("shift")
    )

    # keys in a row that repeat the same place are one stretch
    aligned = Window.partitionBy("row", "kept_row", "shift").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(aligned) > reach + 1, F.lit(True)).cast("int")
    hits = hits.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(aligned.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = hits.groupBy("row", "kept_row", "shift", "stretch").agg(
        F.min("doc_id").alias("doc_id"), F.min("kept_doc_id").alias("kept_doc_id"), F.min("at").alias("a"), F.max("at").alias("b")
    )
    stretches = stage(stretches.drop("stretch"), "equal-stretches")

    # how far each goes on beyond its outermost keys, word by word
    ends = [(row, F.col(edge) - shift, edge == "b") for edge in "ab" for row, shift in (("row", F.lit(0)), ("kept_row", F.col("shift")))]
    ends = F.array(*(F.struct(F.col(row).alias("row"), at.alias("at"), F.lit(forward).alias("forward")) for row, at, forward in ends))
    places = stage(stretches.select(F.explode(ends).alias("p")).select("p.*").distinct(), "stretch-ends")
    around = stage(_surroundings(rows, places, min_words), "words-around")
    for edge, side in (("a", "before"), ("b", "after")):
        words = around.filter(F.col("forward") == (edge == "b"))
        own = words.select("row", F.col("at").alias(edge), F.col("words").alias("mine"))
        kept = words.select(F.col("row").alias("kept_row"), F.col("at").alias("kept_at"), F.col("words").alias("theirs"))
        both = stretches.withColumn("kept_at", F.col(edge) - F.col("shift")).join(own, ["row", edge]).join(kept, ["kept_row", "kept_at"]).drop("kept_at")
        stretches = _extended(both, round(similarity / (1 - similarity))).withColumnsRenamed({"mine": side, "theirs": f"kept_{side}"})
    start, end = F.col("a") - F.col("before"), F.col("b") + SEQUENCE + F.col("after")
    runs = stretches.select("row", "doc_id", "kept_row", "kept_doc_id", start.alias("start"), end.alias("end"), (F.col("a") - F.col("shift") - F.col("kept_before")).alias("kept_start"))

    # equal runs with few changed words between them, or that overlap, are one passage
    same = Window.partitionBy("row", "kept_row").orderBy("start", "kept_start")
    in_text = Window.partitionBy("row").orderBy("start", "kept_row", "kept_start")
    last = F.lag(F.struct("start", "end", "kept_start")).over(same)
    length = last["end"] - last["start"]
    changed = F.greatest(F.col("start") - last["end"], F.col("kept_start") - last["kept_start"] - length)
    few = (changed <= F.least(length, F.col("end") - F.col("start")) * (1 - similarity) / similarity) & (F.col("kept_start") > last["kept_start"])
    furthest = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.coalesce(few, F.lit(False)) | F.coalesce(furthest - F.col("start") >= SEQUENCE // 2, F.lit(False))
    runs = runs.withColumn("begins", (~goes_on).cast("int")).withColumn("passage", F.sum("begins").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    size = F.col("end") - F.col("start")
    longest = F.max_by(F.struct("kept_row", "kept_doc_id", (F.col("kept_start") - F.col("start")).alias("shift")), F.struct(size, -F.col("start"), -F.col("kept_row")))
    passages = runs.groupBy("row", "passage").agg(F.min("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), longest.alias("kept"))
    passages = stage(passages.filter(F.col("end") - F.col("start") >= min_words), "repeated-passages")

    groups = connected_components(passages.select("row", "kept.kept_row").distinct(), "row", "kept_row").toDF("row", "group_id")
    return passages.join(groups, "row").select(
        "doc_id", (F.col("start") + 1).alias("first_word"), (F.col("end") - F.col("start")).alias("n_words"),
        "kept.kept_doc_id", (F.greatest(F.col("start") + F.col("kept.shift"), F.lit(0)) + 1).alias("kept_first_word"), "group_id",
    )
