"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are searched by the general pigeonhole principle: the 64 bits are
dealt to partitions, each with a threshold t of its own, -1 meaning that it is
not searched. If the thresholds plus one add up to the greatest distance plus
one, two fingerprints within that distance agree up to t bits in at least one
partition. Bits that tend to be equal together share a partition, and the
thresholds are those with the least estimated work, so that partitions crowded
with equal values are searched less than selective ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.components import connected_components
from balancete.operators.joins import bounded_broadcast
from balancete.session import stage

BITS = 64
# Groups of more fingerprints than this are compared in tiles of about this size.
TILE_ROWS = 4_096
# Cost of shuffling one key, in comparisons of two fingerprints.
KEY_COST = 50


def simhash(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included; 0 if it has no words.

    Words are what white space of ASCII separates, with A to Z in lower case.
    A text of fewer words than a shingle counts as one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    hashes = np.fromiter((digest(joined[a : b - 1], seed) for a, b in zip(starts, last)), np.uint64, len(last))
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _hashed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The fingerprint (bits) of each text beside the first column of ``docs``; a NULL text counts as empty."""
    name, kind = docs.dtypes[0]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t.as_py() or "", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=[name, "bits"])

    return docs.select(name, F.col("text").cast("string")).mapInArrow(hashed, f"{name} {kind}, bits long")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) for every row; a NULL text counts as empty."""
    return _hashed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words)


def _bit_counts(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints have both of two bits set, for all pairs of bits; and how many there are."""

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(values)
        cells = np.append(total.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"])

    cells = prints.select("bits").mapInArrow(gram, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        flat[cell] = n
    return flat[:-1].reshape(BITS, BITS), int(flat[-1])


def correlated_partitions(both: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Deal the bits to partitions of equal size, each grown around the bits most correlated with it."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, found = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [max(free, key=lambda b: (related[b, free].max(), -b))]
        while len(part) < size:
            rest = [b for b in free if b not in part]
            part.append(max(rest, key=lambda b: (related[b, part].mean(), -b)))
        free = [b for b in free if b not in part]
        found.append(sorted(part))
    return found


def _pairs_within(histogram: np.ndarray, width: int, most: int) -> list[float]:
    """Pairs of rows whose values differ in at most 0, 1, ... ``most`` of ``width`` bits."""
    values, total, found = np.arange(len(histogram)), 0.0, []
    for distance in range(most + 1):
        for flipped in combinations(range(width), distance):
            total += float(histogram @ histogram[values ^ sum(1 << b for b in flipped)])
        found.append(total / 2)
    return found


def allocate_thresholds(costs: list[list[float]], max_distance: int) -> list[int]:
    """Thresholds from -1 up, one for each partition, of the least total cost that still find every pair.

    ``costs[i][t]`` is the cost of searching partition i with threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t in range(-1, min(len(cost), max_distance + 1 - used)):
                value = (total + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t + 1 not in following or value < following[used + t + 1]:
                    following[used + t + 1] = value
        best = following
    return best[max_distance + 1][1]


def search_masks(prints: DataFrame, max_distance: int, parts: int = 4) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_distance`` agree on at least one.

    Bit counts and value histograms cover all fingerprints; what reaches the
    driver has at most 4,097 and ``parts`` times 65,536 rows.
    """
    both, rows = _bit_counts(prints)
    groups = correlated_partitions(both, rows, parts)
    # wide partitions are estimated from their first 16 bits
    folded = [F.array([sum((F.shiftrightunsigned("bits", b).bitwiseAND(F.lit(1)) * (1 << k) for k, b in enumerate(g[:16])), F.lit(0)).cast("int")]) for g in groups]
    counts = prints.select(F.posexplode(F.concat(*folded)).alias("part", "value")).groupBy("part", "value").count().toArrow()
    costs = []
    for k, group in enumerate(groups):
        mine = counts.filter(pc.equal(counts["part"], k))
        histogram = np.zeros(1 << min(len(group), 16))
        histogram[mine["value"].to_numpy()] = mine["count"].to_numpy()
        pairs = _pairs_within(histogram, min(len(group), 16), min(max_distance, 2))
        costs.append([p / 2 ** (len(group) - min(len(group), 16)) + KEY_COST * rows * comb(len(group), t) for t, p in enumerate(pairs)])
    thresholds = allocate_thresholds(costs, max_distance)
    return [sum(1 << b for b in group if b not in wiped) for group, t in zip(groups, thresholds) if t >= 0 for wiped in combinations(group, t)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _linking_pairs(group: np.ndarray, bits: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Rows of equal group within the distance, as few pairs as connect all that are; group is sorted."""
    root, found = np.arange(len(group)), []
    first = np.arange(len(group) - 1)
    step = 0
    while len(first):
        step += 1
        first = first[first < len(group) - step]
        first = first[group[first] == group[first + step]]
        near = first[np.bitwise_count(bits[first] ^ bits[first + step]) <= max_distance]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((i, i + step))
        if len(near):
            while (higher := root[root] != root).any():
                root[higher] = root[root[higher]]
    return found


def near_links(prints: DataFrame, max_distance: int, parts: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits, directly or through others.

    ``prints`` has one row for each distinct fingerprint: an id and its bits.
    Fingerprints that agree on a mask are compared in memory, and only links
    that join two groups leave the task. Crowded masks are split into tiles, so
    that every pair still meets in one of them.
    """
    masks = search_masks(prints, max_distance, parts)
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(_signed(m)))) for k, m in enumerate(masks)))
    keyed = prints.select("id", "bits", F.explode(keys).alias("key"))
    crowded = keyed.groupBy("key").count().filter(F.col("count") > TILE_ROWS).select("key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int")
    other = F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = (
        keyed.join(bounded_broadcast(stage(crowded, "crowded-masks")), "key", "left")
        .select("id", "bits", "key", tile.alias("tile"), other.alias("other"))
        .select("id", "bits", F.when(F.col("tile").isNull(), F.col("key")).otherwise(F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other"))).alias("key"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in _then_none(batches):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            key, ids, bits = held
            # the last key may go on in the next batch
            full = len(key) if batch is None else int(np.searchsorted(key, key[-1])) if len(key) else 0
            pairs = _linking_pairs(key[:full], bits[:full].view(np.uint64), max_distance)
            held = [h[full:] for h in held]
            a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return tiled.select("key", "id", "bits").repartition("key").sortWithinPartitions("key", "bits").mapInArrow(link, "a long, b long")


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_groups(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(bits, group) for every distinct fingerprint: those connected by fingerprints within the distance share a group."""
    distinct = stage(prints.select(F.col("bits").alias("id"), "bits").distinct(), "distinct-fingerprints")
    components = connected_components(near_links(distinct, max_distance))
    return distinct.join(components, "id", "left").select("bits", F.coalesce("component", "id").alias("group"))


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, bits, component_id) for every row: documents connected by fingerprints within the distance.

    component_id is the smallest doc_id of the group, the document's own if it
    has no near copy. Documents with equal fingerprints are searched as one.
    Rows without a doc_id link with nothing and have a NULL component. Repeated
    rows are returned as they come, and columns other than doc_id and text are
    not read.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    known = prints.filter(F.col("doc_id").isNotNull()).groupBy("bits").agg(F.min("doc_id").alias("least"))
    groups = stage(fingerprint_groups(known, max_distance).join(known, "bits"), "fingerprint-groups")
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    joined = prints.join(groups.join(least, "group").select("bits", "component_id"), "bits", "left")
    return joined.select("doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Documents are told apart by doc_id and text, so that different texts under
    one doc_id each stand for themselves; of equal rows one stays. All columns
    stay, and so do rows without a doc_id.
    """
    text_hash = lambda df: F.xxhash64(df["text"].cast("string"))
    keyed = docs.filter(F.col("doc_id").isNotNull()).select(F.struct(F.col("doc_id").cast("long").alias("id"), text_hash(docs).alias("hash")).alias("doc"), "text")
    prints = stage(_hashed(keyed, shingle_words), "fingerprints")
    groups = stage(prints.join(fingerprint_groups(prints, max_distance), "bits").select("doc", "group"), "simhash-groups")
    stays = groups.groupBy("group").agg(F.min("doc").alias("first"))
    removed = groups.join(stays, "group").filter("doc != first").select(F.col("doc.id").alias("_id"), F.col("doc.hash").alias("_hash")).distinct()
    gone = bounded_broadcast(stage(removed, "near-duplicates"))
    kept = docs.join(gone, (docs["doc_id"] == gone["_id"]) & (text_hash(docs) == gone["_hash"]), "left_anti")
    repeated = stage(groups.join(stays, F.col("doc") == F.col("first"), "left_semi").groupBy("doc").count().filter("count > 1").select("doc.*").toDF("_id", "_hash"), "repeated-documents")
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated)
    again = (kept["doc_id"] == repeated["_id"]) & (text_hash(kept) == repeated["_hash"])
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
