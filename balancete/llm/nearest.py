"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

One more dimension gives all vectors the same length; the nearest by distance are
then those with the largest inner product. Vectors lie in lists around centres, and
a query looks through the lists whose centres are nearest. Within a list vectors
are turned by a random rotation, which spreads distance evenly over the dimensions,
and scanned in blocks of columns. After each block a hypothesis test compares the
partial distance with that of the worst neighbour found so far: a vector that is
almost surely further away is abandoned. How many lists are looked through is set
so that a sample of queries finds its true neighbours with the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.session import stage

# Dimensions that are scanned between two tests.
BLOCK = 16
# Deviation that the test allows for; the share of neighbours wrongly abandoned falls quickly with it.
CAUTION = 2.1
# A list is scanned in tiles of about so many vectors and queries.
TILE_VECTORS, TILE_QUERIES = 4_000, 2_000


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.zeros((len(column), size))
    for i, vector in enumerate(column.to_numpy(zero_copy_only=False)):
        rows[i, : len(vector)] = vector
    return rows


def _centres(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        own = _nearest(points, centres, 1)[:, 0]
        sizes, sums = np.bincount(own, minlength=len(centres)), np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The so many nearest centres of each point, nearest first."""
    found = []
    for part in np.array_split(points, len(points) // 1_024 + 1):
        far = (centres**2).sum(axis=1) - 2 * part @ centres.T
        found.append(far.argmin(axis=1)[:, None] if count == 1 else np.argsort(far, axis=1, kind="stable")[:, :count])
    return np.concatenate(found).astype(np.int32)


class Lists:
    """Centres of the lists, and how vectors and queries are placed among them."""

    def __init__(self, sample: np.ndarray, longest: float, count: int):
        self.size, self.longest = sample.shape[1], longest
        self.rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(self.size + 1, self.size + 1)))[0]
        self.centres = _centres(self.level(sample), count)

    def level(self, rows: np.ndarray) -> np.ndarray:
        """Vectors with one more dimension, in which all are as long as the longest."""
        rest = np.sqrt(np.maximum(self.longest - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    def own(self, rows: np.ndarray) -> np.ndarray:
        return _nearest(self.level(rows), self.centres, 1)[:, 0]

    def order(self, queries: np.ndarray, count: int) -> np.ndarray:
        return _nearest(np.column_stack([queries, np.zeros(len(queries))]), self.centres, count)


def _first(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of each group's best entries: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, groups))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < count]


def scan(lists: Lists, vectors: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions of pairs that are not abandoned; ``least`` is the score each query asks for."""
    turned, asked = lists.level(vectors) @ lists.rotation, np.column_stack([queries, np.zeros(len(queries))]) @ lists.rotation
    limit = lists.longest + (queries**2).sum(axis=1) - 2 * least  # squared distance of the worst neighbour so far
    size = turned.shape[1]
    blocks = [(turned[:, a : a + BLOCK], asked[:, a : a + BLOCK]) for a in range(0, size, BLOCK)]
    x, y = blocks[0]
    partial = (y**2).sum(axis=1)[:, None] + (x**2).sum(axis=1) - 2 * y @ x.T
    seen, q, v = x.shape[1], None, None
    for x, y in [*blocks[1:], (None, None)]:
        # what a vector as far away as the limit may have shown of its distance by now
        allowed = limit * seen / size * (1 + CAUTION / np.sqrt(seen) * (seen < size)) ** 2 + 1e-9 * lists.longest
        if q is None:
            q, v = np.nonzero(partial <= allowed[:, None])
            partial = partial[q, v]
        else:
            near = partial <= allowed[q]
            q, v, partial = q[near], v[near], partial[near]
        if x is not None:
            for a in range(0, len(q), 500_000):
                part = slice(a, a + 500_000)
                partial[part] += ((y[q[part]] - x[v[part]]) ** 2).sum(axis=1)
            seen += x.shape[1]
    return q, v


def _search(lists: Lists, count: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        """The best neighbours of each query among these vectors."""
        found = []
        if vectors.num_rows and queries.num_rows:
            rows, asked = (_matrix(t.column("vector"), lists.size) for t in (vectors, queries))
            ids, own, least = vectors.column("ids").combine_chunks(), queries.column("query_id").to_numpy(), queries.column("least").to_numpy()
            starts, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            smallest = flat[starts[:-1]]
            for part in np.array_split(np.arange(len(asked)), len(asked) // 256 + 1):
                q, v = scan(lists, rows, asked[part], least[part])
                score = np.einsum("ij,ij->i", asked[part][q], rows[v])
                kept = _first(q, score, smallest[v], count + 1)  # one of them may be the query itself
                q, v, score = q[kept], v[kept], score[kept]
                copies = starts[v + 1] - starts[v]
                at = np.repeat(starts[v] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                q, score, near = np.repeat(q, copies), np.repeat(score, copies), flat[at]
                other = own[part][q] != near
                q, score, near = q[other], score[other], near[other]
                kept = _first(q, score, near, count)
                found.append((own[part][q[kept]], near[kept], score[kept]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def lists_for_recall(placed: DataFrame, lists: Lists, queries: np.ndarray, count: int, recall: float) -> int:
    """How many lists the queries must look through to meet this share of their true neighbours."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for batch in batches:
            if batch.num_rows:
                scores = queries @ _matrix(batch.column(0), lists.size).T
                top = np.argsort(-scores, axis=1)[:, :count]
                new = [np.repeat(np.arange(len(queries)), top.shape[1]), np.take_along_axis(scores, top, 1).ravel(), batch.column(1).to_numpy()[top].ravel()]
                best = [np.concatenate(c) for c in zip(best, new)]
                kept = _first(*best, count)
                best = [c[kept] for c in best]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["query_id", "score", "vec_id"])

    near = _best(placed.select("vector", F.col("list").cast("long")).mapInArrow(exact, "query_id long, score double, vec_id long"), count)
    pairs = near.select("query_id", "vec_id").toArrow()
    place = np.argsort(lists.order(queries, len(lists.centres)), axis=1)
    needed = np.sort(place[pairs.column(0).to_numpy(), pairs.column(1).to_numpy()])
    return int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1]) + 1


def usable(vector: Column) -> Column:
    """Whether a vector holds numbers only, and not just zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.97,
    fit_rows: int = 50_000,
    test_queries: int = 200,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the vectors with the largest inner products with each query.

    Both tables have vec_id and embedding. A query's neighbours are the rows of
    ``vectors`` with another vec_id, best first, equal scores by vec_id; all of
    them if there are no more than ``count``. Scores are taken in double
    precision on the vectors as they are. Rows without vec_id, and vectors that
    are NULL, zero or hold NULL or non-finite components take no part. Shorter
    vectors count as filled up with zeros. Equal rows count once; of several
    query rows with one vec_id the least vector is asked for. Other columns are
    not read.

    The centres are fitted on at most ``fit_rows`` vectors, and the number of
    lists to look through on at most ``test_queries`` queries, compared with all
    vectors; all vectors are indexed. Equal vectors are scanned as one, with
    as many of their ids as can be needed.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    known = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    asked = queries.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).groupBy(F.col("vec_id").cast("long").alias("query_id")).agg(F.min("embedding").alias("vector"))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    few = known.distinct().withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= count + 1)
    distinct = stage(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    asked = stage(asked, "query-vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    total, size, longest = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(length)).first()
    width = asked.agg(F.max(F.size("vector"))).first()[0]
    if not total or not width:
        return vectors.sparkSession.createDataFrame([], schema)

    sample = distinct.orderBy(F.xxhash64("vector")).limit(fit_rows).select("vector").toArrow()
    lists = Lists(_matrix(sample.column(0), max(size, width)), longest, min(int(total**0.5) + 1, fit_rows // 16))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = lists.own(_matrix(batch.column(0), lists.size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], names=["vector", "ids", "list"])

    kind = dict(distinct.dtypes)["vector"]
    placed = stage(distinct.mapInArrow(place, f"vector {kind}, ids array<long>, list int"), "vector-lists")
    tests = asked.orderBy(F.xxhash64("query_id"), "query_id").limit(test_queries).select("vector").toArrow()
    visits = lists_for_recall(placed, lists, _matrix(tests.column(0), lists.size), count, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = lists.order(_matrix(batch.column(1), lists.size), visits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order), pa.list_(pa.int32()))], names=["query_id", "vector", "lists"])

    ways = stage(asked.mapInArrow(visit, f"query_id long, vector {dict(asked.dtypes)['vector']}, lists array<int>"), "query-lists")
    sizes = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TILE_VECTORS).cast("int").alias("tiles"))

    def looked_through(visitors: DataFrame) -> DataFrame:
        """Neighbours that ``visitors`` (query_id, vector, list, least) find in their lists."""
        askers = visitors.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TILE_QUERIES).cast("int").alias("ask_tiles"))
        tiles = F.broadcast(sizes.join(askers, "list"))  # at most one row for each list
        one = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        scanned = placed.join(tiles, "list").select("list", "vector", "ids", one("vector", "tiles").alias("a"), every("ask_tiles").alias("b"))
        asking = visitors.join(tiles, "list").select("list", "query_id", "vector", "least", one("query_id", "ask_tiles").alias("b"), every("tiles").alias("a"))
        both = scanned.groupBy("list", "a", "b").cogroup(asking.groupBy("list", "a", "b"))
        return _best(both.applyInArrow(_search(lists, count), "query_id long, vec_id long, score double"), count)

    first = ways.select("query_id", "vector", F.get("lists", F.lit(0)).alias("list"), F.lit(float("-inf")).alias("least"))
    first = stage(looked_through(first), "first-neighbours")
    worst = first.filter(F.col("rank") == count).select("query_id", F.col("score").alias("worst"))
    rest = ways.join(worst, "query_id", "left").select("query_id", "vector", F.explode(F.slice("lists", 2, visits)).alias("list"), F.coalesce("worst", F.lit(float("-inf"))).alias("least"))
    found = first.drop("rank").unionByName(looked_through(rest).drop("rank"))
    return _best(found, count).select("query_id", "rank", "vec_id", "score")
