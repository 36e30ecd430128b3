"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has a codebook of its own, and a vector lies in the cell
of its two nearest codewords. Cells of the product grid are visited from the
nearest on, by the sum of both distances; how many are visited is set so that a
sample of vectors finds its true neighbours with the wanted recall. Every pair
that meets in a cell is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.components import connected_components
from balancete.session import stage

# Cells with more vectors than this are compared in tiles of about this size.
TILE_ROWS = 2_000


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means; fewer than ``size`` if there are fewer points."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class MultiIndex:
    """Two codebooks and the order in which a vector's cells are visited."""

    def __init__(self, sample: np.ndarray, size: int):
        self.half = (sample.shape[1] + 1) // 2
        self.books = [fit_codebook(sample[:, : self.half], size), fit_codebook(sample[:, self.half :], size)]

    def visit(self, rows: np.ndarray, cells: int) -> np.ndarray:
        """The first so many cells of each row, nearest first."""
        left, right = _distances(rows[:, : self.half], self.books[0]), _distances(rows[:, self.half :], self.books[1])
        cells = min(cells, left.shape[1] * right.shape[1])
        # the n nearest cells lie within the n nearest codewords of either half
        a, b = np.argsort(left, axis=1, kind="stable")[:, :cells], np.argsort(right, axis=1, kind="stable")[:, :cells]
        total = np.take_along_axis(left, a, 1)[:, :, None] + np.take_along_axis(right, b, 1)[:, None, :]
        order = np.argsort(total.reshape(len(rows), -1), axis=1, kind="stable")[:, :cells]
        first, second = np.take_along_axis(a, order // b.shape[1], 1), np.take_along_axis(b, order % b.shape[1], 1)
        return first * right.shape[1] + second

    @property
    def cells(self) -> int:
        return len(self.books[0]) * len(self.books[1])


def _within(counts: np.ndarray, recall: float) -> int:
    """How many cells hold this share of the neighbours counted by the rank of their cell."""
    seen = np.cumsum(counts)
    return int(np.searchsorted(seen, recall * seen[-1])) + 1 if len(seen) and seen[-1] else 0


def cells_for_border(index: MultiIndex, queries: np.ndarray, cosine: float, recall: float) -> int:
    """Cells to visit so that made-up vectors at exactly this cosine from the queries are found with this recall.

    They stand in for real neighbours where those are rare. A pair is found if
    either vector visits the other's cell.
    """
    aside = np.random.default_rng(0).normal(size=queries.shape)
    aside -= (aside * queries).sum(axis=1, keepdims=True) * queries
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    orders = [index.visit(rows, index.cells) for rows in (queries, cosine * queries + np.sqrt(1 - cosine**2) * aside)]
    ranks = [(order == other[:, :1]).argmax(axis=1) for order, other in zip(orders, orders[::-1])]
    return _within(np.bincount(np.minimum(*ranks)), recall)


def cells_for_neighbours(vectors: DataFrame, index: MultiIndex, ids: np.ndarray, queries: np.ndarray, cosine: float, recall: float) -> int:
    """Cells to visit so that the queries find this share of their true neighbours among all ``vectors``; 0 if they have none."""
    rank = np.argsort(index.visit(queries, index.cells), axis=1)

    def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(index.cells, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _unit(batch.column(1))
                home = index.visit(rows, 1)[:, 0]
                near = (queries @ rows.T >= cosine) & (ids[:, None] != batch.column(0).to_numpy())
                q, r = np.nonzero(near)
                counts += np.bincount(rank[q, home[r]], minlength=index.cells)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["rank", "n"])

    counts = np.zeros(index.cells, dtype=np.int64)
    for place, n in vectors.select("id", "vector").mapInArrow(ranks, "rank long, n long").groupBy("rank").agg(F.sum("n")).collect():
        counts[place] = n
    return _within(counts, recall)


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of a cell's own vectors with its visitors: how many each gains, and a label that connects them."""
        own = np.array(table.column("own").to_pylist(), dtype=bool)
        ids, weight = table.column("id").to_numpy(), table.column("n").to_numpy()
        home, cell = table.column("home").to_numpy(), table.column("cell")[0].as_py()
        rows, visited = _unit(table.column("vector").combine_chunks()), np.stack(table.column("cells").to_numpy())
        m, p = np.flatnonzero(own), np.flatnonzero(~own)
        gained, label = np.zeros(len(ids), dtype=np.int64), ids.copy()
        links = []
        for part in np.array_split(m, len(m) // 256 + 1):
            i, j = np.nonzero(rows[part] @ rows[p].T >= cosine)
            i, j = part[i], p[j]
            differ = ids[i] != ids[j]
            i, j = i[differ], j[differ]
            links.append(np.stack([i, j]))
            # a pair that also meets in the visitor's cell counts in the smaller of the two
            for k in range(0, len(i), 100_000):
                a, b = i[k : k + 100_000], j[k : k + 100_000]
                same = home[b] == cell
                again = (visited[a] == home[b][:, None]).any(axis=1) & ~same
                once = ~again | (cell < home[b])
                np.add.at(gained, a[once], weight[b[once]])
                np.add.at(gained, b[once & ~same], weight[a[once & ~same]])
        i, j = np.concatenate(links, axis=1) if links else np.zeros((2, 0), dtype=np.int64)
        while True:
            low = np.minimum(label[i], label[j])
            if (label[i] == low).all() and (label[j] == low).all():
                break
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
        told = np.flatnonzero((gained > 0) | (label != ids))
        return pa.table({"id": ids[told], "gained": gained[told], "label": label[told]})

    return compare


def embedding_duplicates(
    vectors: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.99,
    codewords: int = 48,
    fit_rows: int = 20_000,
    query_rows: int = 256,
    least_cells: int = 8,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``, which has vec_id and embedding.

    n_links counts the other vectors found with at least this cosine; copies
    count one by one. component_id is the smallest vec_id reachable by links, and
    kept marks that vector. Vectors that are NULL, zero, or hold NULL or
    non-finite components link with nothing; so do rows without vec_id, whose
    component_id and kept are NULL. Shorter vectors count as filled up with
    zeros. Other columns are not read.

    Codebooks are fitted on at most ``fit_rows`` vectors, and the number of cells
    to visit on at most ``query_rows`` compared with all others, and with made-up
    neighbours at the least cosine; all vectors are indexed. Equal vectors are
    searched as one.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)), values).alias("vector"))
    groups = stage(rows.filter("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")), "vectors")
    size = groups.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.when(F.col("vec_id").isNotNull(), True).alias("kept"))
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    distinct = groups.select("id", "n", padded.alias("vector"))

    drawn = distinct.orderBy(F.xxhash64("id"), "id").limit(fit_rows).select("id", "vector").toArrow()
    ids, sample = drawn.column("id").to_numpy()[:query_rows], _unit(drawn.column("vector").combine_chunks())
    index, queries = MultiIndex(sample, codewords), sample[:query_rows]
    cells = max(least_cells, cells_for_border(index, queries, cosine, recall), cells_for_neighbours(distinct, index, ids, queries, cosine, recall))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [index.visit(part, cells) for part in np.array_split(_unit(batch.column(2)), batch.num_rows // 512 + 1)]
            found = np.concatenate(found).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0]), pa.array(list(found), pa.list_(pa.int32()))], names=["id", "n", "vector", "home", "cells"])

    kept = stage(distinct.mapInArrow(placed, "id long, n long, vector array<double>, home int, cells array<int>"), "vector-cells")
    owners = kept.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("own_tiles"))
    guests = kept.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("guest_tiles"))
    tiles = F.broadcast(owners.join(guests, "cell"))  # at most one row for each cell of the grid
    mine, every = (lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))), (lambda n: F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["cell", "id", "n", "vector", "home", "cells"]
    own = kept.withColumn("cell", F.col("home")).join(tiles, "cell").select(*columns, F.lit(True).alias("own"), F.explode(mine("own_tiles")).alias("a"), "guest_tiles")
    own = own.select(*columns, "own", "a", F.explode(every("guest_tiles")).alias("b"))
    guest = kept.withColumn("cell", F.explode("cells")).join(tiles, "cell").select(*columns, F.lit(False).alias("own"), F.explode(every("own_tiles")).alias("a"), "guest_tiles")
    guest = guest.select(*columns, "own", "a", F.explode(mine("guest_tiles")).alias("b"))
    links = stage(own.union(guest).groupBy("cell", "a", "b").applyInArrow(_compare(cosine), "id long, gained long, label long"), "vector-links")

    gained = links.groupBy("id").agg(F.sum("gained").alias("gained"))
    components = connected_components(links, "id", "label")
    result = groups.join(gained, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("gained", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    joined = rows.join(result, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
