"""Nearest neighbours against all inner products."""

import numpy as np

from balancete.llm import nearest


def exact(rows, queries, count):
    """{query: [(vec_id, score)]} over all pairs of different ids."""
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = {}
    for i, v in queries:
        scores = matrix @ np.array(v)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:count]
        found[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def made_up(rng, n, size=24):
    base = rng.normal(size=(40, size))
    return [(i, (rng.uniform(0.3, 3) * (base[rng.integers(40)] + 0.4 * rng.normal(size=size))).tolist()) for i in range(n)]


def by_query(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    return found


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_VECTORS", 50)
    monkeypatch.setattr(nearest, "TILE_QUERIES", 20)
    rng = np.random.default_rng(2)
    rows = made_up(rng, 3_000)
    rows += [(5_000 + i, rows[7][1]) for i in range(300)]  # one very common vector
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, list int")
    out = by_query(nearest.nearest_vectors(df, df.filter("vec_id % 20 = 0"), count=10))
    true = exact(rows, [r for r in rows if r[0] % 20 == 0], 10)
    assert out.keys() == true.keys()
    hits = 0
    vectors = dict(rows)
    for q, found in out.items():
        assert [r.rank for r in found] == list(range(1, 11)) and q not in {r.vec_id for r in found}
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        assert all(abs(r.score - np.dot(vectors[q], vectors[r.vec_id])) < 1e-9 for r in found)
        hits += len({r.vec_id for r in found} & {i for i, _ in true[q]})
    assert hits >= 0.93 * 10 * len(true)


def test_scan_abandons_most_vectors_but_hardly_a_neighbour():
    rng = np.random.default_rng(4)
    rows, queries = rng.normal(size=(5_000, 96)), rng.normal(size=(50, 96))
    lists = nearest.Lists(rows, (rows**2).sum(axis=1).max(), 4)
    scores = queries @ rows.T
    least = np.sort(scores, axis=1)[:, -20]
    q, v = nearest.scan(lists, rows, queries, least)
    kept = np.zeros(scores.shape, bool)
    kept[q, v] = True
    near = scores >= least[:, None]
    assert kept[near].mean() > 0.97 and not kept[~near].any()


def test_odd_rows_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.5, 1.0]), (3, [2.0]), (20, [0.0, 1.0]), (20, [0.0, 1.0]),
        (4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (None, [9.0, 9.0]), (40, None),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = nearest.nearest_vectors(df, df.filter("vec_id % 20 = 0"), count=20)
    found = {q: [(r.vec_id, r.score) for r in rs] for q, rs in by_query(out).items()}
    assert found == {0: [(1, 2.0), (3, 2.0), (2, 0.5), (20, 0.0)], 20: [(2, 1.0), (0, 0.0), (1, 0.0), (3, 0.0)]}
    assert out.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert nearest.nearest_vectors(df.limit(0), df).collect() == [] == nearest.nearest_vectors(df, df.limit(0)).collect()
