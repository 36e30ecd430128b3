"""Embedding links against the cosines of all pairs."""

import numpy as np

from balancete.llm import embeddings as em


def test_embeddings(spark, monkeypatch):
    monkeypatch.setattr(em, "TILE_ROWS", 40)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [base[rng.integers(60)] + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.3]) for _ in range(500)]
    rows = np.array(rows + [rows[0]] * 90)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    data = [(i, r.tolist(), "x") for i, r in enumerate(rows)]
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] * 16, "x"), (904, [float("inf")] * 16, "x"), (905, [], "x"), (None, rows[0].tolist(), "x")]
    df = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, home string")
    out = {r["vec_id"]: r for r in em.embedding_duplicates(df, codewords=6).collect()}
    assert len(out) == len(data) + len(odd)
    found, true = sum(out[i]["n_links"] for i, _, _ in data), near.sum()
    assert 0.95 * true <= found <= true
    assert all(out[i]["n_links"] <= near[i].sum() for i, _, _ in data)
    for i in range(900, 906):
        assert tuple(out[i]) == (i, 0, i, True)
    assert tuple(out[None]) == (None, 0, None, None)
    every = {r["vec_id"]: r for r in em.embedding_duplicates(df, codewords=6, least_cells=36).collect()}
    label = np.arange(len(rows))
    for _ in range(len(rows)):
        label = np.minimum(label, np.where(near, label, len(rows)).min(axis=1))
    for i, _, _ in data:
        assert tuple(every[i]) == (i, near[i].sum(), label[i], label[i] == i)
    assert em.embedding_duplicates(df.limit(0)).count() == 0


def test_rare_pairs_are_found(spark):
    """One pair at a cosine just above the bound for every ten vectors that have no neighbour."""
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(4400, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rng.normal(size=(400, 32))
    aside -= (aside * rows[:400]).sum(axis=1, keepdims=True) * rows[:400]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.901, 0.93, size=(400, 1))
    rows[4000:] = cosine * rows[:400] + np.sqrt(1 - cosine**2) * aside
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["component_id"] for r in em.embedding_duplicates(df).collect()}
    assert sum(found[4000 + i] == i for i in range(400)) >= 388
