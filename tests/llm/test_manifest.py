"""Manifests against trees built by hand, row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from balancete.llm.manifest import checked_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank long"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """All levels of a tree, the leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([h(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return levels


def beside(levels, i):
    return [(level[i >> k ^ 1] if i >> k ^ 1 < len(level) else "", bool(i >> k & 1)) for k, level in enumerate(levels[:-1])]


def by_hand(rows):
    """{(doc_id, leaf): (leaf, subroot, root, proof)} over all rows."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        mine = sorted(((r[0] is not None, r[0] or 0, leaf(r[:5])) for r in rows if r[2] == lang))
        trees.append((mine, grow([m[2] for m in mine])))
    top = grow([levels[-1][0] for _, levels in trees])
    found = []
    for t, (mine, levels) in enumerate(trees):
        for i, (known, doc_id, digest) in enumerate(mine):
            found.append((doc_id if known else None, digest, levels[-1][0], top[-1][0], tuple(beside(levels, i) + beside(top, t))))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 33, None: 1}, {"pt": 1_100, "en": 64, "": 5, None: 32, "é": 7}])
def test_every_proof_is_the_one_built_by_hand(spark, sizes):
    rows = [(i, f"s{i % 3}" if i % 5 else None, lang, i if i % 7 else None, f"ação {i} " * (i % 4) if i % 6 else None, "x", 1) for lang, n in sizes.items() for i in range(n)]
    rows += [rows[0]] * 3 + [(None, "s", "en", 1, "no id", "x", 1)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    out = checked_rows(docs, received={"n_chars": changed}).collect()
    key = lambda r: (r[0] is not None, *r[:2], r[4]) if r[0] is not None else (False, 0, r[1], r[4])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in out), key=key) == sorted(by_hand(rows), key=key)
    whole = {leaf(r[:5]): r for r in rows}
    for r in out:
        doc = whole[r.leaf]
        assert r.verified == (doc[0] is None or doc[0] % 3 != 0 or doc[3] is None)
        assert r.verified == (r.folded_root == r.root)


def test_rows_changed_in_transit_lead_to_another_root(spark):
    rows = [(i, "s", "en", i, "t", "x", 1) for i in range(5)]
    out = {r.doc_id: r for r in checked_rows(spark.createDataFrame(rows, SCHEMA), received={"text": F.lit("u")}).collect()}
    node = leaf([4, "s", "en", 4, "u"])
    for _ in range(2):
        node = h(node)
    assert out[4].folded_root == h(out[4].proof[-1].beside, node) and not any(r.verified for r in out.values())


def test_no_rows(spark):
    assert checked_rows(spark.createDataFrame([], SCHEMA)).collect() == []
