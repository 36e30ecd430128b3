"""Repeated passages against a comparison of all documents, on made-up words."""

import random

import pytest

from balancete.llm import passages as ps

COLUMNS = "doc_id long, text string, key string, row int"


def covered(docs, min_words):
    """{doc: words that lie in an equal run of so many words in an earlier document}"""
    found, seen = {}, set()
    for d, words in sorted(docs.items()):
        own = [tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        found[d] = {i + k for i, run in enumerate(own) if run in seen for k in range(min_words)}
        seen |= set(own)
    return found


def told(rows):
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, set()).update(range(r.first_word - 1, r.first_word - 1 + r.n_words))
    return found


def new(rng, n):
    return [f"u{rng.randrange(10**9)}" for _ in range(n)]


def test_unchanged_words_cover_all_similar_passages():
    for n in range(50, 400):
        changed = 0
        while (n - 4 - 5 * (changed + 1)) / (n - 4 + 5 * (changed + 1)) >= 0.8:
            changed += 1
        assert -(-(n - changed) // (changed + 1)) >= ps.unchanged_words(50, 0.8)


def test_equal_passages_anywhere(spark):
    rng = random.Random(6)
    base = [new(rng, rng.randrange(50, 130)) for _ in range(12)]
    docs = {d: new(rng, 15) + passage + new(rng, 40) for d, passage in enumerate(base)}
    for d in range(len(base), 130):
        parts = [new(rng, rng.randrange(10, 60)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(base)
            at = rng.randrange(len(passage) - 20)
            parts += [passage[: rng.choice([45, 49, 50, 51, 200])], new(rng, 12), passage[at : at + 20]]
        rng.shuffle(parts)
        docs[d] = [w for p in parts for w in p]
    rows = [(d, "".join(w + rng.choice([" ", "\n", "  \t"]) for w in words).title(), "x", 1) for d, words in docs.items()]
    out = ps.repeated_passages(spark.createDataFrame([*rows, rows[3]], COLUMNS)).collect()
    found, expected = told(out), covered(docs, 50)
    for d in docs:
        assert expected[d] <= found.get(d, set()), d
    for r in out:
        assert r.n_words >= 50 and (r.kept_doc_id, r.kept_first_word) < (r.doc_id, r.first_word)
        words, first = docs[r.doc_id][r.first_word - 1 :][: r.n_words], docs[r.kept_doc_id]
        assert sum(w in first for w in words) >= 0.5 * len(words)
    assert not any(found[d] for d in found if not expected[d] and len(set(docs[d]) & {w for b in base for w in b}) < 50)


@pytest.mark.parametrize("change", ["replace", "drop", "add"])
def test_changed_words(spark, change):
    rng = random.Random(8)
    passages = {d: new(rng, n) for d, n in enumerate([50, 55, 64, 96, 100, 150])}
    rows = []
    for d, words in passages.items():
        rows.append((d, " ".join(new(rng, 30) + words + new(rng, 30)), "x", 1))
        for k in range(1, 6):
            other, at = list(words), rng.randrange(len(words) // 3, len(words) // 2)
            other[at : at + (change != "add")] = [] if change == "drop" else ["changed"]
            rows.append((10 * d + 100 + k, " ".join(new(rng, 40) + other + new(rng, 9)), "x", 1))
    out = ps.repeated_passages(spark.createDataFrame(rows, COLUMNS)).collect()
    whole = {r.doc_id: r for r in out if r.n_words >= len(passages[(r.doc_id - 100) // 10]) - 2}
    wanted = {r[0] for r in rows if r[0] >= 100 and (change != "drop" or (r[0] - 100) // 10)}
    assert wanted <= whole.keys()
    for d in wanted:
        r = whole[d]
        family = (d - 100) // 10
        assert r.first_word == 41 and (r.kept_doc_id, r.kept_first_word) in {(family, 31), *((k, 41) for k in range(10 * family + 101, d))}


def test_odd_rows(spark):
    rng = random.Random(3)
    text, other = " ".join(new(rng, 60)), " ".join(new(rng, 60))
    rows = [(None, text), (4, text), (4, text), (4, text.upper() + " more"), (5, f"{other} {other}"), (6, "x " * 9_000), (7, "x " * 9_000), (8, None), (9, ""), (10, "a few words")]
    out = ps.repeated_passages(spark.createDataFrame([(d, t, "x", 1) for d, t in rows], COLUMNS)).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.kept_doc_id) for r in out if r.doc_id not in (6, 7)) == [(4, 1, 60, None), (4, 1, 60, None), (5, 61, 60, 5)]
    groups = {r.doc_id: r.group_id for r in out}
    assert groups[4] != groups[5]
    assert ps.repeated_passages(spark.createDataFrame([], COLUMNS)).collect() == []
