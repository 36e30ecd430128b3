"""Periodic runs against all pairs of start and period, on made-up words."""

import random

from balancete.llm.periodic_runs import document_runs, periodic_runs, runs_by_squares


def maximal_runs(words, periods, least):
    """(start, length, period) by trying every period from every word."""
    found = []
    for q in range(1, len(words) // periods + 1):
        for a in range(len(words) - q):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            length = b - a + q
            extends = a and words[a - 1] == words[a + q - 1]
            smaller = any(all(words[i] == words[i + d] for i in range(a, a + length - d)) for d in range(1, q))
            if length >= max(least, periods * q) and not extends and not smaller:
                found.append((a, length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = [rng.choice("ab" * 2 + "cde"[: rng.randrange(4)]) for _ in range(rng.randrange(70))]
    if words and rng.random() < 0.6:
        a, p = rng.randrange(len(words)), rng.randint(1, 9)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_runs_are_those_of_all_starts_and_periods():
    rng = random.Random(5)
    for _ in range(1_500):
        words = made_up(rng)
        assert periodic_runs(words) == maximal_runs(words, 4, 6)
        codes = [ord(w) for w in words]
        assert sorted((a, n, p) for (a, p), n in runs_by_squares(codes).items()) == sorted(maximal_runs(words, 2, 2))


def test_long_texts():
    rng = random.Random(6)
    plain = [str(rng.randrange(3_000)) for _ in range(20_000)]
    assert periodic_runs(plain) == []
    block = plain[:700]
    assert periodic_runs(plain[700:5_000] + block * 5 + plain[5_000:9_000]) == [(4_300, 3_500, 700)]
    assert periodic_runs(["x"] * 50_000) == [(0, 50_000, 1)]


def test_documents_with_odd_rows(spark):
    rows = [
        (1, "So it goes on. " + "na na  hey\n" * 5 + "goodbye", "a"),
        (2, "x x x x x x then a b a b a b a b", "a"),
        (3, "x x x x x", "a"), (4, None, "a"), (5, "", "a"), (6, " \n\t", "a"), (None, "x x x x x x", "a"), (1, "again", "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = document_runs(docs)
    assert out.columns == ["doc_id", "n_runs", "start", "length", "period", "runs", "collapsed"]
    found = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.collapsed) for r in out.collect()}
    assert found == {
        (1, 1, 4, 15, 3, "So it goes on. na na hey goodbye"),
        (2, 2, 0, 6, 1, "x then a b"),
        (3, 0, None, None, None, "x x x x x"), (4, 0, None, None, None, ""), (5, 0, None, None, None, ""), (6, 0, None, None, None, ""),
        (None, 1, 0, 6, 1, "x"), (1, 0, None, None, None, "again"),
    }
    second = next(r.runs for r in out.collect() if r.doc_id == 2)
    assert [tuple(r) for r in second] == [(0, 6, 1), (7, 8, 2)]
    assert document_runs(docs.limit(0)).collect() == []
