"""Removed lines against a comparison of all pairs."""

import random

import pytest

from balancete.llm import lines as ls
from balancete.llm.lines import repeated_lines


def edits(a, b):
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    same = a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1 :]
    return 1 if same else 2


def plain(docs, least):
    places = [((d, n), line.strip(" \t\r")) for d, t in sorted(docs.items()) for n, line in enumerate((t or "").split("\n"), 1) if line.strip(" \t\r")]
    first, out = {}, {}
    for place, line in places:
        first.setdefault(line, place)
    for line, place in first.items():  # in the order of their places
        if len(line) >= least:
            near = [p for other, p in first.items() if p < place and p not in out and len(other) >= least and edits(line, other) == 1]
            if near:
                out[place] = (1, min(near))
    for place, line in places:
        if first[line] != place:
            out[place] = (1, out[first[line]][1]) if first[line] in out else (0, first[line])
    return out


@pytest.mark.parametrize("few", [5, 50_000])
def test_lines(spark, monkeypatch, few):
    monkeypatch.setattr(ls, "FEW_ROWS", few)
    rng = random.Random(2)
    pool = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(6, 40))).strip() for _ in range(40)] + ["", "  ", "a" * 30, "a" * 31, "ab" * 12, "ba" * 12]
    docs = {}
    for d in range(60):
        lines = []
        for _ in range(rng.randrange(0, 7)):
            line = rng.choice(pool)
            for _ in range(rng.randrange(0, 3)):
                at = rng.randrange(len(line) + 1)
                line = line[:at] + rng.choice(["", "x", "é"]) + line[at + rng.randrange(0, 2) :]
            lines.append(line + rng.choice(["", " ", "\r"]))
        docs[d] = "\n".join(lines)
    docs |= {100: None, 101: "", 102: "long " * 2000, 103: "long " * 1000 + "l0ng " + "long " * 999}
    df = spark.createDataFrame([(d, t, 1) for d, t in docs.items()], "doc_id long, text string, line_no int")
    out = repeated_lines(df, 10).collect()
    got = {(r["doc_id"], r["line_no"]): (r["edits"], (r["kept_doc_id"], r["kept_line_no"])) for r in out}
    assert len(got) == len(out) and got == plain(docs, 10)
    assert repeated_lines(df.limit(0)).count() == 0


@pytest.mark.parametrize("few", [0, 50_000])
def test_removed_lines_remove_no_others(spark, monkeypatch, few):
    monkeypatch.setattr(ls, "FEW_ROWS", few)
    text = "\n".join(f"minutes of meeting no. {n}" for n in (11, 12, 22, 32, 33))
    out = repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted((r["line_no"], r["kept_line_no"]) for r in out) == [(2, 1), (4, 3)]


def test_rows_without_id_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "the same line here"), (3, "the same line here"), (3, "the same line here")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(df).distinct().collect()] == [(3, 1, 0, None, 1)]


def test_variant_hashes():
    for line in ["", "a", "aa", "añb", "😀ab" * 9]:
        found = ls.variant_hashes(line)
        assert len(found) == len(line) + 1
        assert [int(h) for h in found[1:]] == [int(ls.variant_hashes(line[:i] + line[i + 1 :])[0]) for i in range(len(line))]
    assert len({int(ls.variant_hashes(text)[0]) for text in ["", "a", "b", "ab", "ba", "aab", "aba"]}) == 7


def test_one_edit():
    texts = ["", "a", "b", "ab", "ba", "aab", "abab", "baba", "aé", "😀a", "aaaa", "aaa"]
    assert all(ls.one_edit_apart(a, b) == (edits(a, b) == 1) for a in texts for b in texts)


def test_very_long_lines(spark):
    line = "".join(random.Random(1).choices("abcdefgh ", k=1_000_000)).strip()
    docs = spark.createDataFrame([(1, line), (2, line[:400_000] + "X" + line[400_001:]), (3, line[::-1])], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(2, 1, 1, 1, 1)]
