"""Contaminated documents against a comparison of all places."""

import random

import pytest

from balancete.llm import decontaminate as dc
from balancete.llm.decontaminate import contaminated_documents

# Invented words: common ones repeat across texts, others are nearly unique.
RNG = random.Random(4)
WORDS = ["the", "of", "and", "to", "in"] * 8 + [f"w{i}" for i in range(600)]


def text(n):
    return [RNG.choice(WORDS) for _ in range(n)]


def plain(docs, items):
    found = set()
    for d, words in docs.items():
        for i, item in items.items():
            n = min(20, len(item))
            for a in range(len(words) - n + 1):
                if any(sum(x == y for x, y in zip(words[a : a + n], item[b : b + n])) >= 0.8 * n for b in range(len(item) - n + 1)):
                    found.add((d, i))
    return found


def test_documents(spark):
    items = {i: text(RNG.randrange(12, 45)) for i in range(12)}
    docs = {d: text(RNG.randrange(5, 150)) for d in range(60)}
    for d in range(0, 40, 2):
        passage = list(items[d % 12])
        for _ in range(d % 3):
            passage[RNG.randrange(len(passage))] = "replaced"
        at = RNG.randrange(len(docs[d]))
        docs[d][at:at] = passage
    docs[70], docs[71] = items[1][-25:], ["x"] * 3000 + items[2]
    rows = [(d, ", ".join(w).title(), "x") for d, w in docs.items()] + [(80, None, "x"), (81, "", "x"), (82, "rare indeed!", "x"), (83, "this is rare indeed", "x"), (None, " ".join(items[3]), "x"), (71, " ".join(docs[71]), "x")]
    train = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    test = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (50, None), (51, "two words"), (52, "Rare, indeed"), (1, " ".join(items[1]))], "item_id long, text string")
    got = [(r["doc_id"], r["item_id"]) for r in contaminated_documents(train, test).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(docs, items) | {(None, 3), (82, 52)}
    assert contaminated_documents(train.limit(0), test).count() == 0
    assert contaminated_documents(train, test.limit(0)).count() == 0


@pytest.mark.parametrize("most_broadcast", [dc.MAX_BROADCAST_SEEDS, 0])
def test_words_from_inside_long_items(spark, monkeypatch, most_broadcast):
    """20 words from anywhere in an item are found with up to four of them replaced, however the tables are joined."""
    monkeypatch.setattr(dc, "MAX_BROADCAST_SEEDS", most_broadcast)
    items = {i: [f"v{RNG.randrange(5_000)}" for _ in range(100)] for i in range(5)}
    docs, copied = [], set()
    for d in range(300):
        item, at = d % 5, RNG.randrange(81)
        passage = items[item][at : at + 20]
        for k in RNG.sample(range(20), d % 6):
            passage[k] = "replaced"
        docs.append((d, " ".join(text(30) + passage + text(30))))
        if d % 6 <= 4:
            copied.add((d, item))
    test = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), test).collect()
    assert {(r.doc_id, r.item_id) for r in found} == copied
    assert all(r.first_word == 30 for r in found if r.doc_id % 6 == 0)
