"""SimHash groups against a search over all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from balancete.llm import simhash as sh


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """{id: smallest reachable id} from {id: bits}, comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    near = [(a, b) for a in prints for b in prints if a < b and bin(prints[a] ^ prints[b]).count("1") <= 3]
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", ["", "  \n", "One", "one TWO", "a b c", "a b c d", "Ä B\x0bc\x1fd É " * 9, "a b a b a b a b"])
def test_fingerprint(text):
    assert sh.simhash(text) % 2**64 == plain_fingerprint(text)


def test_spark_hash_is_the_same(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] == sh.simhash("A b c")


@pytest.mark.parametrize("tile_rows", [4096, 20])
def test_links_of_crowded_fingerprints(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(sh, "TILE_ROWS", tile_rows)
    rng = random.Random(1)
    prints = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(30):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 5))))
    prints |= {rng.getrandbits(64) for _ in range(300)} | {(7 << 48) + rng.getrandbits(40) for _ in range(150)}
    prints = dict(enumerate(sorted(prints)))
    df = spark.createDataFrame([(i, sh._signed(b)) for i, b in prints.items()], "id long, bits long")
    found = {r["id"]: r["component"] for r in sh.connected_components(sh.near_links(df, 3)).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_components(prints)


def test_thresholds_use_the_cheap_partitions():
    assert sh.allocate_thresholds([[1, 9, 99], [50, 99, 999], [1, 2, 30], [1, 9, 99]], 3) == [0, -1, 1, 0]


def test_documents(spark):
    """Made-up texts: copies, a near copy, empty and missing ones, a repeated row and one without an id."""
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(5, long), (3, long), (9, long.replace("w2000", "other")), (4, None), (2, ""), (7, "just words here now"), (7, "just words here now"), (None, long)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    out = {(r["doc_id"], r["component_id"]) for r in sh.simhash_components(docs).collect()}
    assert out == {(5, 3), (3, 3), (9, 3), (4, 2), (2, 2), (7, 7), (None, None)}
    kept = sh.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 7]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sh.simhash_components(docs).count() == 0
    assert sh.keep_one_per_group(docs).count() == 0
