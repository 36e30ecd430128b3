"""Shards: equal counts, equal mixtures, gapless slots."""

import zlib
from collections import Counter

import pytest

from balancete.llm.shards import interleaved_shards


def rows_of(n_hot=900):
    rows = [(i, f"text {i} é", "hot", "x") for i in range(n_hot)]
    rows += [(10_000 + i, f"t{i % 3}", "small", "x") for i in range(240)]
    rows += [(20_000, None, None, "x"), (20_001, "", None, None), (None, "no id", "small", "x"), (7, "text 7 é", "hot", "x"), (7, "text 7 é", "hot", "x")]
    return rows


@pytest.mark.parametrize("shards", [24, 7, 1])
def test_shards(spark, shards):
    rows = rows_of()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")
    out = interleaved_shards(docs, shards).collect()
    expected = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in out) == expected
    counts = Counter(r["shard"] for r in out)
    assert set(counts) == set(range(shards)) and max(counts.values()) - min(counts.values()) <= 1
    for s in counts:
        assert sorted(r["slot"] for r in out if r["shard"] == s) == list(range(counts[s]))
    hot = Counter(r["shard"] for r in out if r["doc_id"] is not None and r["doc_id"] < 10_000)
    assert max(hot.values()) - min(hot.values()) <= 3


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame(rows_of()[:5], "doc_id long, text string, source string, shard string")
    assert sorted(r["slot"] for r in interleaved_shards(docs).collect()) == [0] * 5
    assert interleaved_shards(docs.limit(0)).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    rows = [(i, f"text {i}", "large" if i < 1200 else f"small {i}") for i in range(2400)]
    out = interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    small = Counter(r["shard"] for r in out if r["doc_id"] >= 1200)
    assert len(small) == 24 and min(small.values()) >= 25 and max(small.values()) <= 75
