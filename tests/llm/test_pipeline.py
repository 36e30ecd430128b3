"""Stages of corpus preparation on made-up documents with planted cases."""

import random

import corpus_pipeline as cp
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard string, _gone int, count int"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, planted ids by kind); columns are added whose names the stages use themselves."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(0)
    texts = {i: words(rng, 120) for i in range(200)}
    leak = words(rng, 40)
    planted = {"toxic": set(range(0, 30)), "copies": {101, 102}, "leaks": {110, 111}}
    for i in planted["toxic"]:
        texts[i] += " you grumfsnout"
    texts[101] = texts[102] = texts[100]
    for i in planted["leaks"]:
        texts[i] += " " + leak
    odd = [(None, words(rng, 50)), (300, None), (301, ""), (302, words(rng, 50)), (302, words(rng, 50))]
    rows = [(i, t, rng.choice(["en", "pt", None]), rng.choice(["web", "web", "books", None]), "x", 1, 2) for i, t in [*texts.items(), *odd]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in planted["toxic"])) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, planted


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


@pytest.mark.parametrize("stage, kind", [(cp.toxicity, "toxic"), (cp.near_duplicates, "copies"), (cp.decontamination, "leaks")])
def test_filters_remove_what_is_planted_and_nothing_else(spark, corpus, stage, kind):
    folder, planted = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    # texts without words have equal fingerprints, so they are copies of each other
    assert ids(docs) - ids(kept) == planted[kind] | ({301} if kind == "copies" else set())


def test_mixture_keeps_whole_documents_near_the_budget(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = cp.mixture(spark, docs, folder)
    assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty()
    size = lambda d: d.selectExpr("sum(length(text))").first()[0]
    assert abs(size(kept) / size(docs) - cp.MIXTURE_SHARE) < 0.05


def test_one_document_does_not_take_others_with_its_id_along(spark, corpus):
    folder, rng = corpus[0], random.Random(1)
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").filter("item_id = 1").first().text
    clean = [(i, words(rng, 50)) for i in (None, None, 7, 7)]
    rows = [(i, t, "en", "web", "x", 1, 2) for i, t in [*clean, (None, leak), (7, leak)]]
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = lambda d: {r.text for r in d.collect()}
    assert texts(cp.decontamination(spark, docs, folder)) == {t for _, t in clean}


def test_different_texts_under_one_id_stay(spark, corpus):
    rng = random.Random(3)
    a, b, c, d = (words(rng, 50) for _ in range(4))
    rows = [(i, t, "en", "web", "x", 1, 2) for i, t in [(1, a), (2, b), (2, c), (3, d), (3, a), (2, c), (None, a)]]
    kept = cp.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), corpus[0])
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, a), (1, a), (2, b), (2, c), (3, d)])


def test_mixture_leaves_out_only_single_rows_without_id(spark, corpus):
    rng = random.Random(2)
    docs = spark.createDataFrame([(None, words(rng, 50), "en", "web", "x", 1, 2) for _ in range(40)], SCHEMA)
    assert cp.mixture(spark, docs, corpus[0]).count() == 36


def test_whole_run(spark, corpus):
    folder, planted = corpus
    rows = cp.run(spark, folder).collect()
    assert not {r.doc_id for r in rows} & set().union(*planted.values())
    assert len(rows) > 120
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(rows) // 24 <= len(slots) <= len(rows) // 24 + 1


def test_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert cp.run(spark, str(tmp_path)).collect() == []
