"""Budgets down a tree, and the documents chosen to meet them."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from balancete.llm.mixing import leaf_budgets, mix_to_weights, share_budget


def plain_shares(budget, weights, capacities):
    """Give by weight, fix those at capacity, and share again what they leave."""
    got, open_ = {}, set(weights)
    while open_:
        level = (budget - sum(got.values())) / sum(weights[k] for k in open_)
        full = {k for k in open_ if capacities[k] <= level * weights[k]}
        if not full:
            return got | {k: level * weights[k] for k in open_}
        got |= {k: capacities[k] for k in full}
        open_ -= full
    return got


@pytest.mark.parametrize("budget", [0.0, 10.0, 95.0, 160.0, 1000.0])
def test_shares(spark, budget):
    weights = {"a": 1.0, "b": 2.0, "c": 4.0, "d": 1.0}
    capacities = {"a": 50.0, "b": 20.0, "c": 30.0, "d": 60.0}
    nodes = spark.createDataFrame([("f", k, weights[k], capacities[k], budget) for k in weights], "f string, node string, weight double, capacity double, budget double")
    got = {r["node"]: r["share"] for r in share_budget(nodes, ["f"]).collect()}
    assert got == pytest.approx(plain_shares(budget, weights, capacities))


def test_shortage_goes_to_siblings_first(spark):
    """en/a cannot use its share; en/b takes it all, and fr keeps what its weight gives."""
    leaves = spark.createDataFrame([("en", "a", 10), ("en", "b", 1000), ("fr", "c", 1010)], "lang string, source string, tokens long")
    got = {r["source"]: r["budget"] for r in leaf_budgets(leaves, ["lang", "source"], 600, 1, 1.0).collect()}
    assert got == pytest.approx({"a": 10, "b": 290, "c": 300})


TARGETS = "lang string, source string, share double"


def test_given_shares(spark):
    """en gets half; fr and de split the rest alike; in en, b gets all, as a is left out."""
    leaves = [("en", "a", 500), ("en", "b", 1000), ("fr", "c", 800), ("de", "d", 900), ("de", "e", 900)]
    leaves = spark.createDataFrame(leaves, "lang string, source string, tokens long")
    targets = spark.createDataFrame([("en", None, 0.2), ("en", None, 0.3), ("en", "a", 0.0), ("de", "d", 0.75), ("xx", None, None)], TARGETS)
    got = {r["source"]: r["budget"] for r in leaf_budgets(leaves, ["lang", "source"], 1000, 1, 1.0, targets).collect()}
    assert got == pytest.approx({"b": 500, "c": 250, "d": 187.5, "e": 62.5})


def test_node_gets_no_tokens_for_children_left_out(spark):
    """en could use 1,500 tokens, but only the 100 of b are wanted: fr takes over the rest."""
    leaves = spark.createDataFrame([("en", "a", 1400), ("en", "b", 100), ("fr", "c", 1500)], "lang string, source string, tokens long")
    targets = spark.createDataFrame([("en", "a", 0.0), ("en", "b", 1.0), ("en", None, 0.5), ("fr", None, 0.5)], TARGETS)
    got = {r["source"]: r["budget"] for r in leaf_budgets(leaves, ["lang", "source"], 1000, 1, 0.3, targets).collect()}
    assert got == pytest.approx({"b": 100, "c": 900})


def test_documents_follow_given_shares(spark):
    rows = [(i, "w" * 40, "web") for i in range(2000)] + [(3000 + i, "w" * 40, "books") for i in range(400)] + [(4000 + i, "w" * 40, None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("web", 0.5), ("books", 0.3), ("", 0.2)], "source string, share double")
    out = mix_to_weights(docs, {"source": F.col("source")}, budget_ratio=0.5, targets=targets)
    taken = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert taken == {"web": pytest.approx(750, abs=1), "books": pytest.approx(450, abs=1), "": pytest.approx(300, abs=1)}


def test_documents(spark):
    rows = [(i, "w" * 40, "en", "hot", 1) for i in range(3000)] + [(5000 + i, "w" * 40, "fr", "s", 1) for i in range(100)]
    rows += [(9000, None, "en", "hot", 1), (9001, "", None, None, 1), (None, "w" * 40, "fr", "s", 1), (5001, "w" * 40, "fr", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    out = mix_to_weights(docs, levels, budget_ratio=0.5, max_epochs=3, evenness=1.0).collect()
    tokens = defaultdict(int)
    for r in out:
        tokens[r["lang"]] += r["tokens"]
    total = 3102 * 10 + 1
    assert tokens["fr"] == 3 * 102 * 10 and tokens[""] == 3
    assert abs(tokens["en"] - (total * 0.5 - 3063)) <= 10
    epochs = Counter(r["epoch"] for r in out if r["lang"] == "fr")
    assert epochs == {0: 102, 1: 102, 2: 102}
    assert Counter(r["doc_id"] for r in out if r["lang"] == "en").most_common(1)[0][1] == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mix_to_weights(docs, {"lang": F.col("lang")}).count() == 0
