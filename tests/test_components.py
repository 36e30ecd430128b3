"""Connected components against a plain union-find."""

import random

from pyspark.sql import functions as F

from balancete.operators.components import connected_components
from balancete.operators.groups import operator_groups_by_tax_root


def expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        x, y = find(a), find(b)
        parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in list(parent)}


def test_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 150)]
    edges += [(1000, i) for i in range(1001, 1300)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)]
    edges += [(5000, 5000), (7, 6), (7, 6)]
    df = spark.createDataFrame([*edges, (None, 3), (4, None)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chain_of_operators_forms_one_group(spark):
    """Operator i holds tax roots i and i+1, so 150 operators are linked one after the other."""
    rows = [(f"{i:06d}", f"{r:08d}000199") for i in range(150) for r in (i, i + 1)]
    registry = spark.createDataFrame(rows, "REGISTRO_OPERADORA string, CNPJ string")
    groups = operator_groups_by_tax_root(registry)
    assert groups.count() == 150
    assert [tuple(r) for r in groups.select("group_id", "group_size").distinct().collect()] == [("000000", 150)]
    assert groups.select(F.size("roots")).first()[0] == 151
