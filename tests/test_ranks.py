"""Positions in sorted groups, one of which holds most rows."""

import random

from balancete.operators.ranks import numbered


def test_places_are_gapless_and_follow_the_order(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaaab"), rng.choice([None, 1, 2, 3, rng.randrange(100)]), "x") for _ in range(2_000)]
    df = spark.createDataFrame(rows, "g string, v int, note string").repartition(7)
    out = numbered(df, "g", ["v"], "place").collect()
    for g in "ab":
        expected = sorted((v for h, v, _ in rows if h == g), key=lambda v: (v is not None, v))
        found = {r.place: r.v for r in out if r.g == g}
        assert [found[i] for i in range(len(expected))] == expected
    assert len(out) == len(rows) and out[0].asDict().keys() == {"g", "v", "note", "place"}
    assert numbered(df.limit(0), "g", ["v"]).collect() == []
