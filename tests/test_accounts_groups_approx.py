"""Chart walk, roll-up, nature model, tax-root groups and sketches against brute force."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancete.functions.text import strip_ws
from balancete.operators import accounts, approx, groups, ledger
from balancete.plans import jobs
from balancete.sources import tables
from balancete.sources.tables import CHART_OF_ACCOUNTS, OPERATOR_REGISTRY
from fixtures import registry_rows


def walk(chart: dict[str, str | None], code: str):
    seen, cur, broken = [code], code, False
    while True:
        parent = chart[cur]
        if parent is None:
            break
        if parent not in chart or parent in seen:
            broken = True
            break
        seen.append(parent)
        cur = parent
    return cur, len(seen) - 1, ">".join(reversed(seen)), broken


def test_hierarchy_with_broken_links_and_cycle(spark):
    rows = [("1", None, 1, "Ativo", "ativo"), ("11", "1", 2, "a", "ativo"), ("111", "11", 3, "b", "ativo"),
            ("9", "8", 1, "orphan", "passivo"), ("91", "9", 2, "c", "passivo"),
            ("7", "71", 1, "loop", "receita"), ("71", "7", 2, "loop2", "receita")]
    chart = spark.createDataFrame(rows, CHART_OF_ACCOUNTS)
    got = {r.account_code: (r.root_code, r.depth, r.path, r.broken)
           for r in accounts.account_hierarchy_paths(chart).collect()}
    parents = {r[0]: r[1] for r in rows}
    assert got == {c: walk(parents, c) for c in parents}
    assert got["111"] == ("1", 2, "1>11>111", False)
    assert got["91"] == ("9", 1, "9>91", True)


def test_hierarchy_on_landed_chart(spark, sf_small):
    chart = tables.chart_of_accounts(spark, sf_small)
    parents = {r.account_code: r.parent_code for r in chart.collect()}
    got = {r.account_code: (r.root_code, r.depth, r.path, r.broken)
           for r in accounts.account_hierarchy_paths(chart).collect()}
    assert got == {c: walk(parents, c) for c in parents}


def test_rollup_matches_brute_force(spark, sf_small):
    chart = tables.chart_of_accounts(spark, sf_small)
    parents = {r.account_code: r.parent_code for r in chart.collect()}
    got = {(r.Ano, r.Trimestre, r.account_code): (r.saldo_final, r.lines)
           for r in jobs.account_balance_rollup(spark, sf_small).collect()}
    latest = jobs.latest_line_versions(spark, sf_small)
    lines = ledger.with_file_period(latest).filter("in_extraido AND readable AND Ano IS NOT NULL AND Trimestre IS NOT NULL")
    from balancete.functions.amounts import parse_amount
    lines = lines.select("Ano", "Trimestre", strip_ws("CD_CONTA_CONTABIL").alias("c"),
                         parse_amount("VL_SALDO_FINAL").alias("v")).filter("v IS NOT NULL").collect()
    want = defaultdict(lambda: [Decimal(0), 0])
    for r in lines:
        if r.c not in parents:
            continue
        for anc in walk(parents, r.c)[2].split(">"):
            want[(r.Ano, r.Trimestre, anc)][0] += r.v
            want[(r.Ano, r.Trimestre, anc)][1] += 1
    assert got == {k: (v[0], v[1]) for k, v in want.items()}


def test_nature_classifier_accuracy_and_invariance(spark, sf_small):
    pred = jobs.account_nature_classifier(spark, sf_small).cache()
    lines = tables.ledger_lines(spark, sf_small)
    chart = tables.chart_of_accounts(spark, sf_small)
    pairs = (lines.select("DESCRICAO", strip_ws("CD_CONTA_CONTABIL").alias("c"))
             .join(chart, F.col("c") == F.col("account_code")).select("DESCRICAO", "nature")
             .filter("DESCRICAO IS NOT NULL AND DESCRICAO != ''").distinct())
    joined = pairs.join(pred, "DESCRICAO").collect()
    assert len(joined) >= pairs.count()
    acc = sum(r.nature == r.nature_pred for r in joined) / len(joined)
    assert acc >= 0.85
    assert all(0.0 <= r.confidence <= 1.0 for r in joined)
    # Case and accent variants of chart descriptions keep their prediction.
    variants = chart.select(F.col("description").alias("DESCRICAO"))
    upper = chart.select(F.upper("description").alias("DESCRICAO"))
    plain = chart.select(F.translate("description", "áàâãéêíóôõúçÁÂÃÉÊÍÓÔÕÚÇ", "aaaaeeiooou cAAAEEIOOOUC".replace(" ", "")).alias("DESCRICAO"))
    model_in = variants.unionByName(upper).unionByName(plain).withColumn("source_file", F.lit("x"))
    preds = accounts.account_nature_classifier(chart, model_in.select("DESCRICAO"))
    base = {r.DESCRICAO: r.nature_pred for r in preds.collect()}
    same = [base.get(d.upper()) == base.get(d) for d in base if d.upper() in base]
    assert sum(same) / len(same) >= 0.95


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_root = defaultdict(list)
    for i, r in edges:
        by_root[r].append(i)
    for ids in by_root.values():
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return find


def test_tax_root_groups(spark, odd_dir):
    # Made-up registry: 1-2 share a root, 2-3 share another, 4 has a malformed id, 5 is alone.
    short = [("1", "11111111000100", "a", "m", "SP"), ("2", "11111111000200", "b", "m", "SP"),
             ("2", "22222222000100", "b", "m", "SP"), ("3", "22.222.222/0002-00", "c", "m", "RJ"),
             ("4", "123", "d", "m", "RJ"), (" 5", "55555555000100", "e", "m", "MG")]
    reg = spark.createDataFrame(registry_rows(short), OPERATOR_REGISTRY)
    got = {r.REG_ANS: (r.group_id, r.group_size, r.roots) for r in groups.operator_groups_by_tax_root(reg).collect()}
    assert got["3"] == ("1", 3, ["11111111", "22222222"])
    assert got["4"] == ("4", 1, [])
    assert got["5"] == ("5", 1, ["55555555"])
    registry = tables.operator_registry(spark, odd_dir)
    edges = [(r.id, r.root) for r in groups.tax_root_edges(registry).collect()]
    find = union_find_groups(edges)
    res = groups.operator_groups_by_tax_root(registry).collect()
    members = defaultdict(set)
    for r in res:
        members[r.group_id].add(r.REG_ANS)
    for r in res:
        assert find(r.REG_ANS) == find(r.group_id)
        assert r.group_id == min(members[r.group_id]) and r.group_size == len(members[r.group_id])


def test_sketches_within_bounds(spark, odd_dir):
    v = jobs.validated(spark, odd_dir).cache()
    exact = {(r.UF, r.Ano, r.Trimestre): r.n for r in
             v.groupBy("UF", "Ano", "Trimestre").agg(F.count_distinct("REG_ANS").alias("n")).collect()}
    est = {(r.UF, r.Ano, r.Trimestre): r.operadoras_aprox for r in approx.approx_operators_by_state(v).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n <= 100 else abs(est[k] - n) <= 0.05 * n
    amounts = defaultdict(list)
    for r in v.filter("ValorDespesas_num > 0").select("Ano", "Trimestre", "ValorDespesas_num").collect():
        amounts[(r.Ano, r.Trimestre)].append(float(r.ValorDespesas_num))
    for r in approx.approx_amount_quantiles(v).collect():
        vals = sorted(amounts[(r.Ano, r.Trimestre)])
        assert r.lines == len(vals)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_heavy_operators(spark, odd_dir):
    lines = tables.ledger_lines(spark, odd_dir)
    keys = Counter(r.k for r in lines.select(strip_ws("REG_ANS").alias("k")).collect())
    n = sum(keys.values())
    got = {r.REG_ANS: r.linhas_aprox for r in approx.approx_heavy_operators(lines).collect()}
    for k, c in keys.items():
        if k is None:
            continue
        if c / n >= 0.01:
            assert k in got
        if c / n < 0.005:
            assert k not in got
        if k in got:
            assert abs(got[k] - c) <= 0.001 * n
