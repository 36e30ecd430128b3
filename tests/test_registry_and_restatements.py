"""Restatements, flat histories, coverage, name conflicts and tax ids on rows made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from balancete.functions.text import comparable
from balancete.operators import histories, registry, versions
from balancete.sources.tables import LEDGER_LINES, OPERATOR_REGISTRY
from fixtures import registry_rows

PATH = "a/2025/extraido/1T2025.csv"


def delivery(line, day, reg, text, amount, path=PATH):
    return path, line, "2025-03-31", reg, None, text, None, amount, dt.datetime(2025, 5, day)


def test_restatements(spark):
    rows = [
        delivery(1, 1, "100", "Despesa", "10.00"), delivery(1, 2, "100", "Despesa", "12.50"),  # corrected amount
        delivery(2, 1, "100", "Despesa", "5.00"), delivery(2, 3, "100", "Despesa", "5.00"),  # sent again
        delivery(3, 1, "200", "Evento", "7.00"), delivery(3, 1, "200", "Evento", "7.00"),  # exact copy
        delivery(4, 1, "300", "Evento", "1.00"), delivery(4, 2, " 400", "Evento", "1.00"),  # corrected operator
        delivery(5, 1, "500", "Evento", "9.00"), delivery(5, 2, "500", "Receita", "9.00"),  # no expense after all
        delivery(6, 1, "600", "Evento", "n/d"), delivery(6, 2, "600", "Evento", "0"),  # nothing either way
        delivery(1, 1, "700", "Evento", "1", "a/2025/1T2025.csv"), delivery(1, 2, "700", "Evento", "2", "a/2025/1T2025.csv"),  # not read
    ]
    found = versions.quarter_restatements(spark.createDataFrame(rows, LEDGER_LINES)).collect()
    assert sorted((r.REG_ANS, r.total_first, r.total_current, r.difference, r.changed_lines) for r in found) == [
        ("100", D("15.00"), D("17.50"), D("2.50"), 1),
        ("300", D("1.00"), D("0.00"), D("-1.00"), 1),
        ("400", D("0.00"), D("1.00"), D("1.00"), 1),
        ("500", D("9.00"), D("0.00"), D("-9.00"), 1),
    ]


def test_flat_histories(spark, monkeypatch):
    monkeypatch.setattr(histories, "CHUNK", 3)
    amounts = [None, None, D("-2.00"), D("-0.01"), D("0.00")] + [D("5.00")] * 10 + [D("5.01"), D("9999999999999999.99")]
    rows = [("1", 2025, "1T2025", a) for a in reversed(amounts)] + [("1", None, None, D("1.00")), ("1", 2025, None, D("1.00")), ("2", 2025, "1T2025", D("3.00")), (None, 2025, "1T2025", D("1.00"))]
    out = histories.operator_histories(spark.createDataFrame(rows, "CNPJ string, Ano int, Trimestre string, ValorDespesas_num decimal(18,2)")).collect()
    hot = {r.posicao: r.ValorDespesas_num for r in out if (r.CNPJ, r.Ano, r.Trimestre) == ("1", 2025, "1T2025")}
    assert [hot[i + 1] for i in range(len(amounts))] == amounts[2:] + amounts[:2]
    assert len(out) == len(rows) - 1 and [r.posicao for r in out].count(1) == 4


def test_coverage(spark):
    lines = [("1", 2024, "1T2024"), (" 1 ", 2024, "3T2024"), ("1", 2024, "3T2024"), ("2", 2024, "2T2024"), ("9", 2025, "1T2025"), ("2", None, "4T2024"), (None, 2024, "1T2024")]
    members = [("1", None, None, None, "SP"), ("2", None, None, None, "SP"), ("3", None, None, None, "SP"), ("3", "x", None, None, "SP"), ("2", None, None, None, ""), ("2", None, None, None, None)]
    out = registry.operator_quarter_coverage(
        spark.createDataFrame(lines, "REG_ANS string, Ano int, Trimestre string"), spark.createDataFrame(registry_rows(members), OPERATOR_REGISTRY)
    ).collect()
    assert {(r.UF, r.Trimestre): (r.operators, r.not_filed, r.gaps, r.never_filed) for r in out} == {
        ("SP", "1T2024"): (3, 2, 0, 1), ("SP", "2T2024"): (3, 2, 1, 1), ("SP", "3T2024"): (3, 2, 0, 1), ("SP", "1T2025"): (3, 3, 0, 1),
        (None, "1T2024"): (1, 1, 0, 0), (None, "2T2024"): (1, 0, 0, 0), (None, "3T2024"): (1, 1, 0, 0), (None, "1T2025"): (1, 1, 0, 0),
    }


def test_name_conflicts(spark):
    rows = [
        ("1", None, "Saúde", None, "SP"), ("1", None, "Saúde", None, "SP"), ("2", None, "SAUDE ", None, "sp"), ("3", None, "saude", None, "RJ"),
        ("4", None, "Só Uma", None, "SP"), ("4", None, "SO UMA", None, "SP"),  # one operator
        ("5", None, "Igual", None, None), ("6", None, "Igual", None, None),  # one spelling
        ("7", None, "Nº 1", None, ""), ("8", None, "No 1", None, None), ("9", None, "NO 1", None, ""), ("9", None, " ", None, "SP"), ("8", None, None, None, "SP"),
    ]
    found = registry.registry_name_conflicts(spark.createDataFrame(registry_rows(rows), OPERATOR_REGISTRY)).collect()
    assert {tuple(r) for r in found} == {
        ("SAUDE ", "1", "Saúde", "SP", True), ("SAUDE ", "2", "SAUDE ", "sp", True), ("SAUDE ", "3", "saude", "RJ", False),
        ("NO 1", "8", "No 1", None, True), ("NO 1", "9", "NO 1", None, True),
    }
    assert len(found) == 5


@pytest.mark.parametrize("a, b, equal", [
    ("Ação", "ACAO  ", True), ("ação", "ação", True), ("Straße", "STRASSE", True), ("Nº", "No", False), (" a", "a", False), ("ΟΔΟΣ", "οδός", True), ("x²", "x2", False),
])
def test_comparable_texts(spark, a, b, equal):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(comparable("a") == comparable("b")).first()
    assert row[0] == equal


def test_tax_ids(spark):
    valid = "11222333000181"
    cases = {
        valid: valid, "11.222.333/0001-81": valid, "11222333000182": None, "00000000000191": "00000000000191", "191": "00000000000191",
        " 192.0": None, "0": None, "00000000000000": None, "": None, "abc": None, "011222333000181": None,
    }
    rows = spark.createDataFrame(registry_rows([("1", k, None, None, None) for k in [*cases, None]]), OPERATOR_REGISTRY)
    found = registry.repair_tax_ids(rows)
    assert {r.CNPJ: r.CNPJ_reparado for r in found.collect()} == cases | {None: None}
    again = found.select("REGISTRO_OPERADORA", found.CNPJ_reparado.alias("CNPJ")).filter("CNPJ is not null")
    assert all(r.CNPJ == r.CNPJ_reparado for r in registry.repair_tax_ids(again).collect())
