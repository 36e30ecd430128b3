"""Current statements, recovered and discarded lines, and totals as they developed, on rows made up for the test."""

import datetime as dt
import itertools
from decimal import Decimal as D

import pytest

from balancete.operators import accounts, ledger, recovery, statements, versions
from balancete.plans import jobs
from balancete.sources.tables import CHART_OF_ACCOUNTS, LEDGER_LINES, OPERATOR_REGISTRY
from fixtures import registry_rows

LANDED = dt.datetime(2025, 5, 1)


def path(year, quarter):
    return f"a/{year}/extraido/{quarter}T{year}.csv"


def statement(number, reg, account, opening, closing, file=path(2025, 1), landed=LANDED, text="Saldo", date=None):
    return file, number, date, reg, account, text, opening, closing, landed


@pytest.fixture(scope="module")
def chart(spark):
    rows = [
        ("4", None, "despesa"), ("41", "4", "despesa"), ("411", "41", "despesa"), ("42", "4", "despesa"), ("3", None, "receita"), ("1", None, "ativo"), ("2", None, "passivo"),
        ("8", "9", "despesa"), ("9", "8", "despesa"),  # each above the other
    ]
    values = {"description": "", "level": 1}
    return spark.createDataFrame(
        [tuple({"account_code": c, "parent_code": p, "nature": n, **values}.get(f.name) for f in CHART_OF_ACCOUNTS.fields) for c, p, n in rows], CHART_OF_ACCOUNTS
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, LEDGER_LINES)


@pytest.mark.parametrize("columns", [["loaded_at"], ["VL_SALDO_FINAL"], ["CD_CONTA_CONTABIL", "VL_SALDO_FINAL"], ["REG_ANS"], ["VL_SALDO_INICIAL"]])
def test_latest_versions_hold_the_same_values_in_fewer_columns(spark, columns):
    values = itertools.product([None, "a", "b"], repeat=6)
    rows = [statement(n % 80, reg, account, opening, closing, text=text, date=date) for n, (closing, date, reg, account, text, opening) in enumerate(values)]
    lines = frame(spark, rows[::-1] + rows[::2])
    whole = {r.line_no: [r[c] for c in columns] for r in versions.latest_line_versions(lines).collect()}
    found = versions.latest_line_versions(lines, columns)
    assert sorted(found.columns) == sorted([*versions.IDENTITY, *columns])
    assert len(whole) == 80 and {r.line_no: [r[c] for c in columns] for r in found.collect()} == whole


def test_expense_ratio(spark, chart):
    rows = [
        statement(1, " 100", "41", None, "30.00"), statement(2, "100", " 4 ", None, "-10.00"), statement(3, "100 ", "3", None, "40.00"),
        statement(4, "100", "1", None, "999.00"), statement(5, "100", "4", None, "n/d"), statement(6, "100", "77", None, "5.00"), statement(7, None, "4", None, "5.00"),
        statement(8, "200", "4", None, "5.00"), statement(9, "300", "3", None, "-1.00"), statement(10, "400", "1", None, "1.00"),
    ]
    found = statements.operator_expense_ratio(frame(spark, rows), chart).collect()
    assert {r.REG_ANS: (r.despesas, r.receitas, r.ratio) for r in found} == {
        "100": (D("20.00"), D("40.00"), 0.5), "200": (D("5.00"), D("0.00"), None), "300": (D("0.00"), D("-1.00"), None),
    }


def test_expenses_count_once(spark, chart):
    rows = [
        statement(1, "100", "4", None, "100.00"), statement(2, "100", "411", None, "60.00"), statement(3, "100", "42", None, "40.00"), statement(4, "100", "4", None, "1.00"),
        statement(1, "100", "411", None, "7.00", path(2025, 2)), statement(2, "100", "42", None, "2.00", path(2025, 2)),  # nothing stated above
        statement(5, "200", "41", None, "-5.00"), statement(6, "200", "411", None, "3.00"), statement(7, "200", "42", None, "2.00"),
        statement(8, "300", "8", None, "1.00"), statement(9, "300", "9", None, "2.00"), statement(10, "400", "8", None, "1.00"),
    ]
    found = statements.expenses_counted_once(frame(spark, rows), chart, accounts.account_hierarchy_paths(chart)).collect()
    assert {(r.REG_ANS, r.Trimestre): tuple(r)[3:] for r in found} == {
        ("100", "1T2025"): (D("101.00"), D("201.00"), 2, 4), ("100", "2T2025"): (D("9.00"), D("9.00"), 2, 2), ("200", "1T2025"): (D("-3.00"), D("0.00"), 2, 3),
        ("300", "1T2025"): (D("0.00"), D("3.00"), 0, 2), ("400", "1T2025"): (D("1.00"), D("1.00"), 1, 1),
    }


def test_opening_balance_breaks(spark, chart):
    last, this, next = path(2024, 4), path(2025, 1), path(2025, 3)
    rows = [
        statement(1, "100", "1", "0", "10.00", last), statement(2, "100", "1", "0", "5.00", last), statement(1, "100", "1", "14.00", "20.00", this),  # differs
        statement(3, "100", "2", "0", "8.00", last), statement(2, "100", "2", "8", "9.00", this), statement(1, "100", "2", "1.00", "1.00", next),  # equal, then a quarter missing
        statement(4, "200", "1", "0", "n/d", last), statement(5, "200", "1", "0", "1.00", last), statement(3, "200", "1", "5.00", "1.00", this),  # unknown
        statement(6, "300", "4", "0", "1.00", last), statement(4, "300", "4", "5.00", "1.00", this),  # no balance account
        statement(7, "400", "1", "0", "1.00", last), statement(5, "400", "1", "5.00", "1.00", "a/2025/extraido/1T2024.csv"),  # name and year disagree
    ]
    assert [tuple(r) for r in statements.opening_balance_breaks(frame(spark, rows), chart).collect()] == [("100", "1", 2025, "1T2025", D("15.00"), D("14.00"), D("-1.00"))]


def test_totals_develop(spark):
    def landed(number, days, amount, text="Despesa", micros=0):
        return statement(number, "1", None, None, amount, landed=dt.datetime(2025, 3, 31, 23, 59, 59, 999999) + dt.timedelta(days=days, microseconds=micros), text=text)

    rows = [
        landed(1, 30, "10.00"), landed(1, 30, "10.00"), landed(2, 30, "5.00", micros=1), landed(1, 95, "20.00"),  # a correction after 95 days
        landed(3, 31, "n/d"), landed(2, 100, "5.00", "Receita"), landed(4, 170, "1.00", "Receita"),  # the last line is no expense
    ]
    found = versions.quarter_total_development(frame(spark, rows)).orderBy("dias").collect()
    assert [tuple(r)[2:] for r in found] == [
        (0, 0, D("0.00"), 0.0), (30, 1, D("10.00"), 0.5), (60, 3, D("15.00"), 0.75), (90, 3, D("15.00"), 0.75), (120, 2, D("20.00"), 1.0), (150, 2, D("20.00"), 1.0), (180, 2, D("20.00"), 1.0),
    ]


def test_recovered_lines(spark):
    registry = spark.createDataFrame(registry_rows([("001234", None, "A", None, None), (" 77 ", None, "B", None, None), ("000077", None, "C", None, None)]), OPERATOR_REGISTRY)
    ids = {"1234": "001234", " 1234.0\t": "001234", "001234": "001234", "77": "77", "77.0": "000077", "999": "999", "999.0": "999.0", "": "", None: None}
    amounts = {
        "1234,56": "1234.56", " -1.234,565 ": "-1234.57", "12,345.67": "12345.67", "1,234": "1.23", "5.00": "5.00",
        "1.234.567": None, "12,34.5": None, "1.23,4": None, "n/d": None, None: None, "1.000.000.000.000.000.000,00": None,
    }
    dates = {"2025-04-01": (2025, "2T2025"), " 31/12/2024 ": (2024, "4T2024"), "31/02/2025": (2025, None), "2025-4-1": (2025, None), None: (2025, None)}
    rows = [statement(i, reg, None, None, "1", text="Evento") for i, reg in enumerate(ids)]
    rows += [statement(100 + i, "001234", None, None, amount, text="Evento") for i, amount in enumerate(amounts)]
    rows += [statement(200 + i, "001234", None, None, "1", "a/2025/extraido/x.txt", text="Evento", date=date) for i, date in enumerate(dates)]
    rows.append(statement(300, "001234", None, None, "1", text="Evento", date="2020-01-01"))
    found = {r.line_no: r for r in recovery.recover_expense_lines(frame(spark, rows), registry).collect()}
    assert len(found) == len(rows)
    for i, (reg, mended) in enumerate(ids.items()):
        assert (found[i].REG_ANS, found[i].reg_ans_reparado) == (mended, (reg or "").strip() != (mended or ""))
    for i, (text, mended) in enumerate(amounts.items()):
        assert (found[100 + i].ValorDespesas, found[100 + i].valor_reparado) == (mended and D(mended), mended is not None and text != "5.00")
    for i, period in enumerate(dates.values()):
        assert (found[200 + i].Ano, found[200 + i].Trimestre, found[200 + i].periodo_reparado) == (*period, period[1] is not None)
    assert (found[300].Ano, found[300].Trimestre, found[300].periodo_reparado) == (2025, "1T2025", False)


def test_discarded_and_used_lines_add_up(spark, sf_small):
    audit = jobs.discarded_expense_audit(spark, sf_small).selectExpr("sum(descartadas) n", "sum(valor_perdido) lost").first()
    report = jobs.quality_report(spark, sf_small).first()
    used = jobs.expense_summary(spark, sf_small).selectExpr("sum(TotalDespesas) total").first().total
    positive = ledger.validate(jobs.enrich_expense_lines(spark, sf_small)).filter("ValorDespesas_num > 0").selectExpr("sum(ValorDespesas_num) total").first().total
    assert audit.n == report.linhas_validadas - report.linhas_validas
    assert audit.lost + used == positive
