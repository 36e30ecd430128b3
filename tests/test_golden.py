"""The ledger chain and its queries on a hand-checkable three-file ledger."""

from decimal import Decimal

import pytest

from balancete.operators import directory, ledger, quality, summaries
from fixtures import golden_frames


@pytest.fixture(scope="module")
def golden(spark):
    lines, registry = golden_frames(spark)
    validated = ledger.validated_lines(lines, registry).cache()
    return lines, registry, validated


def test_stage_counts(golden):
    lines, registry, validated = golden
    assert ledger.consolidate(lines).count() == 14
    assert validated.count() == 15
    marked = ledger.validated_lines(lines, registry, mark_first_match=True)
    r = quality.quality_report(marked).first().asDict()
    assert r["linhas_consolidadas"] == 14
    assert r["linhas_validadas"] == 15
    assert r["n_valor_invalido"] == 2
    assert r["n_valor_negativo_ou_zero"] == 2
    assert r["n_sem_cadastro"] == 2
    assert r["n_reg_ans_duplicado_cad"] == 2
    assert r["n_cnpj_invalido"] == 5
    assert r["n_razao_vazia"] == 2
    assert r["linhas_validas"] == 9


def test_validate_keeps_rows_and_flags_never_null(golden):
    _, _, validated = golden
    flags = [c for c in validated.columns if c.startswith("flag_")]
    assert validated.columns == ledger.VALIDATED_COLUMNS
    for f in flags:
        assert validated.filter(validated[f].isNull()).count() == 0


def test_expense_summary(golden):
    _, _, validated = golden
    rows = [tuple(r) for r in summaries.expense_summary(validated).collect()]
    assert [(r[0], r[1], r[2]) for r in rows] == [
        ("Saúde Alfa", "SP", Decimal("1500.00")),
        ("Gama", "SP", Decimal("80.00")),
        ("Beta", "RJ", Decimal("75.00")),
        ("Delta", "MG", Decimal("10.00")),
        ("Delta Filial", "MG", Decimal("10.00")),
    ]
    assert rows[0][3] == 375.0 and rows[0][4] == pytest.approx(221.7356, abs=1e-4)
    assert rows[1][4] is None and rows[2][4] == pytest.approx(17.6777, abs=1e-4)


def test_decimal_comma_option(spark, golden):
    lines, registry, _ = golden
    v = ledger.validated_lines(lines, registry, decimal_sep=",")
    beta = summaries.expense_summary(v).filter("RazaoSocial = 'Beta'").first()
    # 1234,56 is read; 50.00 and 25.00 lose their point and become 5000 and 2500.
    assert beta.TotalDespesas == Decimal("8734.56")


def test_top_states_and_breakdown(golden):
    _, _, validated = golden
    states = [(r.UF, r.total_despesas_uf) for r in summaries.top_states(validated).collect()]
    assert states == [("SP", Decimal("1560.00")), (None, Decimal("1000.00")), ("RJ", Decimal("75.00")),
                      ("RS", Decimal("70.00")), ("MG", Decimal("20.00"))]
    breakdown = [(r.UF, r.RazaoSocial, r.total_operadora_uf) for r in summaries.state_breakdown(validated).collect()]
    assert breakdown[0] == (None, None, Decimal("1000.00"))
    assert ("SP", "Gama", Decimal("60.00")) in breakdown
    assert len(breakdown) == 7


def test_growth_and_above_average(golden):
    _, _, validated = golden
    growth = [(r.RazaoSocial, r.crescimento_percentual) for r in summaries.top_growth(validated, k=6).collect()]
    assert growth[0] == ("Saúde Alfa", 50.0)
    assert growth[-2] == ("Beta", -50.0)
    assert growth[-1] == ("Gama", None)
    above = [tuple(r) for r in summaries.above_average(validated).collect()]
    assert above == [("Saúde Alfa", "SP", 3)]


def test_directory_queries(golden):
    _, _, validated = golden
    page = directory.list_operators_page(validated)
    assert page.first().total == 7
    names = [r.RazaoSocial for r in page.collect()]
    assert names == ["  ", "Beta", "Delta", "Delta Filial", "Gama", "Saúde Alfa", None]
    p2 = [r.RazaoSocial for r in directory.list_operators_page(validated, page=2, limit=2).collect()]
    assert p2 == ["Delta", "Delta Filial"]
    assert directory.list_operators_page(validated, q="DELTA").first().total == 2
    assert directory.list_operators_page(validated, q="0001").first().total == 3
    assert directory.list_operators_page(validated, q="(").count() == 0
    with pytest.raises(ValueError):
        directory.list_operators_page(validated, page=0)
    with pytest.raises(ValueError):
        directory.list_operators_page(validated, limit=101)
    with pytest.raises(ValueError):
        directory.search_operators_regex(validated, "(")
    detail = directory.operator_detail(validated, "01234567000189").collect()
    assert [(r.RazaoSocial, r.Modalidade, r.UF) for r in detail] == [("Saúde Alfa", "Cooperativa", "SP")]
    assert directory.operator_detail(validated, "1234567000189").count() == 0
    hist = [(r.Trimestre, r.ValorDespesas_num) for r in directory.operator_expense_history(validated, "12.345.678/0001-90").collect()]
    assert hist == [("1T2025", Decimal("50.00")), ("2T2025", None), ("3T2025", Decimal("25.00")), ("3T2025", None)]


def test_overall_statistics(golden):
    _, _, validated = golden
    r = directory.overall_statistics(validated).first()
    assert r.total_despesas == Decimal("2745.00")
    assert r.media_despesas == pytest.approx(249.5455, abs=1e-4)
    assert [(t.RazaoSocial, t.TotalDespesas) for t in r.top5_operadoras] == [
        ("Saúde Alfa", Decimal("1500.00")), ("Gama", Decimal("80.00")), ("Beta", Decimal("75.00")),
        ("Delta", Decimal("10.00")), ("Delta Filial", Decimal("10.00")),
    ]


def test_overall_statistics_empty(spark, golden):
    _, _, validated = golden
    r = directory.overall_statistics(validated.limit(0)).first()
    assert r.total_despesas == Decimal("0.00") and r.media_despesas is None and r.top5_operadoras == []


def test_quality_report_empty_input(spark, golden):
    lines, registry, _ = golden
    marked = ledger.validated_lines(lines.limit(0), registry, mark_first_match=True)
    r = quality.quality_report(marked).collect()
    assert len(r) == 1 and all(v == 0 for v in r[0])


def test_collated_breakdown_law(spark):
    """Names differing only in case, accents or trailing spaces group together."""
    from balancete.sources.tables import LEDGER_LINES, OPERATOR_REGISTRY
    from fixtures import ledger_rows, registry_rows

    lines = spark.createDataFrame(ledger_rows({"a/2025/extraido/1T2025.csv": [
        ("1", "Eventos", "10.00"), ("2", "Eventos", "20.00"), ("3", "Eventos", "30.00")]}), LEDGER_LINES)
    registry = spark.createDataFrame(registry_rows([
        ("1", "1", "Saúde", "x", "SP"), ("2", "2", "SAUDE", "x", "sp"), ("3", "3", "saude ", "x", "SP ")]),
        OPERATOR_REGISTRY)
    v = ledger.validated_lines(lines, registry)
    assert summaries.state_breakdown(v).count() == 3
    rows = summaries.state_breakdown(v, collated=True).collect()
    assert [(r.UF, r.RazaoSocial, r.total_operadora_uf) for r in rows] == [("SP", "SAUDE", Decimal("60.00"))]
