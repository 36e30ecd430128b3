"""Small hand-checkable inputs built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from balancete.sources.tables import LEDGER_LINES, OPERATOR_REGISTRY, REGISTRY_COLUMNS

T0 = dt.datetime(2025, 11, 1, 12, 0, 0)


def ledger_rows(files: dict[str, list[tuple[str | None, str | None, str | None]]]) -> list[tuple]:
    """(source_file, line_no, DATA, REG_ANS, CD_CONTA, DESCRICAO, VL_INI, VL_FINAL, loaded_at) rows."""
    rows = []
    for path, lines in files.items():
        for i, (reg, desc, amount) in enumerate(lines, start=2):
            rows.append((path, i, "2025-03-31", reg, None, desc, None, amount, T0))
    return rows


# Three quarterly files; the second has a padded operator id and comma amount.
GOLDEN_FILES = {
    "DownloadsAns/2025/extraido/1T2025.csv": [
        ("100", "Despesas administrativas", "100.00"),
        ("100", "EVENTOS CONHECIDOS", "300.00"),
        ("200", "Sinistros a liquidar", "50.00"),
        ("300", "Despesa comercial", "-20.00"),
        ("400", "Eventos", "10.00"),
        ("999", "Eventos", "1000.00"),
        ("100", "Receita", "5000.00"),
    ],
    "DownloadsAns/2025/extraido/2T2025.csv": [
        (" 100 ", "Eventos", "500.00"),
        ("200", "Eventos", "1234,56"),
        ("300", "Despesas", "0"),
        ("500", "Sinistro", "70.00"),
        ("100", "", "9.00"),
    ],
    "DownloadsAns/2025/extraido/3T2025.csv": [
        ("100", "Eventos", "600.00"),
        ("200", "Eventos", "25.00"),
        ("300", "Despesas", "80.00"),
        ("200", "Eventos", "n/d"),
    ],
}

# Registry: a branch sharing id 400, an operator without tax id and a blank name.
GOLDEN_REGISTRY = [
    ("100", "01234567000189", "Saúde Alfa", "Cooperativa", "SP"),
    ("200", "12.345.678/0001-90", "Beta", "Autogestão", "RJ"),
    ("300", "123", "Gama", "Seguradora", "SP"),
    ("400", "44444444000144", "Delta", "Filantropia", "MG"),
    ("400", "44444444000225", "Delta Filial", "Filantropia", "MG"),
    ("500", None, "  ", "Cooperativa", "RS"),
]


def registry_rows(short_rows: list[tuple]) -> list[tuple]:
    out = []
    for reg, cnpj, name, modality, uf in short_rows:
        row = dict.fromkeys(REGISTRY_COLUMNS)
        row.update(REGISTRO_OPERADORA=reg, CNPJ=cnpj, Razao_Social=name, Modalidade=modality, UF=uf)
        out.append(tuple(row[c] for c in REGISTRY_COLUMNS))
    return out


def golden_frames(spark):
    lines = spark.createDataFrame(ledger_rows(GOLDEN_FILES), LEDGER_LINES)
    registry = spark.createDataFrame(registry_rows(GOLDEN_REGISTRY), OPERATOR_REGISTRY)
    return lines, registry
