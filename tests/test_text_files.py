"""Plain text files: headers by file, fields by position, encodings, and exports read back."""

import datetime as dt
from decimal import Decimal

from balancete.operators.landed_ledgers import consolidate_landed_files, landed_ledger_lines
from balancete.sources.sinks import write_csv
from balancete.sources.text_files import read_exported, read_typed

# Made-up ledger files with differing layouts.
FILES = {
    "a b/2025/extraido/1T2025.csv": 'DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL\n2025-01-01; 0100;Despesas 5" tubo;10.00\n2025-01-01;200;"Eventos; a ""x""\nna outra linha";20.505\nx;1;Receita;9\n',
    "a b/2025/extraido/2T2025.txt": '﻿"saldo final";"Reg Ans";"Descricao_Conta"\r\n"5,00";"";"Sinistros"\r\n7;300;despesa\r\n',
    "a b/2025/extraido/[x]+100% ü/3T2025.csv": 'DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL\n2025-01-01;400;Evento;-1\n2025-01-01;400\n',
    "a b/2025/extraido/deep/4T2025.csv": "REG_ANS;DESCRIÇÃO;VL_SALDO_FINAL\n100;Despesas;1\n",
    "a b/2025/extraido/empty.csv": "",
    "a b/2025/extraido/notes.pdf": "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n100;Despesas;1\n",
    "a b/2025/1T2025.csv": "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n100;Despesas;1\n",
}


def test_landed_files(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    lines, skipped = landed_ledger_lines(spark, str(tmp_path))
    got = {tuple(r) for r in consolidate_landed_files(lines).collect()}
    one, two, three = list(FILES)[:3]
    assert got == {
        (one, " 0100", Decimal("10.00"), 2025, "1T2025", False),
        (one, "200", Decimal("20.51"), 2025, "1T2025", False),
        (two, None, None, 2025, None, False),
        (two, "300", Decimal("7.00"), 2025, None, False),
        (three, "400", Decimal("-1.00"), 2025, "3T2025", True),
    }
    assert '"x"\nna outra linha' in lines.filter("REG_ANS = '200'").first().DESCRICAO
    left_out = [name for name in list(FILES)[3:] if FILES[name]]
    assert dict(skipped.collect()) == dict(zip(left_out, ["missing_column", "unsupported_extension", "outside_extraido"]))


def test_no_landed_files(spark, tmp_path):
    lines, skipped = landed_ledger_lines(spark, str(tmp_path))
    assert consolidate_landed_files(lines).collect() == [] == skipped.collect()


def test_exports_read_back_equal(spark, tmp_path):
    schema = "id string, amount decimal(18,2), ano int, flag boolean, name string, at date"
    rows = [
        ("007", Decimal("1.50"), 2025, True, ' Saúde, "Alfa" ; \n linha ', dt.date(2025, 1, 1)),
        (None, None, None, None, None, None),
        ("  x  ", Decimal("0.00"), 0, False, '"', None),
        ("\\", Decimal("-9999999999999999.99"), -1, True, 'a\\"b', None),
    ]
    df = spark.createDataFrame(rows, schema)
    columns = dict(df.dtypes)
    for compression in (None, "gzip"):
        path = f"{tmp_path}/{compression}"
        write_csv(df, path, compression=compression)
        back = read_typed(spark, path, columns)
        assert back.dtypes == df.dtypes
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_fields_by_position_in_another_encoding(spark, tmp_path):
    (tmp_path / "registry.csv").write_bytes('Código;Nome;Extra;Valor\n007;"São João; ""Ç""\nfilial";x;\n008;;;abc;more\n'.encode("iso-8859-1"))
    rows = read_typed(spark, str(tmp_path), {"id": "string", "name": "string", "extra": None, "n": "int"}, sep=";", encoding="ISO-8859-1")
    assert sorted(map(tuple, rows.collect())) == [("007", 'São João; "Ç"\nfilial', None), ("008", None, None)]


def test_large_exports_are_split(spark, tmp_path):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        for name, text in {"plain": 'Saúde, "Alfa"', "broken": 'Saúde, "Alfa"\r\nlinha'}.items():
            rows = spark.range(0, 2000, 1, 1).selectExpr("id", f"if(id = 1500, '{text}', 'x') name")
            write_csv(rows, f"{tmp_path}/{name}")
            back = read_exported(spark, f"{tmp_path}/{name}", dict(rows.dtypes))
            assert sorted(back.collect()) == rows.collect()
            assert (back.rdd.getNumPartitions() > 1) == (name == "plain")
    finally:
        spark.conf.set(size, before)
