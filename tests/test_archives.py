"""ZIP archives: expansion, header roles and consolidation against plain Python reads."""

import csv
import datetime as dt
import hashlib
import io
import zipfile
from decimal import Decimal

import pytest

from balancete.operators import archive_ledgers
from balancete.plans.loads import newest_copies
from balancete.sources import archives
from balancete.sources.tables import LEDGER_ARCHIVES, ledger_archives


def make_zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


# Made-up ledger members with differing header layouts.
GOOD = make_zip({
    "1T2025.csv": "﻿REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n100;Despesas;10.00\r\n200;\"Eventos; a \"\"x\"\"\";20.50\r\n",
    "2T2025.txt": "saldo final;Reg Ans;Descricao_Conta\n5,00;300;Sinistros\n7.00;400;Receita",
    "notes.pdf": "not a ledger\n",
})
ODD = make_zip({
    "3T2025.CSV": "\"REG_ANS\";\"DESCRICAO\";\"DESCRICAO_EXTRA\";\"VL_SALDO_FINAL\"\n100;x;Eventos;1\n",
    "4T2025.csv": "REG_ANS;DESCRIÇÃO;VL_SALDO_FINAL\n100;Despesas;1\n",
    "1T2024.csv": "DESCRICAO;VL_SALDO_FINAL\nDespesas;1\n",
    "2T2024.csv": "",
    "3T2024.csv": "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n100;Despesas 5\" tubo;10.00\n200;\"Eventos;11.00\n300;Eventos;12.00\n400;Eventos\n",
})
EMPTY = make_zip({})
TRUNCATED = GOOD[: len(GOOD) // 2]

ROWS = [
    ("b/DownloadsAns/2025/good.zip", dt.datetime(2025, 1, 1), len(GOOD), GOOD),
    ("b/DownloadsAns/2025/good.zip", dt.datetime(2025, 1, 2), len(GOOD), GOOD),
    ("b/DownloadsAns/2025/odd.zip", dt.datetime(2025, 1, 1), len(ODD), ODD),
    ("b/DownloadsAns/2025/empty.zip", dt.datetime(2025, 1, 1), len(EMPTY), EMPTY),
    ("b/DownloadsAns/2025/bad.zip", dt.datetime(2025, 1, 3), len(TRUNCATED), TRUNCATED),
    ("b/DownloadsAns/2025/bad.zip", dt.datetime(2025, 1, 4), 7, b"garbage"),
]


@pytest.fixture(scope="module")
def archive_df(spark):
    return spark.createDataFrame([(p, t, n, bytearray(c)) for p, t, n, c in ROWS], LEDGER_ARCHIVES)


def brute_lines(rows):
    out, errors = [], 0
    for path, _, _, content in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            zf.testzip()
        except Exception:
            out.append((path, None, None, None))
            errors += 1
            continue
        for info in zf.infolist():
            text = zf.read(info).decode("utf-8")
            text = text[1:] if text.startswith("﻿") else text
            lines = text.split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            for i, ln in enumerate(lines, start=1):
                out.append((path, info.filename, i, ln[:-1] if ln.endswith("\r") else ln))
    return out, errors


def test_expand_matches_python(archive_df):
    rows = archives.expand_ledger_archives(archive_df).collect()
    got = sorted(((r.path, r.member, r.line_no, r.line) for r in rows), key=str)
    want, _ = brute_lines(ROWS)
    assert got == sorted(want, key=str)
    errors = archives.expand_ledger_archives(archive_df).filter("error IS NOT NULL").collect()
    assert len(errors) == 2 and all(e.member is None and e.line is None for e in errors)


def test_unreadable_archives(archive_df):
    rows = archives.unreadable_archives(archive_df).collect()
    assert [(r.path, r.copies, r.last_modified, r.length) for r in rows] == [
        ("b/DownloadsAns/2025/bad.zip", 2, dt.datetime(2025, 1, 4), 7)
    ]


def test_header_roles(archive_df):
    got = {(r.path, r.member): (r.col_descricao, r.col_reg_ans, r.col_valor, r.usable)
           for r in archives.resolve_file_headers(archive_df).collect()}
    assert got[("b/DownloadsAns/2025/good.zip", "1T2025.csv")] == ("DESCRICAO", "REG_ANS", "VL_SALDO_FINAL", True)
    assert got[("b/DownloadsAns/2025/good.zip", "2T2025.txt")] == ("Descricao_Conta", "Reg Ans", "saldo final", True)
    assert got[("b/DownloadsAns/2025/odd.zip", "3T2025.CSV")] == ("DESCRICAO_EXTRA", "REG_ANS", "VL_SALDO_FINAL", True)
    assert got[("b/DownloadsAns/2025/odd.zip", "4T2025.csv")] == (None, "REG_ANS", "VL_SALDO_FINAL", False)
    assert got[("b/DownloadsAns/2025/odd.zip", "1T2024.csv")] == ("DESCRICAO", None, "VL_SALDO_FINAL", False)
    assert ("b/DownloadsAns/2025/good.zip", "notes.pdf") not in got
    assert got[("b/DownloadsAns/2025/odd.zip", "2T2024.csv")] == (None, None, None, False)
    assert archives.resolve_file_headers(archive_df).count() == 9


def test_consolidate_archives(archive_df):
    rows = archive_ledgers.consolidate_records(archives.ledger_records(archive_df)).collect()
    got = sorted(((r.member, r.REG_ANS, r.ValorDespesas, r.Ano, r.Trimestre) for r in rows), key=str)
    good = [("1T2025.csv", "100", Decimal("10.00"), 2025, "1T2025"), ("1T2025.csv", "200", Decimal("20.50"), 2025, "1T2025"),
            ("2T2025.txt", "300", None, 2025, None)]
    odd = [("3T2025.CSV", "100", Decimal("1.00"), 2025, None), ("3T2024.csv", "100", Decimal("10.00"), 2025, "3T2024"),
           ("3T2024.csv", "200", None, 2025, "3T2024"),  # its open quote takes in the amount
           ("3T2024.csv", "300", Decimal("12.00"), 2025, "3T2024"), ("3T2024.csv", "400", None, 2025, "3T2024")]
    assert got == sorted(good * 2 + odd, key=str)


def test_skipped_sources(archive_df):
    skipped = archive_ledgers.skipped_sources(archives.ledger_records(archive_df)).collect()
    assert sorted((r.path.split("/")[-1], r.member, r.copies) for r in skipped if r.member) == [
        ("odd.zip", "1T2024.csv", 1), ("odd.zip", "2T2024.csv", 1), ("odd.zip", "4T2025.csv", 1)]
    assert sum(r.copies for r in skipped if not r.member) == 2


def test_consolidate_matches_csv_module(spark, sf_small):
    """The landed archives consolidate like a plain csv-module read of every member."""
    df = ledger_archives(spark, sf_small)
    rows = [(r.path, bytes(r.content)) for r in df.collect()]
    want = []
    for path, content in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            zf.testzip()
        except Exception:
            continue
        year = [p for p in path.split("/") if len(p) == 4 and p.isdigit()]
        for info in zf.infolist():
            if not info.filename.lower().endswith((".csv", ".txt")):
                continue
            text = zf.read(info).decode("utf-8").lstrip("﻿")
            recs = list(csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"'))
            if not recs:
                continue
            names = [h.strip().upper() for h in recs[0]]

            def last(*needles):
                idx = [i for i, n in enumerate(names) if any(x in n for x in needles)]
                return idx[-1] if idx else None

            d, r, v = last("DESCRICAO"), last("REG_ANS", "REG ANS"), last("VL_SALDO_FINAL", "SALDO FINAL")
            if None in (d, r, v):
                continue
            for rec in recs[1:]:
                get = lambda i: (rec[i] if i < len(rec) and rec[i] != "" else None)
                desc = get(d)
                if desc is None or not any(k in desc.lower() for k in ("despesa", "sinistro", "evento")):
                    continue
                want.append((path, info.filename, get(r)))
    got = [(r.path, r.member, r.REG_ANS) for r in
           archive_ledgers.consolidate_records(archives.ledger_records(df)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_conflicting_deliveries(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    zips = [
        ("a/2025/1T2025.zip", day(1), {"1T2025.csv": "x\n", "2T2025.csv": "same\n"}),
        ("a/2025/1T2025.zip", day(3), {"1T2025.csv": "x\n"}),
        ("b/2025/1T2025.zip", day(2), {"1T2025.csv": "x\r\n", "2T2025.csv": "same\n", "notes.pdf": "1"}),
        ("c/2025/1T2025.zip", day(2), {"1T2025.csv": "x\n", "notes.pdf": "2"}),
        ("c/2024/1T2025.zip", day(2), {"1T2025.csv": "another year\n"}),
        ("d/2023/1T2025.zip", day(2), {"1T2025.csv": "one path"}), ("d/2023/1T2025.zip", day(4), {"1T2025.csv": "only"}),
    ]
    rows = [(path, at, 1, bytearray(make_zip(files))) for path, at, files in zips] + [("e/2025/x.zip", day(1), 1, bytearray(b"garbage"))]
    found = archive_ledgers.archive_member_duplicates(archives.member_digests(spark.createDataFrame(rows, LEDGER_ARCHIVES)))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, found.collect()), key=lambda r: r[3]) == [
        (2025, "1T2025.csv", digest("x\n"), 2, 2, "a/2025/1T2025.zip", day(1), day(3)),
        (2025, "1T2025.csv", digest("x\r\n"), 3, 1, "b/2025/1T2025.zip", day(2), day(2)),
    ]


def test_newest_readable_copies(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    good = {d: bytearray(make_zip({"1T2025.csv": str(d)})) for d in (1, 2, 3)}
    landed = spark.createDataFrame([
        ("a/1.zip", day(1), 1, good[1]), ("b/1.zip", day(2), 1, good[2]), ("b/1.zip", day(2), 1, good[2]),
        ("b/1.zip", day(3), 1, good[3][:60]), ("a/2.zip", day(1), 1, bytearray(b"garbage")), ("a/3.zip", day(9), 1, good[3]),
    ], LEDGER_ARCHIVES)
    manifest = spark.createDataFrame([("u1", "a/1.zip"), ("u1", "b/1.zip"), ("u1", "b/1.zip"), ("u2", "a/2.zip"), ("u3", "a/3.zip")], "url string, destino string")
    latest = spark.createDataFrame([("u1",), ("u2",)], "url string")
    copies = newest_copies(latest, manifest, landed).collect()
    assert [(r.url, r.path, r.modificationTime, r.content) for r in copies] == [("u1", "b/1.zip", day(2), good[2])]
