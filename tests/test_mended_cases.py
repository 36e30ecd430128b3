"""Cases that once gave wrong rows or stopped a job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from balancete.operators.approx import approx_operators_by_state
from balancete.operators.requests import request_load_by_client
from balancete.plans import marts
from balancete.sources import sinks
from balancete.streaming.jobs import LINE_COLUMNS, row_digest


def test_active_days_are_utc_days(spark):
    rows = [(i, dt.datetime(2025, 10, 2, hour, tzinfo=dt.timezone.utc), "GET", "/api/estatisticas", None, None, None, "c") for i, hour in enumerate((1, 20))]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, method string, path string, q string, page int, limit int, client_id string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert request_load_by_client(requests).first()["active_days"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_empty_operator_id_counts(spark):
    lines = spark.createDataFrame([("SP", 2025, "1T2025", i) for i in ("", "a", "a", None)], "UF string, Ano int, Trimestre string, REG_ANS string")
    assert approx_operators_by_state(lines).first()["operadoras_aprox"] == 2


def test_digest_keeps_fields_apart(spark):
    row = {c: F.lit(None).cast("timestamp" if c == "loaded_at" else "string") for c in LINE_COLUMNS}
    a, b = LINE_COLUMNS[2:4]
    rows = [row | {a: F.lit("x\u0001v1:y"), b: F.lit("z")}, row | {a: F.lit("x"), b: F.lit("v1:y\u0001z")}]
    frames = [spark.range(1).select(*(v.alias(k) for k, v in r.items())).select(row_digest()) for r in rows]
    assert frames[0].first() != frames[1].first()


def test_digest_tells_the_repeated_hour_apart(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = {c: F.lit(None).cast("string") for c in LINE_COLUMNS}
        at = F.timestamp_micros(F.lit(1762061400000000) + F.col("id") * 3_600_000_000)  # 1:30 twice, as clocks go back
        digests = spark.range(2).select(*(v.alias(k) for k, v in (row | {"loaded_at": at}).items())).select(row_digest())
        assert digests.distinct().count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("failing", range(3))
def test_failed_write_publishes_nothing(spark, tmp_path, monkeypatch, failing):
    database = f"publication_{failing}"
    sinks.create_database(spark, database, str(tmp_path))
    for table in marts.PUBLISHED:
        sinks.publish_version(spark, database, table, *sinks.write_version(spark.range(3), database, table, str(tmp_path)))
    write, calls = sinks.write_version, []

    def write_or_fail(df, *args, **kwargs):
        calls.append(1)
        if len(calls) == failing + 1:
            raise OSError("made up for the test")
        return write(spark.range(9), *args)

    monkeypatch.setattr(sinks, "write_version", write_or_fail)
    monkeypatch.setattr(marts.summaries, "expense_summary", lambda df: df)
    lines = spark.range(1).select(*(F.lit(None).cast("string").alias(c) for c in marts.PUBLISHED_LINE_COLUMNS))
    registry = spark.range(1).select(*(F.lit("x").alias(c) for c in ("REGISTRO_OPERADORA", "CNPJ", "Razao_Social", "Nome_Fantasia", "Modalidade", "UF")))
    with pytest.raises(OSError):
        marts.publish_expense_tables(lines, registry, str(tmp_path), database)
    assert [spark.table(f"{database}.{t}").count() for t in marts.PUBLISHED] == [3, 3, 3]
    calls.extend([1] * 9)
    marts.publish_expense_tables(lines, registry, str(tmp_path), database)
    assert [spark.table(f"{database}.{t}").count() for t in marts.PUBLISHED] == [9, 9, 9]
