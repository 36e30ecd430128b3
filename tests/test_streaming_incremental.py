"""Restartable streams and batch-split invariance of the incremental jobs."""

import tempfile

import pytest
from pyspark.sql import functions as F

import compare
from balancete.operators import ledger, summaries
from balancete.plans import incremental
from balancete.sources import tables
from balancete.sources.tables import LEDGER_LINES
from balancete.streaming import jobs as sj


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    """The small ledger split by load time into four files of a landing folder."""
    lines = tables.ledger_lines(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="landing-")
    bounds = lines.approxQuantile("line_no", [0.25, 0.5, 0.75], 0.0)
    parts = []
    edges = [None, *bounds, None]
    for i in range(4):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("line_no") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("line_no") <= edges[i + 1])
        parts.append(lines.filter(cond))
    return lines, parts, folder


def drain_in_two_runs(spark, parts, folder, start):
    """Land two files, run, stop; land the rest, restart from the same checkpoint."""
    work = tempfile.mkdtemp(prefix="stream-")
    sink, ckpt = f"{work}/sink", f"{work}/ckpt"
    src = f"{folder}/{start.__name__}"
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(f"{src}/part{i}")
    sj.run_to_end(start(sj.read_stream(spark, f"{src}/*", LEDGER_LINES), sink, ckpt))
    for i, p in enumerate(parts[2:], start=2):
        p.coalesce(1).write.parquet(f"{src}/part{i}")
    sj.run_to_end(start(sj.read_stream(spark, f"{src}/*", LEDGER_LINES), sink, ckpt))
    # A third run with nothing new must not re-emit anything.
    sj.run_to_end(start(sj.read_stream(spark, f"{src}/*", LEDGER_LINES), sink, ckpt))
    return sink


def test_ingest_survives_restart(spark, landed):
    lines, parts, folder = landed
    sink = drain_in_two_runs(spark, parts, folder, sj.start_ledger_ingest)
    got = compare.spark_rows(spark.read.parquet(sink))
    want = compare.spark_rows(ledger.consolidate(lines, keep=sj.INGEST_KEYS))
    assert compare.same_multiset(got, want), compare.diff(got, want)


def test_dedup_survives_restart(spark, landed):
    lines, parts, folder = landed
    sink = drain_in_two_runs(spark, parts, folder, sj.start_dedup)
    got = compare.spark_rows(spark.read.parquet(sink))
    want = compare.spark_rows(lines.distinct())
    assert compare.same_multiset(got, want), compare.diff(got, want)


def test_quality_counts_survive_restart(spark, landed):
    lines, parts, folder = landed
    sink = drain_in_two_runs(spark, parts, folder, sj.start_quality_counts)
    got = compare.spark_rows(sj.latest_rows(spark, sink, ["Ano", "Trimestre"]))
    want = compare.spark_rows(sj.quality_counts(ledger.consolidate(lines)))
    assert compare.same_multiset(got, want), compare.diff(got, want)


def test_late_alerts_survive_restart(spark, landed):
    lines, parts, folder = landed
    sink = drain_in_two_runs(spark, parts, folder, sj.start_late_alerts)
    from balancete.operators.versions import late_arriving_lines

    got = compare.spark_rows(spark.read.parquet(sink))
    want = compare.spark_rows(late_arriving_lines(ledger.with_file_period(lines)))
    assert compare.same_multiset(got, want)


def test_state_totals_survive_restart(spark, landed, sf_small):
    lines, parts, folder = landed
    registry = tables.operator_registry(spark, sf_small)

    def start_state_totals(stream, sink, checkpoint):
        return sj.start_state_totals(stream, registry, sink, checkpoint)

    sink = drain_in_two_runs(spark, parts, folder, start_state_totals)
    got = compare.spark_rows(sj.latest_rows(spark, sink, ["UF"]))
    want = compare.spark_rows(sj.state_totals(ledger.validated_lines(lines, registry)))
    assert compare.same_multiset(got, want), compare.diff(got, want)


def test_request_counts_survive_restart(spark):
    """A request logged again after the restart counts once; clients seen in both runs count once."""
    work = tempfile.mkdtemp(prefix="requests-")
    runs = [
        [(1, "10:05", "a"), (2, "10:10", "b"), (2, "10:10", "b"), (3, "10:20", None)],
        [(2, "10:10", "b"), (4, "10:40", "a"), (5, "11:00", "a"), (6, "11:01", "c")],
    ]
    for i, requests in enumerate(runs):
        rows = [(n, f"2025-10-01 {at}:00", "/api/operadoras", client) for n, at, client in requests]
        landed = spark.createDataFrame(rows, "request_id long, at string, path string, client_id string")
        landed = landed.select("request_id", F.to_timestamp("at").alias("requested_at"), "path", "client_id")
        landed.coalesce(1).write.parquet(f"{work}/landed/part{i}")
        stream = sj.read_stream(spark, f"{work}/landed/*", landed.schema)
        sj.run_to_end(sj.start_request_counts(stream, f"{work}/sink", f"{work}/checkpoint"))
    got = {r["window_start"].hour: (r["requests"], r["clients"]) for r in sj.hourly_request_counts(spark, f"{work}/sink").collect()}
    assert sorted(got.values()) == [(2, 2), (4, 2)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]])
def test_upsert_any_batch_order(spark, sf_small, order):
    lines = tables.ledger_lines(spark, sf_small)
    store = tempfile.mkdtemp(prefix="deliveries-") + "/store"
    part = F.pmod(F.xxhash64("source_file", "line_no", "loaded_at"), F.lit(4))
    for b in order:
        incremental.merge_deliveries(spark, store, lines.filter(part == b))
    got = compare.spark_rows(incremental.current_consolidated(spark, store))
    from balancete.operators.versions import latest_line_versions

    want = compare.spark_rows(ledger.consolidate(latest_line_versions(lines), keep=("source_file", "line_no", "loaded_at")))
    assert compare.same_multiset(got, want), compare.diff(got, want)


@pytest.mark.parametrize("splits", [1, 3])
def test_incremental_summary_equals_full(spark, sf_small, splits):
    lines = tables.ledger_lines(spark, sf_small)
    registry = tables.operator_registry(spark, sf_small)
    state_dir = tempfile.mkdtemp(prefix="summary-")
    cut = lines.approxQuantile("line_no", [i / splits for i in range(1, splits)], 0.0) if splits > 1 else []
    edges = [None, *cut, None]
    version = None
    for i in range(splits):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("line_no") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("line_no") <= edges[i + 1])
        version = incremental.refresh_summary(spark, state_dir, lines.filter(cond), registry, f"part-{i}")
    assert incremental.refresh_summary(spark, state_dir, lines, registry, "part-0") == version  # a replay changes nothing
    got = compare.spark_rows(incremental.summary_from_state(spark.read.parquet(version)))
    want = compare.spark_rows(summaries.expense_summary(ledger.validated_lines(lines, registry)))
    assert compare.same_multiset(got, want), compare.diff(got, want)
