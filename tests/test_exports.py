"""What jobs write beside their result: stage files, reports, and tables that a failed run leaves alone."""

import pytest

import compare
from balancete.plans import jobs, loads, marts
from balancete.sources import tables
from balancete.sources.text_files import read_typed
from fixtures import golden_frames


def same(a, b):
    return compare.same_multiset(compare.spark_rows(a), compare.spark_rows(b))


@pytest.fixture
def work_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    return tmp_path


@pytest.mark.parametrize("job, name", [
    (jobs.consolidate_expense_lines, "consolidated"), (jobs.enrich_expense_lines, "enriched"),
    (jobs.validate_expense_lines, "validated"), (jobs.expense_summary, "summary"),
])
def test_exported_stages_equal_the_result(spark, odd_dir, work_dir, job, name):
    result = job(spark, odd_dir)
    written = sorted(work_dir.glob(f"{name}-csv*"))
    assert len(written) == 1 + (name == "consolidated")
    for path in written:
        assert same(read_typed(spark, str(path), dict(result.dtypes)), read_typed(spark, str(written[0]), dict(result.dtypes)))
        assert read_typed(spark, str(path), dict(result.dtypes)).count() == result.count()
    kept = result.columns[1]
    assert same(read_typed(spark, str(written[0]), dict(result.dtypes)).select(kept), result.select(kept))


def test_skipped_files_are_listed(spark, odd_dir, work_dir):
    jobs.consolidate_expense_lines(spark, odd_dir)
    listed = read_typed(spark, f"{work_dir}/skipped-files", {"source_file": "string", "reason": "string", "lines": "long"})
    assert same(listed, jobs.skipped_ledger_files(spark, odd_dir))


def test_archive_run_writes_rows_and_problems(spark, odd_dir, work_dir):
    result = jobs.consolidate_archive_ledgers(spark, odd_dir)
    assert same(read_typed(spark, f"{work_dir}/archive-ledgers/consolidated", dict(result.dtypes)), result)
    skipped = read_typed(spark, f"{work_dir}/archive-ledgers/skipped", {"path": "string", "member": "string", "problem": "string", "copies": "long"})
    unreadable = jobs.unreadable_archives(spark, odd_dir)
    assert same(skipped.filter("member is null").select("path").distinct(), unreadable.select("path"))


def test_latest_archives_run(spark, sf_small, tmp_path):
    landed = tables.ledger_archives(spark, sf_small)
    args = [tables.listing_pages(spark, sf_small), tables.archive_manifest(spark, sf_small), landed, tables.operator_registry(spark, sf_small)]
    summary = loads.refresh_from_latest_archives(*args, f"{tmp_path}/a")
    columns = dict(summary.dtypes)
    assert same(read_typed(spark, f"{tmp_path}/a/agregado", columns), summary)
    twice = loads.refresh_from_latest_archives(args[0], args[1].union(args[1]), landed.union(landed), args[3], f"{tmp_path}/b")
    assert same(twice, summary)
    none = loads.refresh_from_latest_archives(args[0], args[1], landed.limit(0), args[3], f"{tmp_path}/c")
    assert none.count() == 0
    latest = jobs.discover_latest_archives(spark, sf_small)
    assert read_typed(spark, f"{tmp_path}/c/sem_copia", {"url": "string"}).count() == latest.count() > 0


@pytest.mark.parametrize("step", ["quality_report", "write_expense_tables"])
def test_failed_refresh_leaves_published_tables(spark, tmp_path, monkeypatch, step):
    lines, registry = golden_frames(spark)
    database = f"failed_{step}"
    first = marts.refresh_expense_marts(lines, registry, f"{tmp_path}/1", database).collect()
    before = [spark.table(f"{database}.{t}").count() for t in marts.PUBLISHED]

    def fail(*args):
        raise OSError("made up for the test")

    monkeypatch.setattr(marts.quality if step == "quality_report" else marts, step, fail)
    with pytest.raises(OSError):
        marts.refresh_expense_marts(lines.limit(3), registry, f"{tmp_path}/2", database)
    assert [spark.table(f"{database}.{t}").count() for t in marts.PUBLISHED] == before
    assert spark.table(f"{database}.despesas_agregadas").count() == len(first)


def test_consolidated_export_keeps_the_id_as_delivered(spark, tmp_path):
    marts.refresh_expense_marts(*golden_frames(spark), str(tmp_path), "ids_as_delivered")
    ids = read_typed(spark, f"{tmp_path}/csv/consolidado_despesas", {"REG_ANS": "string"})
    assert ids.filter("REG_ANS = ' 100 '").count() == 1
