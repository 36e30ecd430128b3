"""Jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed Parquet
tables (ledger_lines, operator_registry, ...) and returns a lazy DataFrame.
Parameters keep the defaults of the published queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import directory as dirops
from balancete.operators import files, ledger, summaries
from balancete.session import new_work_dir, stage
from balancete.sources import sinks, tables


def validated(spark: SparkSession, data_dir: str, decimal_sep: str = ".") -> DataFrame:
    return ledger.validated_lines(
        tables.ledger_lines(spark, data_dir), tables.operator_registry(spark, data_dir), decimal_sep=decimal_sep
    )


def _exported(df: DataFrame, name: str, compressed: bool = False) -> DataFrame:
    """Compute ``df`` once, write it as CSV (and as compressed CSV), and return what was computed."""
    staged = stage(df, name)
    sinks.write_csv(staged, new_work_dir(df.sparkSession, f"{name}-csv"))
    if compressed:
        sinks.write_csv(staged, new_work_dir(df.sparkSession, f"{name}-csv-gz"), compression="gzip")
    return staged


def consolidate_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the landed lines; export them as CSV and list the files that were skipped."""
    lines = tables.ledger_lines(spark, data_dir)
    sinks.report_skipped(files.skipped_ledger_files(lines), "ledger files", new_work_dir(spark, "skipped-files"))
    return _exported(ledger.consolidate(lines), "consolidated", compressed=True)


def enrich_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate and enrich the landed lines; export them as CSV."""
    lines = ledger.consolidate(tables.ledger_lines(spark, data_dir))
    return _exported(ledger.enrich(lines, tables.operator_registry(spark, data_dir)), "enriched")


def validate_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain up to the quality flags; export the lines as CSV."""
    return _exported(validated(spark, data_dir), "validated")


def expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain; export the summary as CSV."""
    return summaries.in_summary_order(_exported(summaries.expense_summary(validated(spark, data_dir)), "summary"))


def expense_summary_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.expense_summary(validated(spark, data_dir, decimal_sep=","))


def top_growth_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_growth(validated(spark, data_dir))


def top_growth_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_growth(validated(spark, data_dir), collated=True)


def top_expense_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_states(validated(spark, data_dir))


def state_operator_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.state_breakdown(validated(spark, data_dir))


def state_breakdown_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.state_breakdown(validated(spark, data_dir), collated=True)


def above_average_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.above_average(validated(spark, data_dir))


def operator_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.operator_quarter_totals(validated(spark, data_dir))


def quarter_line_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.quarter_line_means(validated(spark, data_dir))


def operator_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.operator_period_bounds(validated(spark, data_dir))


def state_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.state_quarter_totals(validated(spark, data_dir))


def modality_expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.modality_summary(validated(spark, data_dir))


def top_operators_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_operators_per_state(validated(spark, data_dir))


def operator_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.operator_state_share(validated(spark, data_dir))


def quarter_over_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.quarter_over_quarter_growth(validated(spark, data_dir))


def quarter_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.quarter_coverage_gaps(validated(spark, data_dir))


def list_operators_page(
    spark: SparkSession, data_dir: str, page: int = 1, limit: int = 10, q: str | None = None
) -> DataFrame:
    return dirops.list_operators_page(validated(spark, data_dir), page=page, limit=limit, q=q)


def operator_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return dirops.operator_directory(validated(spark, data_dir))


def overall_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return dirops.overall_statistics(validated(spark, data_dir))


def operator_history_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return dirops.operator_history_all(validated(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import quality

    marked = ledger.validated_lines(
        tables.ledger_lines(spark, data_dir), tables.operator_registry(spark, data_dir), mark_first_match=True
    )
    return quality.quality_report(marked)


def _first_cnpj(spark: SparkSession, data_dir: str):
    """The least non-empty registry tax id, as a scalar subquery over the small registry."""
    from pyspark.sql import functions as F

    reg = tables.operator_registry(spark, data_dir)
    return reg.select(F.min(F.when(F.col("CNPJ") != "", F.col("CNPJ")))).scalar()


def operator_detail(spark: SparkSession, data_dir: str, cnpj: str | None = None) -> DataFrame:
    """Detail of ``cnpj``; without one, of the registry's least tax id."""
    from pyspark.sql import functions as F

    v = validated(spark, data_dir)
    if cnpj is not None:
        return dirops.operator_detail(v, cnpj)
    return (
        v.filter(F.col("CNPJ") == _first_cnpj(spark, data_dir))
        .orderBy(*dirops._first_row_order())
        .limit(1)
        .select("CNPJ", "RazaoSocial", "Modalidade", "UF")
    )


def operator_expense_history(spark: SparkSession, data_dir: str, cnpj: str | None = None) -> DataFrame:
    """History of ``cnpj``; without one, of the registry's least tax id."""
    from pyspark.sql import functions as F

    v = validated(spark, data_dir)
    if cnpj is not None:
        return dirops.operator_expense_history(v, cnpj)
    return (
        v.filter(F.col("CNPJ") == _first_cnpj(spark, data_dir))
        .select("Ano", "Trimestre", "ValorDespesas_num")
        .orderBy(F.asc_nulls_last("Ano"), F.asc_nulls_last("Trimestre"), F.asc_nulls_last("ValorDespesas_num"))
    )


# Search pattern used when none is given: names mentioning health, with or
# without the accent.
DEFAULT_SEARCH_PATTERN = "sa[uú]de"


def search_operators_regex(spark: SparkSession, data_dir: str, q: str = DEFAULT_SEARCH_PATTERN) -> DataFrame:
    return dirops.search_operators_regex(validated(spark, data_dir), q)


def period_from_path(spark: SparkSession, data_dir: str) -> DataFrame:

    return files.period_from_path(tables.ledger_lines(spark, data_dir))


def skipped_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:

    return files.skipped_ledger_files(tables.ledger_lines(spark, data_dir))


def ingest_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:

    return files.ingest_report_by_file(tables.ledger_lines(spark, data_dir))


def registry_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import registry

    return registry.registry_duplicate_keys(tables.operator_registry(spark, data_dir))


def unmatched_operator_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import registry

    return registry.unmatched_operator_ids(
        ledger.consolidate(tables.ledger_lines(spark, data_dir)), tables.operator_registry(spark, data_dir)
    )


def tax_id_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import registry

    return registry.tax_id_issue_report(tables.operator_registry(spark, data_dir))


def duplicate_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import versions

    return versions.duplicate_ledger_lines(tables.ledger_lines(spark, data_dir))


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import versions

    return versions.latest_line_versions(tables.ledger_lines(spark, data_dir))


def late_arriving_lines(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    from balancete.operators import versions

    return versions.late_arriving_lines(ledger.with_file_period(tables.ledger_lines(spark, data_dir)), days=days)


def quarter_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import versions

    return versions.quarter_restatements(tables.ledger_lines(spark, data_dir))


def quarter_total_development(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import versions

    return versions.quarter_total_development(tables.ledger_lines(spark, data_dir))


def recover_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import recovery

    return recovery.recover_expense_lines(tables.ledger_lines(spark, data_dir), tables.operator_registry(spark, data_dir))


def discarded_expense_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that the expense summary discards, with their flags, and count them by operator and quarter."""
    from balancete.operators import recovery

    return recovery.discarded_expense_audit(_exported(recovery.discarded_lines(validated(spark, data_dir)), "discarded"))


def registry_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import registry

    return registry.registry_name_conflicts(tables.operator_registry(spark, data_dir))


def repair_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import registry

    return registry.repair_tax_ids(tables.operator_registry(spark, data_dir))


def operator_quarter_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import registry

    lines = ledger.consolidate(tables.ledger_lines(spark, data_dir))
    return registry.operator_quarter_coverage(lines, tables.operator_registry(spark, data_dir))


def export_operator_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat histories of all tax ids as files and return them."""
    from balancete.operators import histories

    return stage(histories.operator_histories(validated(spark, data_dir)), "operator-histories")


def request_load_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import requests

    return requests.request_load_by_client(tables.api_requests(spark, data_dir))


def answer_logged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import requests

    return requests.answer_logged_searches(tables.api_requests(spark, data_dir), validated(spark, data_dir))


def answer_logged_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import requests

    return requests.answer_logged_detail_requests(tables.api_requests(spark, data_dir), validated(spark, data_dir))


def expand_ledger_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.sources import archives

    return archives.expand_ledger_archives(tables.ledger_archives(spark, data_dir))


def unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.sources import archives

    return archives.unreadable_archives(tables.ledger_archives(spark, data_dir))


def resolve_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.sources import archives

    return archives.resolve_file_headers(tables.ledger_archives(spark, data_dir))


def consolidate_archive_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all archives once; write the rows as compressed CSV and list what was skipped."""
    from balancete.operators import archive_ledgers
    from balancete.sources import archives

    work_dir = new_work_dir(spark, "archive-ledgers")
    records = stage(archive_ledgers.expense_records(archives.ledger_records(tables.ledger_archives(spark, data_dir))), "archive-records")
    sinks.report_skipped(archive_ledgers.skipped_sources(records), "archives and ledger files", f"{work_dir}/skipped")
    consolidated = archive_ledgers.consolidate_records(records)
    sinks.write_csv(consolidated, f"{work_dir}/consolidated", compression="gzip")
    return consolidated


def archive_member_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import archive_ledgers
    from balancete.sources import archives

    return archive_ledgers.archive_member_duplicates(archives.member_digests(tables.ledger_archives(spark, data_dir)))


def refresh_from_latest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import loads

    return loads.refresh_from_latest_archives(
        tables.listing_pages(spark, data_dir), tables.archive_manifest(spark, data_dir), tables.ledger_archives(spark, data_dir),
        tables.operator_registry(spark, data_dir), new_work_dir(spark, "latest-archives"),
    )


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.sources import links

    return links.extract_page_links(tables.listing_pages(spark, data_dir))


def classify_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import discovery

    return discovery.classify_links(extract_page_links(spark, data_dir))


def discover_latest_archives(spark: SparkSession, data_dir: str, base: str | None = None, n: int = 3) -> DataFrame:
    import logging

    from balancete.operators import discovery

    pages = tables.listing_pages(spark, data_dir)
    classified = discovery.classify_links(extract_page_links(spark, data_dir)).cache()
    base = base or discovery.DEFAULT_BASE
    status = discovery.discovery_report(classified, pages, base).first()
    for level, count in (("statements folder", status["folders"]), ("year", status["year_links"]),
                         ("archive", status["archive_links"])):
        if not count:
            logging.getLogger(__name__).warning("archive discovery below %s found no %s", base, level)
    return discovery.discover_latest_archives(classified, pages, base, n)


def pending_archive_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import discovery

    return discovery.pending_archive_downloads(
        tables.archive_manifest(spark, data_dir), tables.ledger_archives(spark, data_dir).select("path")
    )


def account_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import accounts

    return accounts.account_hierarchy_paths(tables.chart_of_accounts(spark, data_dir))


def account_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import accounts, versions

    chart = tables.chart_of_accounts(spark, data_dir)
    latest = versions.latest_line_versions(tables.ledger_lines(spark, data_dir), ["CD_CONTA_CONTABIL", "VL_SALDO_FINAL"])
    return accounts.account_balance_rollup(latest, chart, accounts.account_hierarchy_paths(chart))


def operator_expense_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import statements, versions

    latest = versions.latest_line_versions(tables.ledger_lines(spark, data_dir), statements.CLOSING_COLUMNS)
    return statements.operator_expense_ratio(latest, tables.chart_of_accounts(spark, data_dir))


def expenses_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import accounts, statements, versions

    chart = tables.chart_of_accounts(spark, data_dir)
    latest = versions.latest_line_versions(tables.ledger_lines(spark, data_dir), statements.CLOSING_COLUMNS)
    return statements.expenses_counted_once(latest, chart, accounts.account_hierarchy_paths(chart))


def opening_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import statements

    return statements.opening_balance_breaks(latest_line_versions(spark, data_dir), tables.chart_of_accounts(spark, data_dir))


def keyword_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import accounts

    return accounts.keyword_rule_disagreements(
        tables.ledger_lines(spark, data_dir), tables.chart_of_accounts(spark, data_dir)
    )


def account_nature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import accounts

    return accounts.account_nature_classifier(
        tables.chart_of_accounts(spark, data_dir), tables.ledger_lines(spark, data_dir)
    )


def approx_operators_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import approx

    return approx.approx_operators_by_state(validated(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import approx

    return approx.approx_amount_quantiles(validated(spark, data_dir))


def approx_heavy_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import approx

    return approx.approx_heavy_operators(tables.ledger_lines(spark, data_dir))


def operator_groups_by_tax_root(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import groups

    return groups.operator_groups_by_tax_root(tables.operator_registry(spark, data_dir))


def group_expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import groups

    return groups.group_expense_totals(validated(spark, data_dir), operator_groups_by_tax_root(spark, data_dir))


def quarter_expense_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.operators import forecast

    return forecast.quarter_expense_forecast(validated(spark, data_dir))


def publish_expense_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import marts

    return marts.publish_expense_tables(
        stage(validated(spark, data_dir), "validated-lines"), tables.operator_registry(spark, data_dir), new_work_dir(spark, "warehouse")
    )


def refresh_expense_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.plans import marts

    return marts.refresh_expense_marts(
        tables.ledger_lines(spark, data_dir), tables.operator_registry(spark, data_dir), new_work_dir(spark, "marts")
    )


def upsert_redelivered_lines(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Merge the landed lines in ``batches`` hash-split batches, then read the published table."""
    from pyspark.sql import functions as F

    from balancete.plans import incremental

    store = new_work_dir(spark, "deliveries")
    lines = tables.ledger_lines(spark, data_dir)
    part = F.pmod(F.xxhash64("source_file", "line_no", "loaded_at"), F.lit(batches))
    for b in range(batches):
        incremental.merge_deliveries(spark, store, lines.filter(part == b))
    return incremental.current_consolidated(spark, store)


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the landed lines in yearly loaded_at batches into the running summary."""
    from pyspark.sql import functions as F

    from balancete.plans import incremental

    state_dir = new_work_dir(spark, "summary-state")
    lines = tables.ledger_lines(spark, data_dir)
    registry = tables.operator_registry(spark, data_dir)
    first, last = lines.agg(F.year(F.min("loaded_at")), F.year(F.max("loaded_at"))).first()
    for y in [*range(first, last + 1), None] if first else [None]:
        # a range of the column itself, so that the scan skips row groups of other years
        landed = F.col("loaded_at").isNull() if y is None else (
            (F.col("loaded_at") >= F.lit(f"{y}-01-01").cast("timestamp")) & (F.col("loaded_at") < F.lit(f"{y + 1}-01-01").cast("timestamp"))
        )
        version = incremental.refresh_summary(spark, state_dir, lines.filter(landed), registry, batch_id=str(y))
    return incremental.summary_from_state(spark.read.parquet(version))


def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table read as a file stream (a glob that matches the table's files)."""
    from balancete.streaming.jobs import STREAM_SCHEMAS, read_stream

    return read_stream(spark, tables.table_glob(data_dir, name), STREAM_SCHEMAS[name])


def _stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:

    base = new_work_dir(spark, purpose)
    return f"{base}/sink", f"{base}/checkpoint"


def restartable_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.streaming import jobs as sj

    sink, ckpt = _stream_folders(spark, "ingest")
    sj.run_to_end(sj.start_ledger_ingest(_stream_of(spark, data_dir, "ledger_lines"), sink, ckpt))
    return spark.read.parquet(sink)


def stream_dedup_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.streaming import jobs as sj

    sink, ckpt = _stream_folders(spark, "dedup")
    sj.run_to_end(sj.start_dedup(_stream_of(spark, data_dir, "ledger_lines"), sink, ckpt))
    return spark.read.parquet(sink)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.streaming import jobs as sj

    sink, ckpt = _stream_folders(spark, "quality-counts")
    sj.run_to_end(sj.start_quality_counts(_stream_of(spark, data_dir, "ledger_lines"), sink, ckpt))
    return sj.latest_rows(spark, sink, ["Ano", "Trimestre"])


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.streaming import jobs as sj

    sink, ckpt = _stream_folders(spark, "state-totals")
    registry = tables.operator_registry(spark, data_dir)
    sj.run_to_end(sj.start_state_totals(_stream_of(spark, data_dir, "ledger_lines"), registry, sink, ckpt))
    return sj.latest_rows(spark, sink, ["UF"])


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.streaming import jobs as sj

    sink, ckpt = _stream_folders(spark, "request-counts")
    sj.run_to_end(sj.start_request_counts(_stream_of(spark, data_dir, "api_requests"), sink, ckpt))
    return sj.hourly_request_counts(spark, sink)


def stream_archive_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    from balancete.streaming import jobs as sj

    sink, ckpt = _stream_folders(spark, "archive-consolidation")
    sj.run_to_end(sj.start_archive_consolidation(_stream_of(spark, data_dir, "ledger_archives"), sink, ckpt))
    return spark.read.parquet(sink).drop("batch")


def stream_late_line_alerts(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    from balancete.streaming import jobs as sj

    sink, ckpt = _stream_folders(spark, "late-alerts")
    sj.run_to_end(sj.start_late_alerts(_stream_of(spark, data_dir, "ledger_lines"), sink, ckpt, days=days))
    return spark.read.parquet(sink)
