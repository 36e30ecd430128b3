"""Runs that start from files: plain ledgers, the registry file, exported stages and the latest archives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import archive_ledgers, discovery, ledger, summaries
from balancete.operators.landed_ledgers import consolidate_landed_files, landed_ledger_lines
from balancete.session import new_work_dir, stage
from balancete.sources import archives as archive_source
from balancete.sources import links, sinks
from balancete.sources.text_files import read_exported, read_typed

LOG = logging.getLogger(__name__)

DATABASE = "carga"
MONEY, TOTAL = "decimal(18,2)", "decimal(28,2)"

# Fields of the registry file from the first on; those without a type are left out.
REGISTRY_FIELDS = {
    "REG_ANS": "string", "CNPJ": "string", "Razao_Social": "string", "Nome_Fantasia": "string", "Modalidade": "string",
    "Logradouro": None, "Numero": None, "Complemento": None, "Bairro": None, "Cidade": None, "UF": "string",
}
VALIDATED_FIELDS = {
    "REG_ANS": "string", "ValorDespesas": MONEY, "Ano": "int", "Trimestre": "string", "flag_valor_zero_ou_negativo": None,
    "CNPJ": "string", "RazaoSocial": "string", "Modalidade": "string", "UF": "string",
    "flag_sem_cadastro": "boolean", "flag_reg_ans_duplicado_cad": "boolean",
    "ValorDespesas_num": MONEY, "flag_valor_invalido": "boolean", "flag_valor_negativo_ou_zero": "boolean",
    "CNPJ_limpo": None, "flag_cnpj_invalido": "boolean", "flag_razao_vazia": "boolean",
}
AGGREGATED_FIELDS = {"RazaoSocial": "string", "UF": "string", "TotalDespesas": MONEY, "MediaDespesas": MONEY, "DesvioPadrao": MONEY}
LOADED_LINE_COLUMNS = [
    "REG_ANS", "CNPJ", "RazaoSocial", "Modalidade", "UF", "Ano", "Trimestre", "ValorDespesas", "ValorDespesas_num",
    "flag_valor_invalido", "flag_valor_negativo_ou_zero", "flag_sem_cadastro", "flag_reg_ans_duplicado_cad",
    "flag_cnpj_invalido", "flag_razao_vazia",
]


def consolidate_landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Expense lines of all ledger files below ``folder``; skipped files are listed in the work folder."""
    lines, skipped = landed_ledger_lines(spark, folder)
    sinks.report_skipped(skipped, "ledger files", new_work_dir(spark, "skipped-files"))
    return consolidate_landed_files(lines)


def _store(loaded: dict[str, DataFrame], location: str, database: str) -> None:
    """Write all tables, then publish them, so that a failed load leaves every table as it was."""
    spark = next(iter(loaded.values())).sparkSession
    sinks.create_database(spark, database, location)
    written = {table: sinks.write_version(rows, database, table, location) for table, rows in loaded.items()}
    for table, version in written.items():
        sinks.publish_version(spark, database, table, *version)


def load_registry_file(spark: SparkSession, path: str, location: str, database: str = DATABASE, encoding: str = "ISO-8859-1") -> DataFrame:
    """Store the registry file as table ``operadoras_cadastro`` and return the table.

    The file has ';' between fields, which are taken by position; whatever
    stands in its header doesn't matter.
    """
    rows = read_typed(spark, path, REGISTRY_FIELDS, sep=";", encoding=encoding)
    _store({"operadoras_cadastro": rows}, location, database)
    return spark.table(f"{database}.operadoras_cadastro")


def load_stage_files(spark: SparkSession, validated: str, aggregated: str, location: str, database: str = DATABASE) -> DataFrame:
    """Store exported validated and aggregated rows as typed tables; return the validated ones.

    Both are comma-separated text with a header, taken by position. The tables
    are ``despesas_consolidadas`` and ``despesas_agregadas``.
    """
    lines = read_exported(spark, validated, VALIDATED_FIELDS).select(*LOADED_LINE_COLUMNS)
    _store({"despesas_consolidadas": lines, "despesas_agregadas": read_exported(spark, aggregated, AGGREGATED_FIELDS)}, location, database)
    return spark.table(f"{database}.despesas_consolidadas")


def newest_copies(latest: DataFrame, manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """The newest readable copy of each archive: (url, path, modificationTime, length, content).

    ``latest`` names the archives by url; the manifest tells where copies of a url
    land. Of a url's readable copies the last modified one counts, then the one
    with the greatest path and content. An archive without one gives no row.
    """
    places = manifest.join(latest.select("url"), "url").select("url", F.col("destino").alias("path")).distinct()
    wanted = landed.join(F.broadcast(places.select("path").distinct()), "path", "left_semi")  # a few archives at most
    copy = F.struct("modificationTime", "path", "content", "length")
    found = archive_source.readable_archives(wanted).join(places, "path").groupBy("url").agg(F.max(copy).alias("copy"))
    return found.select("url", "copy.path", "copy.modificationTime", "copy.length", "copy.content")


def refresh_from_latest_archives(
    pages: DataFrame, manifest: DataFrame, landed: DataFrame, registry: DataFrame, work_dir: str,
    base: str = discovery.DEFAULT_BASE, n: int = 3,
) -> DataFrame:
    """The expense summary of the n latest archives that are published below ``base``.

    Every stage is written to ``work_dir`` as CSV: consolidado, enriquecido,
    validado and agregado. Latest archives without a readable copy, and ledger
    files that were skipped, are logged and listed there too; neither stops the run.
    """
    latest = stage(discovery.discover_latest_archives(discovery.classify_links(links.extract_page_links(pages)), pages, base, n), "latest-archives")
    copies = stage(newest_copies(latest, manifest, landed), "latest-copies")
    sinks.report_skipped(latest.join(copies, "url", "left_anti"), "latest archives without a readable copy", f"{work_dir}/sem_copia")
    records = stage(archive_ledgers.expense_records(archive_source.ledger_records(copies)), "archive-records")
    sinks.report_skipped(archive_ledgers.skipped_sources(records), "ledger files", f"{work_dir}/ignorados")
    consolidated = archive_ledgers.consolidate_records(records).select(*ledger.CONSOLIDATED_COLUMNS)
    sinks.write_csv(consolidated, f"{work_dir}/consolidado")
    validated = stage(ledger.validate(ledger.enrich(consolidated, registry)), "validated-lines")
    sinks.write_csv(validated.select(*ledger.ENRICHED_COLUMNS), f"{work_dir}/enriquecido")
    sinks.write_csv(validated, f"{work_dir}/validado")
    summary = summaries.expense_summary(validated)
    sinks.write_csv(summary, f"{work_dir}/agregado")
    return summary
