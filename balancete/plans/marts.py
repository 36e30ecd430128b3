"""The batch chain as one job: stage exports, published tables, quality counts.

``refresh_expense_marts`` consolidates, enriches and validates the landed
lines once, each stage written to the shared work folder, exports the stage
CSVs, writes the three typed tables and the quality report, and only then
publishes the tables. It returns the expense summary read back from the
published aggregate table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import ledger, quality, summaries
from balancete.functions.text import empty_to_null
from balancete.session import stage
from balancete.sources import sinks

LOG = logging.getLogger(__name__)

DATABASE = "despesas"
PUBLISHED = ["despesas_consolidadas", "operadoras_cadastro", "despesas_agregadas"]
# Lookup layout of the published lines: buckets by operator id, sorted by
# name and state inside each bucket. There are as many buckets as keep each at
# about this many lines.
BUCKET_LINES, LEAST_BUCKETS = 1_000_000, 16

PUBLISHED_LINE_COLUMNS = [
    "REG_ANS", "CNPJ", "RazaoSocial", "Modalidade", "UF", "Ano", "Trimestre", "ValorDespesas", "ValorDespesas_num",
    "flag_sem_cadastro", "flag_reg_ans_duplicado_cad", "flag_valor_invalido", "flag_valor_negativo_ou_zero",
    "flag_cnpj_invalido", "flag_razao_vazia",
]


def published_registry(registry: DataFrame) -> DataFrame:
    """Registry rows as published: six columns, empty text as NULL."""
    return registry.select(
        F.col("REGISTRO_OPERADORA").alias("REG_ANS"),
        *[empty_to_null(c).alias(c) for c in ("CNPJ", "Razao_Social", "Nome_Fantasia", "Modalidade", "UF")],
    )


def write_expense_tables(validated: DataFrame, registry: DataFrame, location: str, database: str = DATABASE) -> dict[str, tuple[str, str]]:
    """Write new versions of the three tables without publishing them; ``validated`` is read several times."""
    sinks.create_database(validated.sparkSession, database, location)
    buckets = max(LEAST_BUCKETS, -(-validated.count() // BUCKET_LINES))
    return {
        "despesas_consolidadas": sinks.write_version(
            validated.select(*PUBLISHED_LINE_COLUMNS), database, "despesas_consolidadas", location,
            bucket_by=(buckets, "REG_ANS"), sort_by=("RazaoSocial", "UF"),
        ),
        "operadoras_cadastro": sinks.write_version(published_registry(registry), database, "operadoras_cadastro", location),
        "despesas_agregadas": sinks.write_version(summaries.expense_summary(validated), database, "despesas_agregadas", location),
    }


def publish_expense_tables(
    validated: DataFrame, registry: DataFrame, location: str, database: str = DATABASE
) -> DataFrame:
    """Publish validated lines, registry and summary; return (table_name, row_count).

    All three are written before any is published, so a failed write leaves
    every published table as it was.
    """
    spark = validated.sparkSession
    for table, (staging, path) in write_expense_tables(validated, registry, location, database).items():
        sinks.publish_version(spark, database, table, staging, path)
    return sinks.table_counts(spark, database, PUBLISHED)


def refresh_expense_marts(
    lines: DataFrame, registry: DataFrame, work_dir: str, database: str = DATABASE
) -> DataFrame:
    """Run the whole chain once and return the published expense summary.

    A failure anywhere before the last step, the change of the catalog, leaves
    the published tables as they were.
    """
    spark = lines.sparkSession
    consolidated = stage(ledger.consolidate(lines), "consolidated-lines")
    sinks.write_csv(consolidated, f"{work_dir}/csv/consolidado_despesas")
    sinks.write_csv(consolidated, f"{work_dir}/csv/consolidado_despesas_gz", compression="gzip")
    marked = stage(ledger.validate(ledger.enrich(consolidated, registry, mark_first_match=True)), "validated-lines")
    validated = marked.drop("_first_match")
    sinks.write_csv(validated.select(*ledger.ENRICHED_COLUMNS), f"{work_dir}/csv/despesas_enriquecidas")
    sinks.write_csv(validated, f"{work_dir}/csv/despesas_validadas")
    sinks.write_csv(summaries.expense_summary(validated), f"{work_dir}/csv/despesas_agregadas")

    report = quality.quality_report(marked).first()
    LOG.info("quality report: %s", report.asDict())
    for table, (staging, path) in write_expense_tables(validated, registry, f"{work_dir}/warehouse", database).items():
        sinks.publish_version(spark, database, table, staging, path)
    return spark.table(f"{database}.despesas_agregadas").orderBy(F.desc("TotalDespesas"), "RazaoSocial", "UF")
