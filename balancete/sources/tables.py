"""Landed input tables, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("DATA", T.StringType()),
    T.StructField("REG_ANS", T.StringType()),
    T.StructField("CD_CONTA_CONTABIL", T.StringType()),
    T.StructField("DESCRICAO", T.StringType()),
    T.StructField("VL_SALDO_INICIAL", T.StringType()),
    T.StructField("VL_SALDO_FINAL", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

REGISTRY_COLUMNS = [
    "REGISTRO_OPERADORA", "CNPJ", "Razao_Social", "Nome_Fantasia", "Modalidade", "Logradouro",
    "Numero", "Complemento", "Bairro", "Cidade", "UF", "CEP", "Endereco_eletronico", "Data_Registro_ANS",
]
OPERATOR_REGISTRY = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS])

CHART_OF_ACCOUNTS = T.StructType([
    T.StructField("account_code", T.StringType()),
    T.StructField("parent_code", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("nature", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ARCHIVE_MANIFEST = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("trimestre", T.StringType()),
    T.StructField("destino", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

LEDGER_ARCHIVES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("q", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("limit", T.IntegerType()),
    T.StructField("client_id", T.StringType()),
])

SCHEMAS = {
    "ledger_lines": LEDGER_LINES,
    "operator_registry": OPERATOR_REGISTRY,
    "chart_of_accounts": CHART_OF_ACCOUNTS,
    "listing_pages": LISTING_PAGES,
    "archive_manifest": ARCHIVE_MANIFEST,
    "ledger_archives": LEDGER_ARCHIVES,
    "api_requests": API_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob matching the table, whether it is one Parquet file or a folder of them.

    File stream sources need a folder or a glob; ``name.parque[t]`` matches
    exactly the table's path.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (types are never inferred)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_lines")


def operator_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "operator_registry")


def chart_of_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chart_of_accounts")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_manifest")


def ledger_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_archives")


def api_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")
