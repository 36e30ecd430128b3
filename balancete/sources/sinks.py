"""CSV exports and typed table publication."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Files with line breaks inside fields can't be split by readers, so none grows beyond this.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as comma-separated UTF-8 CSV with a header.

    NULL and the empty string stay distinct, quotes are doubled inside quoted
    fields, and values are not trimmed (Spark's CSV writer trims by default).
    ``compression="gzip"`` writes the compressed copy.
    """
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def report_skipped(skipped: DataFrame, what: str, path: str) -> None:
    """Write what a run left out, with the reasons, and log how much it was."""
    write_csv(skipped, path)
    count = skipped.count()
    if count:
        logging.getLogger(__name__).warning("skipped %d %s, listed in %s", count, what, path)


def write_version(
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    bucket_by: tuple[int, str] | None = None,
    sort_by: tuple[str, ...] = (),
) -> tuple[str, str]:
    """Write ``df`` as a new version of a table without publishing it; return (staging table, folder).

    ``bucket_by=(n, column)`` with ``sort_by`` lays the table out for lookups by
    that column and cheap scans by the sort columns.
    """
    version = uuid.uuid4().hex[:12]
    staging, path = f"{table}__v{version}", f"{location.rstrip('/')}/{table}/v={version}"
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(*bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(f"{database}.{staging}")
    return staging, path


def publish_version(spark: SparkSession, database: str, table: str, staging: str, path: str) -> None:
    """Make a written version the table's content by one change of the catalog.

    An existing table is pointed to the new folder, so readers always find it
    whole, old or new. Its columns must be those of the new version. Files of
    earlier versions stay.
    """
    name, new = f"{database}.{table}", f"{database}.{staging}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        return
    if spark.table(name).dtypes != spark.table(new).dtypes:
        raise ValueError(f"{name} has other columns than its new version")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    spark.sql(f"DROP TABLE {new}")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def table_counts(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """(table_name, row_count) of published tables, counted from the tables themselves."""
    parts = [spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
