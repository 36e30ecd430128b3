"""Delimited text files read by position: landed ledger files, the registry file, exported stages."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from balancete.functions.headers import split_fields
from balancete.functions.text import empty_to_null


def read_fields(spark: SparkSession, paths: str | list[str], fields: int, sep: str = ",", encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """The first so many fields of every record as text, ``_1`` being the first; headers are skipped.

    Quotes are doubled inside quoted fields. Empty fields are NULL; all other text
    is as it is in the file. ``multi_line`` allows line breaks inside quoted
    fields, but then one task reads a whole file; without it large files are split.
    """
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(1, fields + 1)])
    reader = spark.read.schema(schema).options(header=True, sep=sep, quote='"', escape='"', encoding=encoding, multiLine=multi_line)
    files = reader.csv(paths)
    return files.select(*(empty_to_null(c).alias(c) for c in files.columns), plain_path(F.col("_metadata.file_path")).alias("file_path"))


def read_typed(spark: SparkSession, paths: str | list[str], columns: dict[str, str | None], **options) -> DataFrame:
    """Records of text files by position, each field cast to its column's type.

    ``columns`` names the fields from the first on; those without a type are left
    out. Fields that don't fit their type are NULL, as are empty ones, so that a
    missing amount or flag never reads as 0 or false.
    """
    rows = read_fields(spark, paths, len(columns), **options)
    return rows.select(*(F.col(f"_{i}").try_cast(kind).alias(name) for i, (name, kind) in enumerate(columns.items(), start=1) if kind))


def read_exported(spark: SparkSession, paths: str | list[str], columns: dict[str, str | None], encoding: str = "UTF-8") -> DataFrame:
    """``read_typed`` for exports, whose fields are quoted wherever they hold quotes; large files are split among tasks.

    Only where a line has an unpaired quote, as a line break inside a field
    leaves it, one task reads a whole file.
    """
    lines = spark.read.option("encoding", encoding).text(paths)
    broken = lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
    return read_typed(spark, paths, columns, encoding=encoding, multi_line=not broken.isEmpty())


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, relative_path, bytes) of every file at any depth; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select(F.col("path").alias("file_path"), path_below(folder, F.col("path")).alias("relative_path"), F.col("length").alias("bytes"))


def plain_path(uri: Column) -> Column:
    """A file's path without the escapes of its URI."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def path_below(folder: str, path: Column) -> Column:
    """The part of a file's path below ``folder``."""
    inner = folder.split("://")[-1].split(":", 1)[-1].strip("/")
    return F.substring_index(path, f"{inner}/", -1) if inner else path


def literal(path: str) -> str:
    """A path that readers don't take for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def file_headers(spark: SparkSession, paths: list[str], encoding: str = "UTF-8") -> dict[tuple[str, ...], list[str]]:
    """Column names of the files, each with the files that have them.

    One task reads the beginning of each file. The driver holds the paths and
    the distinct headers.
    """
    session = spark.newSession()
    # a task for each file, which stops after its first lines
    session.conf.set("spark.sql.files.openCostInBytes", 1 << 40)
    session.conf.set("spark.sql.files.maxPartitionBytes", 1 << 40)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[:1]
                return

    lines = session.read.option("encoding", encoding).text([literal(p) for p in paths]).select("value", plain_path(F.col("_metadata.file_path")).alias("file_path"))
    layouts = defaultdict(list)
    for line, path in lines.mapInPandas(first, "value string, file_path string").collect():
        layouts[tuple(split_fields(line.removeprefix("﻿")))].append(path)
    return dict(layouts)
