"""Plain ledger files in a landing folder, whatever their columns are called and however they are ordered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.headers import ROLES, role_columns
from balancete.functions.paths import in_extraido, readable_name
from balancete.operators.ledger import CONSOLIDATED_COLUMNS, consolidate
from balancete.sources.text_files import file_headers, list_files, literal, path_below, read_fields

FILE_COLUMNS = {"descricao": "DESCRICAO", "reg_ans": "REG_ANS", "valor": "VL_SALDO_FINAL"}


def landed_ledger_lines(spark: SparkSession, folder: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """The lines of all ledger files below ``folder``, and the files that were skipped.

    Lines have source_file (the path below the folder), REG_ANS, DESCRICAO and
    VL_SALDO_FINAL. Files with equal headers are read by one scan, so the plan
    grows with the layouts and not with the files. Skipped files come with the
    reason: outside_extraido, unsupported_extension or missing_column. Files of
    no bytes hold nothing to read and count as absent.
    """
    files = list_files(spark, folder)
    path = F.col("relative_path")
    ignored = F.when(~in_extraido(path), "outside_extraido").when(~readable_name(path), "unsupported_extension")
    sorted_out = files.withColumn("reason", ignored)
    readable = [r.file_path for r in sorted_out.filter("reason is null").select("file_path").collect()]
    lines, incomplete = [], []
    for names, paths in (file_headers(spark, readable) if readable else {}).items():
        columns = role_columns(list(names))
        if None in columns.values():
            incomplete += paths
            continue
        rows = read_fields(spark, [literal(p) for p in paths], len(names), sep=";", multi_line=multi_line)
        picked = (F.col(f"_{columns[role] + 1}").alias(FILE_COLUMNS[role]) for role in ROLES)
        lines.append(rows.select(path_below(folder, F.col("file_path")).alias("source_file"), *picked))
    none = spark.createDataFrame([], "source_file string, DESCRICAO string, REG_ANS string, VL_SALDO_FINAL string")
    missing = spark.createDataFrame([(p,) for p in incomplete], "file string").select(path_below(folder, F.col("file")), F.lit("missing_column"))
    skipped = sorted_out.filter("reason is not null").select(path.alias("source_file"), "reason").union(missing)
    return reduce(DataFrame.unionByName, lines, none), skipped


def consolidate_landed_files(lines: DataFrame) -> DataFrame:
    """Expense lines of landed files in the consolidated form, each with its file."""
    return consolidate(lines, keep=("source_file",)).select("source_file", *CONSOLIDATED_COLUMNS)
