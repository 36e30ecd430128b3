"""Downloaded ZIP archives of ledger files, read from a binary-file table.

Spark has no ZIP codec, so a small Python step opens each archive and reads its
members line by line; what a member holds is never in memory at once. The
archives are spread over tasks first. Filtering and parsing of values happen in
Spark afterwards.
"""

from __future__ import annotations

import hashlib
import io
import sys
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.headers import ROLES, role_columns, split_fields

BOM = "\ufeff"
BATCH_ROWS = 50_000

# Ship this module's executor code by value, so workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_archive(content: bytes) -> tuple[zipfile.ZipFile | None, str | None]:
    """Open and fully verify an archive; return (archive, None) or (None, error)."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
        if bad is not None:
            return None, f"corrupt member {bad}"
        return zf, None
    except Exception as err:  # any failure to read makes the archive unreadable
        return None, f"{type(err).__name__}: {err}"


def members(zf: zipfile.ZipFile) -> Iterator[zipfile.ZipInfo]:
    return (info for info in zf.infolist() if not info.is_dir())


def ledger_members(zf: zipfile.ZipFile) -> Iterator[zipfile.ZipInfo]:
    """Members that are ledger files by their name."""
    return (info for info in members(zf) if info.filename.lower().endswith((".csv", ".txt")))


def member_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[str]:
    """UTF-8 text lines of a member without terminators or byte-order mark; a final terminator adds no line."""
    with zf.open(info) as raw:
        for i, line in enumerate(io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")):
            line = line.removeprefix(BOM) if i == 0 else line
            if line:
                yield line.removesuffix("\n").removesuffix("\r")


def _lines(path: str, modified, content: bytes) -> Iterator[tuple]:
    zf, error = open_archive(content)
    if zf is None:
        yield path, None, None, None, error
        return
    for info in members(zf):
        for i, line in enumerate(member_lines(zf, info), start=1):
            yield path, info.filename, i, line, None


def _headers(path: str, modified, content: bytes) -> Iterator[tuple]:
    zf, _ = open_archive(content)
    for info in ledger_members(zf) if zf else ():
        names = split_fields(next(member_lines(zf, info), ""))
        columns = role_columns(names).values()
        yield path, info.filename, *(None if i is None else names[i] for i in columns), None not in columns


def _records(path: str, modified, content: bytes) -> Iterator[tuple]:
    zf, error = open_archive(content)
    if zf is None:
        yield path, None, *[None] * len(ROLES), error
        return
    for info in ledger_members(zf):
        lines = member_lines(zf, info)
        columns = role_columns(split_fields(next(lines, "")))
        missing = [role for role, i in columns.items() if i is None]
        if missing:
            yield path, info.filename, *[None] * len(ROLES), f"no column for {', '.join(missing)}"
            continue
        for line in lines:
            fields = split_fields(line)
            yield path, info.filename, *(fields[i] or None if i < len(fields) else None for i in columns.values()), None


def _status(path: str, modified, content: bytes) -> Iterator[tuple]:
    zf, error = open_archive(content)
    yield path, modified, len(content), None if zf is None else sum(1 for _ in members(zf)), error


def _readable(path: str, modified, content: bytes) -> Iterator[tuple]:
    if open_archive(content)[0]:
        yield path, modified, len(content), content


def _digests(path: str, modified, content: bytes) -> Iterator[tuple]:
    zf, _ = open_archive(content)
    for info in ledger_members(zf) if zf else ():
        with zf.open(info) as raw:
            yield path, modified, info.filename, hashlib.file_digest(raw, "sha256").hexdigest(), info.file_size


def _spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Spread archive rows over tasks; a fixed partition count is kept by adaptive execution."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism * 2
    return df.repartition(n)


def _from_archives(archives: DataFrame, read: Callable[..., Iterator[tuple]], schema: str, partitions: int | None) -> DataFrame:
    """What ``read`` yields for every archive row, a repeated one again, in batches of bounded size."""
    names = [part.split()[0] for part in schema.split(", ")]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for archive in batch.itertuples(index=False):
                for row in read(archive.path, archive.modificationTime, bytes(archive.content)):
                    rows.append(row)
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows = []
        yield pd.DataFrame(rows, columns=names, dtype=object)

    return _spread(archives.select("path", "modificationTime", "content"), partitions).mapInPandas(expand, schema)


def expand_ledger_archives(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every text line of every member of every archive row: (path, member, line_no, line, error).

    An unreadable archive gives one row with NULL member, line_no and line and an
    error message; other archives are unaffected.
    """
    return _from_archives(archives, _lines, "path string, member string, line_no int, line string, error string", partitions)


def resolve_file_headers(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per ledger file of a readable archive, the header column that plays each role (NULL if none).

    Only the first line of each file is read. An empty file has no columns.
    """
    schema = "path string, member string, col_descricao string, col_reg_ans string, col_valor string, usable boolean"
    return _from_archives(archives, _headers, schema, partitions)


def ledger_records(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """The three fields that matter of every data line of every ledger file: descricao, reg_ans, valor.

    Columns are found once per file; empty fields are NULL. An unreadable archive
    and a file without a needed column give one row each that says so in
    ``problem``, which is NULL otherwise.
    """
    schema = "path string, member string, descricao string, reg_ans string, valor string, problem string"
    return _from_archives(archives, _records, schema, partitions)


def archive_status(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per archive row: path, time, length, member count and error (NULL when readable)."""
    schema = "path string, modificationTime timestamp, length bigint, members int, error string"
    return _from_archives(archives, _status, schema, partitions)


def readable_archives(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """The archive rows that can be opened and read whole."""
    return _from_archives(archives, _readable, "path string, modificationTime timestamp, length bigint, content binary", partitions)


def member_digests(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """SHA-256 and length of every ledger file of every readable archive row."""
    schema = "path string, modificationTime timestamp, member string, sha256 string, bytes bigint"
    return _from_archives(archives, _digests, schema, partitions)


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Paths with at least one archive row that is not a readable ZIP file.

    An empty but valid archive is readable. Per path: number of unreadable
    rows, their latest modification time and the length of that latest row.
    """
    bad = archive_status(archives).filter(F.col("error").isNotNull())
    return bad.groupBy("path").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("modificationTime").alias("last_modified"),
        F.max_by("length", F.struct("modificationTime", "length")).alias("length"),
    )
