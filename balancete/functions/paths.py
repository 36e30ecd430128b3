"""Period and eligibility of a landed ledger file, derived from its path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Patterns run on the reversed path, so the first match from the left is the
# LAST matching '/'-separated component of the original path. Plain regular
# expressions without leading '.*' stay fast and inside code generation.
_YEAR_REVERSED = r"(?:^|/)([0-9]{4})(?:/|$)"
_QUARTER_REVERSED = r"(?:^|/)vsc\.([^/]*T[^/]*)(?:/|$)"


def file_name(path: Column | str) -> Column:
    """The last '/'-separated component of the path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def component_from_end(path: Column, k: int) -> Column:
    """The k-th '/'-separated component counted from the end (1 = file name)."""
    return F.substring_index(F.substring_index(path, "/", -k), "/", 1)


def year_from_path(path: Column | str, near: int = 4) -> Column:
    """The last '/'-separated component made of exactly four ASCII digits.

    The ``near`` last components are tested first with cheap substring
    functions (on a shorter path the first component repeats, which is
    harmless); a regular expression over the whole path runs only when none
    of them is a year.
    """
    path = F.col(path) if isinstance(path, str) else path
    expr = None
    for k in range(1, near + 1):
        part = component_from_end(path, k)
        cond = part.rlike("^[0-9]{4}$")
        expr = F.when(cond, part) if expr is None else expr.when(cond, part)
    anywhere = F.nullif(F.reverse(F.regexp_extract(F.reverse(path), _YEAR_REVERSED, 1)), F.lit(""))
    return expr.otherwise(anywhere).cast("int")


def quarter_from_path(path: Column | str) -> Column:
    """Stem of the last component that contains 'T' and ends with '.csv'.

    The test is case-sensitive, so '.CSV' and '.txt' files have no quarter.
    The file name itself is tried first; other components only if it fails.
    """
    path = F.col(path) if isinstance(path, str) else path
    name = file_name(path)
    stem = F.substring(name, F.lit(1), F.length(name) - 4)
    deeper = F.nullif(F.reverse(F.regexp_extract(F.reverse(path), _QUARTER_REVERSED, 1)), F.lit(""))
    return F.when(name.contains("T") & name.endswith(".csv"), stem).otherwise(deeper)


def quarter_from_member(member: Column | str) -> Column:
    """Quarter of an archive member name: its stem when it has 'T' and ends '.csv'."""
    member = F.col(member) if isinstance(member, str) else member
    return F.when(member.contains("T") & member.endswith(".csv"), F.regexp_replace(member, r"\.csv$", ""))


def in_extraido(path: Column | str) -> Column:
    """The folder part of the path (all but the last component) contains 'extraido'."""
    path = F.col(path) if isinstance(path, str) else path
    folder = F.substring(path, F.lit(1), F.length(path) - F.length(file_name(path)))
    return folder.contains("extraido")


def readable_name(path: Column | str) -> Column:
    """The file name ends with '.csv' or '.txt' in any case."""
    path = F.col(path) if isinstance(path, str) else path
    name = F.lower(file_name(path))
    return name.endswith(".csv") | name.endswith(".txt")


def period_key(ano: Column | str, trimestre: Column | str) -> Column:
    """'<Ano>_<Trimestre>' as text; NULL when either part is NULL."""
    ano = F.col(ano) if isinstance(ano, str) else ano
    trimestre = F.col(trimestre) if isinstance(trimestre, str) else trimestre
    return F.concat(ano.cast("string"), F.lit("_"), trimestre)
