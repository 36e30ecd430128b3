"""Text clean-up expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's (?U) makes \s Unicode-aware;
# Spark's trim() only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def empty_to_null(c: Column | str) -> Column:
    """Map the empty string to NULL and keep every other value unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after stripping white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def only_ascii_digits(c: Column | str) -> Column:
    """Drop every character that is not an ASCII digit; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "[^0-9]", "")


# Accented Latin letters and their plain forms, used to fold accents on the JVM
# side without a Python UDF (Portuguese text uses only these).
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
PLAIN = "aaaaaaeeeeiiiiooooouuuucnyyAAAAAAEEEEIIIIOOOOOUUUUCNY"


def fold_accents(c: Column | str) -> Column:
    """Replace accented Latin letters by their unaccented form."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, ACCENTED, PLAIN)


def _plain_letter(letter: str) -> str:
    """A letter without accents (canonical decomposition, marks dropped), in its folded case."""
    return "".join(c for c in unicodedata.normalize("NFD", letter) if unicodedata.category(c) != "Mn").casefold()


# Letters beyond ASCII that differ from their plain form. Korean syllables stay, as they have no accents.
_LETTERS = (c for c in map(chr, range(0x80, 0x2_0000)) if unicodedata.category(c)[0] == "L" and not "가" <= c <= "힣")
_PLAIN = {c: p for c in _LETTERS if (p := _plain_letter(c)) != c}
_ONE, _MORE = ({c: p for c, p in _PLAIN.items() if (len(p) == 1) == one} for one in (True, False))


def comparable(c: Column | str) -> Column:
    """What two texts have in common if they differ only by case, accents or trailing spaces; NULL stays NULL.

    Only canonical accents go: ``º`` and ``o`` stay apart.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.translate(F.lower(F.rtrim(c)), "".join(_ONE), "".join(_ONE.values()))
    spelled_out = text
    for letter, letters in _MORE.items():
        spelled_out = F.replace(spelled_out, F.lit(letter), F.lit(letters))
    text = F.when(text.rlike(f"[{''.join(_MORE)}]"), spelled_out).otherwise(text)
    return F.when(text.rlike(r"\p{Mn}"), F.regexp_replace(text, r"\p{Mn}", "")).otherwise(text)
