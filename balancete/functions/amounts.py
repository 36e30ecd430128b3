"""Parsing of amounts that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions.text import strip_ws

MONEY = "decimal(18,2)"

# A plain decimal number: optional sign, digits, optionally a point and digits.
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Numbers with a decimal comma, also with points between groups of three digits, and the other way round.
_DECIMAL_COMMA = r"^[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+$"
_GROUPING_COMMA = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+\.[0-9]+$"


def parse_amount(c: Column | str, decimal_sep: str = ".") -> Column:
    """Lenient amount parsing to decimal(18,2); anything else becomes NULL.

    The text is stripped of surrounding white space and must be a plain
    number. It is rounded half up to cents; values whose absolute value
    reaches 10^16 do not fit decimal(18,2) and become NULL, as does text such
    as ``n/d``, ``-`` or ``#VALOR!``.

    With ``decimal_sep=","`` every ``.`` is removed first and every ``,``
    becomes ``.``, so ``1.234,56`` reads as 1234.56.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = strip_ws(c)
    if decimal_sep == ",":
        text = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    elif decimal_sep != ".":
        raise ValueError(f"unsupported decimal separator {decimal_sep!r}")
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(MONEY))


def parse_mixed_amount(c: Column | str) -> Column:
    """Like ``parse_amount``, but each text may use a point or a comma before its decimals.

    The other mark may group the digits before them in threes. A lone comma
    stands before decimals, so ``1,234`` reads as 1.23.
    """
    text = strip_ws(c)
    comma = parse_amount(text, ",")
    grouped = parse_amount(F.replace(text, F.lit(","), F.lit("")))
    return F.when(text.rlike(_DECIMAL_COMMA), comma).when(text.rlike(_GROUPING_COMMA), grouped).otherwise(parse_amount(text))


def nonpositive_flag(amount: Column | str) -> Column:
    """True when the amount is zero or negative; False when it is NULL."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(amount <= 0, F.lit(False))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, both converted from exact values.

    Converting two exact decimals and dividing once gives the same double in
    every engine that rounds correctly, unlike dividing decimals first.
    """
    return numerator.cast("double") / denominator.cast("double")
