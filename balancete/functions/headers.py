"""Which columns of a ledger file hold the description, the operator and the closing balance."""

from __future__ import annotations

import csv
import sys

from pyspark import cloudpickle

# Headers are also read on executors, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fragments that mark a role in an upper-case column name.
ROLES = {
    "descricao": ("DESCRICAO",),
    "reg_ans": ("REG_ANS", "REG ANS"),
    "valor": ("VL_SALDO_FINAL", "SALDO FINAL"),
}


def split_fields(line: str) -> list[str]:
    """Fields of one ';'-separated line; a quote only counts where a field begins with it."""
    return next(csv.reader((line,), delimiter=";"), [])


def role_columns(names: list[str]) -> dict[str, int | None]:
    """Position of the column that plays each role, the last one if several could, or None.

    Names are compared in upper case and without surrounding white space;
    accents are kept, so ``DESCRIÇÃO`` is no description.
    """
    plain = [name.upper().strip() for name in names]
    found = {role: [i for i, name in enumerate(plain) if any(m in name for m in marks)] for role, marks in ROLES.items()}
    return {role: at[-1] if at else None for role, at in found.items()}
