"""The keyword rule that selects expense lines by their description."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case fragments that mark an expense description (expense, claim, event).
EXPENSE_KEYWORDS = ("despesa", "sinistro", "evento")


def is_expense_description(c: Column | str, keywords: tuple[str, ...] = EXPENSE_KEYWORDS) -> Column:
    """Lower-cased text contains one of the keywords; NULL never matches.

    Accents are kept, so a near miss such as 'SINISTRALIDADE' does not match.
    """
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(c)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | low.contains(k)
    return F.coalesce(cond, F.lit(False))
