"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; beyond it
# the join is a shuffle join, where adaptive execution still splits skewed keys.
DEFAULT_BROADCAST_ROWS = 500_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a large
    input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``dim`` for broadcast when its row count is proven small."""
    return F.broadcast(dim) if has_at_most(dim, max_rows) else dim
