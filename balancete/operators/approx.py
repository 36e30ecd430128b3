"""Approximate aggregates for dashboards: mergeable sketches, one pass each."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.text import strip_ws

# A theta sketch with 2^14 nominal entries counts exactly up to 16,384
# distinct ids and keeps a relative standard error near 0.8% beyond.
THETA_LG_ENTRIES = 14
# Rank accuracy of percentile_approx: rank error at most lines / 10,000.
PERCENTILE_ACCURACY = 10_000
# Frequent-items sketch size; the count error stays near 0.03% of all rows.
HEAVY_TRACKED = 10_000


def approx_operators_by_state(validated: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct operator ids per (state, quarter) from a theta sketch.

    The sketch passes over empty text, so ids are counted with a mark before them.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(concat('=', REG_ANS), {int(lg_entries)}))")
    return validated.groupBy("UF", "Ano", "Trimestre").agg(sketch.cast("double").alias("operadoras_aprox"))


def approx_amount_quantiles(validated: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Line count and approximate 50th, 90th and 99th percentile of positive amounts per quarter."""
    q = F.percentile_approx(F.col("ValorDespesas_num").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        validated.filter(F.col("ValorDespesas_num") > 0)
        .groupBy("Ano", "Trimestre")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "Ano", "Trimestre", "lines",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_heavy_operators(
    lines: DataFrame, min_share: float = 0.01, tracked: int = HEAVY_TRACKED
) -> DataFrame:
    """Operator ids holding at least ``min_share`` of all ledger lines, from one sketch pass.

    A frequent-items sketch over the stripped id (NULL counted in the total
    only) gives estimated counts; keys are kept at three quarters of the
    threshold, which keeps every key above it and none below half of it. No
    more than ``1 / (0.5 * min_share)`` keys can pass, so that many are asked for.
    """
    max_keys = math.ceil(2 / min_share) + 1
    tracked = max(tracked, 50 * max_keys)
    top = lines.select(strip_ws("REG_ANS").alias("_key")).agg(
        F.expr(f"approx_top_k(_key, {int(max_keys)}, {int(tracked)})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    return (
        top.select(F.explode("_top").alias("_t"), "_n")
        .filter(F.col("_t.item").isNotNull())
        .select(
            F.col("_t.item").alias("REG_ANS"),
            F.col("_t.count").cast("double").alias("linhas_aprox"),
            (F.col("_t.count") / F.col("_n")).alias("share_aprox"),
        )
        .filter(F.col("share_aprox") >= 0.75 * min_share)
    )
