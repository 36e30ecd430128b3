"""Next-quarter expense forecast per operator from its quarterly series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.summaries import quarter_totals


def quarter_expense_forecast(validated: DataFrame) -> DataFrame:
    """Least-squares linear trend of quarter totals, evaluated one quarter ahead.

    Quarters are indexed Ano*4 + quarter digit, so skipped quarters keep
    their distance. One reported quarter forecasts its own total. Only the
    per-group regression sums are aggregated; no series is collected.
    """
    q = (
        quarter_totals(validated, require_names=True)
        .filter(F.col("Trimestre").rlike("^[1-4]T[0-9]{4}$"))
        .withColumn("_idx", (F.col("Ano") * 4 + F.substring("Trimestre", 1, 1).cast("int")).cast("double"))
        .withColumn("_y", F.col("total_tri").cast("double"))
    )
    fit = q.groupBy("RazaoSocial", "UF").agg(
        F.count(F.lit(1)).alias("quarters_used"),
        F.regr_slope("_y", "_idx").alias("_slope"),
        F.regr_intercept("_y", "_idx").alias("_intercept"),
        F.max("_idx").alias("_last"),
        F.max_by("Trimestre", "_idx").alias("ultimo_trimestre"),
        F.max_by("_y", "_idx").alias("_last_total"),
    )
    nxt = (F.col("_last") + 1).cast("int")
    next_label = F.concat(
        (nxt - F.floor((nxt - 1) / 4) * 4).cast("string"), F.lit("T"), F.floor((nxt - 1) / 4).cast("string")
    )
    trend = F.col("_intercept") + F.col("_slope") * (F.col("_last") + 1)
    return fit.select(
        "RazaoSocial",
        "UF",
        "quarters_used",
        "ultimo_trimestre",
        next_label.alias("proximo_trimestre"),
        F.when(F.col("quarters_used") >= 2, trend).otherwise(F.col("_last_total")).alias("previsao"),
        F.when(F.col("quarters_used") >= 2, "linear_trend").otherwise("last_value").alias("metodo"),
    )
