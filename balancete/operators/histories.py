"""Expense lines of all operators, numbered within each tax id and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.ranks import running_total
from balancete.session import stage

# Equal lines beyond this number are written out by several tasks.
CHUNK = 10_000


def operator_histories(validated: DataFrame) -> DataFrame:
    """(CNPJ, Ano, Trimestre, posicao, ValorDespesas_num) for every validated line with a tax id.

    posicao numbers the lines of one tax id and quarter from 1, by amount, NULLs
    last. Lines of equal amount differ in nothing else here, so each amount is
    counted first; the positions that it takes follow from a running total over
    the amounts before it, which are cut into spans by their magnitude. No task
    sorts all lines of a tax id.
    """
    amount = F.col("ValorDespesas_num")
    keys = ["CNPJ", "Ano", "Trimestre", "ValorDespesas_num"]
    counted = validated.filter(F.col("CNPJ").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    magnitude = F.signum(amount.cast("double")) * F.floor(16 * F.log2(F.abs(amount.cast("double")) + 1))
    group = F.concat_ws("\u0001", F.coalesce(F.col("Ano").cast("string"), F.lit("-")), F.coalesce(F.concat(F.lit("="), "Trimestre"), F.lit("-")), "CNPJ")
    placed = counted.withColumns({"group": group, "span": F.coalesce(magnitude, F.lit(9_999)).cast("int")})
    placed = stage(running_total(placed, ["group"], "span", [F.asc_nulls_last("ValorDespesas_num")], F.col("n"), "before"), "line-positions")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(CHUNK).cast("long")))
    few, many = placed.filter(F.col("n") <= CHUNK), placed.filter(F.col("n") > CHUNK)
    chunks = few.withColumn("start", F.lit(0).cast("long")).unionByName(many.withColumn("start", starts).repartition(F.xxhash64(*keys[:3], "start")))
    place = F.sequence(F.col("before") + F.col("start") + 1, F.col("before") + F.least(F.col("start") + CHUNK, F.col("n")))
    return chunks.select(*keys[:3], F.explode(place).alias("posicao"), "ValorDespesas_num")
