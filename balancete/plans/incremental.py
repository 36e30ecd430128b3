"""Incremental maintenance: redelivered lines and the running expense summary.

Both keep their state as Parquet under a folder of the shared work area and
never delete earlier files: each batch appends or writes a new version, so a
failed batch leaves the published state as it was, and replaying a batch
gives the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import ledger
from balancete.operators.versions import IDENTITY, LINE_COLUMNS, latest_line_versions
from balancete.functions.amounts import ratio

# Deliveries are spread over this many hash buckets of the source file, so a
# merge reads only the buckets a batch touches.
DELIVERY_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("source_file"), F.lit(DELIVERY_BUCKETS)).cast("int")


def merge_deliveries(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge a batch of ledger lines into the delivery store at ``store``.

    Only deliveries that can still be the latest version of their file line
    (loaded no earlier than the stored latest) are appended, partitioned by
    bucket; older re-sends change nothing.
    """
    incoming = batch.select(*LINE_COLUMNS).withColumn("bucket", _bucket())
    if _exists(spark, store):
        stored = spark.read.parquet(store)
        touched = incoming.select("bucket").distinct()
        current = (
            stored.join(F.broadcast(touched), "bucket")
            .groupBy(*IDENTITY)
            .agg(F.max("loaded_at").alias("_latest"))
        )
        incoming = incoming.join(current, IDENTITY, "left").filter(
            F.col("_latest").isNull() | (F.col("loaded_at") >= F.col("_latest"))
        ).drop("_latest")
    incoming.write.mode("append").partitionBy("bucket").parquet(store)


def current_consolidated(spark: SparkSession, store: str) -> DataFrame:
    """The published consolidated table: latest delivery per file line, consolidated.

    Identities whose latest version is not an expense line, or whose file is
    not read, are absent.
    """
    latest = latest_line_versions(spark.read.parquet(store))
    return ledger.consolidate(latest, keep=("source_file", "line_no", "loaded_at"))


def summary_state_delta(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (name, state) group of a batch: count, exact sum, mean and squared deviations."""
    v = F.col("ValorDespesas_num")
    return (
        ledger.valid_for_summary(ledger.validated_lines(lines, registry))
        .groupBy("RazaoSocial", "UF")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(v).cast("decimal(38,2)").alias("total"),
            F.avg(v.cast("double")).alias("mean"),
            (F.var_pop(v.cast("double")) * F.count(F.lit(1))).alias("m2"),
        )
    )


def merge_summary_state(state: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Combine running group moments with a batch's (parallel variance formula).

    Groups absent from the batch pass through unchanged; only groups present
    in the batch are recomputed.
    """
    if state is None:
        return delta
    s, d = state.alias("s"), delta.alias("d")
    joined = s.join(d, ["RazaoSocial", "UF"], "full_outer")
    ns, nd = F.coalesce(F.col("s.n"), F.lit(0)), F.coalesce(F.col("d.n"), F.lit(0))
    n = ns + nd
    delta_mean = F.col("d.mean") - F.col("s.mean")
    both = F.col("s.n").isNotNull() & F.col("d.n").isNotNull()
    return joined.select(
        "RazaoSocial",
        "UF",
        n.alias("n"),
        (F.coalesce(F.col("s.total"), F.lit(0)) + F.coalesce(F.col("d.total"), F.lit(0))).cast("decimal(38,2)").alias("total"),
        F.when(both, F.col("s.mean") + delta_mean * nd / n)
        .otherwise(F.coalesce(F.col("s.mean"), F.col("d.mean"))).alias("mean"),
        F.when(both, F.col("s.m2") + F.col("d.m2") + delta_mean * delta_mean * ns * nd / n)
        .otherwise(F.coalesce(F.col("s.m2"), F.col("d.m2"))).alias("m2"),
    )


def summary_from_state(state: DataFrame) -> DataFrame:
    """The expense summary columns and order from running group moments."""
    return (
        state.filter(F.col("n") > 0)
        .select(
            "RazaoSocial",
            "UF",
            F.col("total").cast("decimal(28,2)").alias("TotalDespesas"),
            ratio(F.col("total"), F.col("n")).alias("MediaDespesas"),
            F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1)))
            .alias("DesvioPadrao"),
        )
        .orderBy(F.desc("TotalDespesas"), "RazaoSocial", "UF")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path is there; an unreachable store raises an error."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def refresh_summary(spark: SparkSession, state_dir: str, batch: DataFrame, registry: DataFrame, batch_id: str) -> str:
    """Fold one batch of landed lines into the summary state; return the version that holds it.

    The state has one row per group, so each version is small. The log
    ``published`` gets one row for each batch once its version is complete, and
    nothing is ever overwritten: after a crash the last logged version still
    holds, and a batch whose id is in the log is not folded in again.
    """
    log = f"{state_dir}/published"
    entries = []
    if _exists(spark, log):
        entries = spark.read.schema("number int, version string, batch_id string").parquet(log).orderBy("number").collect()
    for entry in entries:
        if entry.batch_id == batch_id:
            return entries[-1].version
    state = spark.read.parquet(entries[-1].version) if entries else None
    merged = merge_summary_state(state, summary_state_delta(batch, registry))
    version = f"{state_dir}/v={uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(version)
    entry = spark.createDataFrame([(len(entries), version, batch_id)], "number int, version string, batch_id string")
    entry.coalesce(1).write.mode("append").parquet(log)
    return version
