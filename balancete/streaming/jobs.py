"""Streaming versions of the ingest, quality and monitoring queries.

Each ``start_*`` function starts a query and returns it; ``run_to_end``
drains what has landed (``availableNow``) and stops, which is how a
scheduled run or a restart after a stop processes the backlog. The
``*_result`` readers give the sink's current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.operators import ledger
from balancete.operators.requests import request_kind
from balancete.operators.versions import LINE_COLUMNS, late_arriving_lines
from balancete.operators.archive_ledgers import consolidate_records, expense_records, skipped_sources
from balancete.sources import archives as archive_source
from balancete.session import stage
from balancete.sources.sinks import report_skipped
from balancete.sources.tables import API_REQUESTS, LEDGER_ARCHIVES, LEDGER_LINES

INGEST_KEYS = ("source_file", "line_no", "loaded_at")


def read_stream(spark: SparkSession, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` (a folder or glob) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain the backlog; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.outputMode("append").trigger(availableNow=True).start()


def _each_batch(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    stream = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return stream.foreachBatch(write).trigger(availableNow=True).start()


def _upsert_batches(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Write every micro-batch's changed aggregate rows to ``sink/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent;
    readers take each key's row from the highest batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return _each_batch(df, write, checkpoint)


def latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current answer of an upserting sink: each key's row from its latest batch."""
    written = spark.read.parquet(sink)
    values = [c for c in written.columns if c not in keys and c != "batch"]
    return (
        written.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "batch").alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
    )


# Restartable ingest -----------------------------------------------------

def start_ledger_ingest(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Consolidate every landed line exactly once into ``sink`` (repeats in the input stay)."""
    return _append(ledger.consolidate(lines, keep=INGEST_KEYS), sink, checkpoint)


# Deduplication of exact repeats -----------------------------------------

def row_digest() -> F.Column:
    """SHA-256 of a whole ledger row; NULL differs from empty text, and each value is led by its length."""
    texts = [(F.unix_micros(c) if c == "loaded_at" else F.col(c)).cast("string") for c in LINE_COLUMNS]
    parts = [F.coalesce(F.concat(F.char_length(t).cast("string"), F.lit(":"), t), F.lit("n")) for t in texts]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def start_dedup(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Drop exact repeated rows; the state keys are a digest of each whole row.

    No watermark: a late repeat is still recognised, and late rows are never
    dropped. State grows with distinct rows and lives in the checkpoint.
    """
    keyed = lines.withColumn("_digest", row_digest())
    return _append(keyed.dropDuplicates(["_digest"]).drop("_digest"), sink, checkpoint)


# Running per-quarter counts ---------------------------------------------

def quality_counts(consolidated: DataFrame) -> DataFrame:
    return consolidated.groupBy("Ano", "Trimestre").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ValorDespesas").isNull()).alias("invalid_amounts"),
        F.count_if("flag_valor_zero_ou_negativo").alias("nonpositive_amounts"),
        F.sum("ValorDespesas").alias("total"),
    )


def start_quality_counts(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return _upsert_batches(quality_counts(ledger.consolidate(lines)), sink, checkpoint)


# Running state totals with enrichment on arrival -------------------------

def state_totals(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("ValorDespesas_num").isNotNull()).groupBy("UF").agg(
        F.sum("ValorDespesas_num").alias("total_despesas_uf"), F.count(F.lit(1)).alias("lines")
    )


def start_state_totals(lines: DataFrame, registry: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Join each arriving line to the fixed registry, then keep running state totals."""
    return _upsert_batches(state_totals(ledger.validated_lines(lines, registry)), sink, checkpoint)


# Hourly API request counts ------------------------------------------------

def client_request_counts(requests: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Requests of each client per UTC hour and endpoint kind, each request id once.

    The state holds one small row for each client of an open hour, spread over
    all partitions, so a busy hour never gathers its clients in one place.
    """
    deduped = requests.withWatermark("requested_at", watermark).dropDuplicatesWithinWatermark(["request_id"])
    return (
        deduped.withColumn("kind", request_kind(F.col("path")))
        .groupBy(F.window("requested_at", "1 hour").alias("w"), "kind", "client_id")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "kind", "client_id", "requests")
    )


def start_request_counts(requests: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return _upsert_batches(client_request_counts(requests), sink, checkpoint)


def hourly_request_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Requests and distinct clients per UTC hour and endpoint kind; requests without a client count as requests only."""
    return latest_rows(spark, sink, ["window_start", "kind", "client_id"]).groupBy("window_start", "kind").agg(
        F.sum("requests").alias("requests"), F.count("client_id").alias("clients")
    )


# Archive consolidation as archives land ---------------------------------

def start_archive_consolidation(archives: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Consolidate each newly landed archive; unreadable ones contribute no rows.

    Each batch's unreadable archives and skipped ledger files are logged and
    written to ``skipped`` beside the sink.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        records = stage(expense_records(archive_source.ledger_records(batch)), "archive-records")
        report_skipped(skipped_sources(records), "archives and ledger files", f"{sink}-skipped/batch={batch_id}")
        consolidate_records(records).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return _each_batch(archives, fold, checkpoint)


# Late line alerts ---------------------------------------------------------

def start_late_alerts(lines: DataFrame, sink: str, checkpoint: str, days: int = 90) -> StreamingQuery:
    return _append(late_arriving_lines(ledger.with_file_period(lines), days=days), sink, checkpoint)


STREAM_SCHEMAS = {"ledger_lines": LEDGER_LINES, "ledger_archives": LEDGER_ARCHIVES, "api_requests": API_REQUESTS}
