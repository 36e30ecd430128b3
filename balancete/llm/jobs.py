"""Jobs over a corpus folder: each reads whole tables and returns one row set."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.decontaminate import contaminated_documents
from balancete.llm.embeddings import embedding_duplicates
from balancete.llm.html_text import extract_main_text
from balancete.llm.lines import repeated_lines
from balancete.llm.mixing import mix_to_weights
from balancete.llm.nearest import nearest_vectors
from balancete.llm.passages import repeated_passages
from balancete.llm.shards import interleaved_shards
from balancete.llm.simhash import simhash_components
from balancete.llm.token_counts import token_counts
from balancete.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity

SHARDS = 24
TOKEN_LIMIT = 512
SHINGLE_WORDS, MAX_BITS = 3, 3
# One in so many labelled documents is kept from training, to measure the model.
FOLDS = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_form(text: Column) -> Column:
    """Domain of a document by its form: note, article or long read."""
    length = F.char_length(text)
    return F.when(length < 1_000, "note").when(length < 8_000, "article").otherwise("long read")


def mixture_levels() -> dict[str, Column]:
    """Levels of the mixture's tree over the documents table, from the top."""
    return {"domain": document_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits the token limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(_table(spark, data_dir, "documents"), path, TOKEN_LIMIT)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have equal row counts."""
    shards = interleaved_shards(_table(spark, data_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_components(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents taken for training, with repetitions, so that small domains, languages and sources weigh more."""
    return mix_to_weights(_table(spark, data_dir, "documents"), mixture_levels()).drop("text_hash")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_duplicates(_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, with the item and the share of equal words."""
    return contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that occur earlier in the same or another document, and where."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled documents that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_toxicity(*labelled_sample(docs, labels.filter(~_held_out())))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_sentence")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line, up to one character."""
    return repeated_lines(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20)
