"""From raw documents to training shards.

Each stage takes the documents that the stage before it kept and returns those
that go on; the last one deals them to shards. Stages are written and read again
between each other, so that a lost executor repeats part of one stage at most.

Every stage works on whole texts. A NULL or empty text is not toxic, leaks
nothing, and has no weight in the mixture, which leaves it out. Rows without a
doc_id pass the first three stages unless they repeat a benchmark item. Columns
beside those of the documents table are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.decontaminate import contaminated_documents
from balancete.llm.jobs import MAX_BITS, SHARDS, SHINGLE_WORDS, mixture_levels
from balancete.llm.mixing import mix_to_weights
from balancete.llm.shards import interleaved_shards
from balancete.llm.simhash import keep_one_per_group
from balancete.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from balancete.operators.joins import bounded_broadcast
from balancete.session import new_work_dir, stage

# Share of the tokens that the mixture keeps. No document is repeated, as copies
# were removed on purpose, so the weights can only leave out what is too much.
MIXTURE_SHARE = 0.9


def _identity(docs: DataFrame) -> Column:
    """What tells documents apart: doc_id and text, as an id may be missing or repeated."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"].cast("string")).alias("text_hash"))


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with the whole identity in place of doc_id, so that decisions name the document they are about."""
    return docs.withColumn("doc_id", _identity(docs))


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` but for the documents whose identity is a doc_id of ``removed``."""
    gone = stage(removed.select("doc_id.doc_id", "doc_id.text_hash").distinct().toDF("_id", "_hash"), "removed-documents")
    gone, mine = bounded_broadcast(gone), _identity(docs)
    return docs.join(gone, mine["doc_id"].eqNullSafe(gone["_id"]) & (mine["text_hash"] == gone["_hash"]), "left_anti")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(*labelled_sample(docs, labels))
    return _without(docs, score_toxicity(_identified(docs), model).filter("score >= 0.5 and doc_id.doc_id is not null"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return keep_one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat a benchmark item."""
    return _without(docs, contaminated_documents(_identified(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that bring domains, languages and sources nearest to their target weights."""
    taken = mix_to_weights(docs, mixture_levels(), budget_ratio=MIXTURE_SHARE, max_epochs=1)
    everything = docs.select(_identity(docs).alias("doc_id"))
    same = everything["doc_id.doc_id"].eqNullSafe(taken["doc_id"]) & (everything["doc_id.text_hash"] == taken["text_hash"])
    return _without(docs, everything.join(taken, same, "left_anti"))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards of equal row counts and equal mixtures."""
    return interleaved_shards(docs, SHARDS)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixture", mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES[:-1]:
        path = new_work_dir(spark, f"corpus-{name}")
        apply(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
