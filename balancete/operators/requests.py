"""The API access log: load per client and replay of logged requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import ratio
from balancete.operators.directory import MAX_LIMIT, directory, operator_facts_by_cnpj

LIST_PATH = "/api/operadoras"
DETAIL_PATH = r"^/api/operadoras/([^/]+)(/despesas)?$"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (rows with the same id are copies)."""
    return requests.dropDuplicates(["request_id"])


def request_kind(path: Column) -> Column:
    return (
        F.when(path == LIST_PATH, "list")
        .when(path.startswith(LIST_PATH + "/") & path.endswith("/despesas"), "history")
        .when(path.startswith(LIST_PATH + "/"), "detail")
        .when(path == "/api/estatisticas", "stats")
        .otherwise("other")
    )


def request_load_by_client(requests: DataFrame) -> DataFrame:
    """Requests, time span, active UTC days and share per (client, endpoint kind)."""
    reqs = distinct_requests(requests).withColumn("kind", request_kind(F.col("path")))
    total = reqs.select(F.count(F.lit(1))).scalar()
    return (
        reqs.groupBy("client_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            F.count_distinct(F.floor(F.unix_seconds("requested_at") / 86_400)).alias("active_days"),
        )
        .withColumn("share", ratio(F.col("requests"), total))
    )


def _substrings(text: Column, max_len: Column) -> Column:
    """All substrings of ``text`` up to ``max_len`` characters, as an array."""
    n = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    return F.flatten(
        F.transform(
            starts,
            lambda s: F.transform(
                F.sequence(F.lit(1), F.greatest(F.least(max_len, n - s + 1), F.lit(1))),
                lambda m: F.substring(text, s, m),
            ),
        )
    )


def search_totals(entries: DataFrame, terms: DataFrame) -> DataFrame:
    """Number of directory entries matching each distinct search term.

    A term matches when it occurs in the lower-cased name or the stored tax
    id. Instead of testing every (term, entry) pair, each entry emits its
    distinct substrings no longer than the longest term, and those meet the
    terms in an equi-join; only real matches are ever produced. The longest
    term length is one aggregate value read before the join is planned.
    """
    longest = terms.agg(F.max(F.length("term"))).first()[0] or 1
    max_len = F.lit(int(longest))
    keyed = entries.withColumn("_entry", F.struct("CNPJ", "RazaoSocial", "UF"))
    grams = keyed.select(
        "_entry",
        F.explode(
            F.array_distinct(
                F.concat(
                    F.coalesce(_substrings(F.lower("RazaoSocial"), max_len), F.array()),
                    F.coalesce(_substrings(F.col("CNPJ"), max_len), F.array()),
                )
            )
        ).alias("term"),
    ).filter(F.col("term") != "")
    hits = grams.join(terms, "term").groupBy("term").agg(F.count_distinct("_entry").alias("total"))
    return terms.join(hits, "term", "left").select("term", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))


def answer_logged_searches(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Status, match total and page size of every logged directory listing request."""
    reqs = (
        distinct_requests(requests.filter(F.col("path") == LIST_PATH))
        .withColumn("page", F.coalesce("page", F.lit(1)))
        .withColumn("limit", F.coalesce("limit", F.lit(10)))
        .withColumn(
            "status",
            F.when((F.col("page") < 1) | (F.col("limit") < 1) | (F.col("limit") > MAX_LIMIT), "invalid").otherwise("ok"),
        )
        .withColumn("term", F.when(F.col("q") != "", F.lower("q")))
    )
    entries = directory(validated)
    n_entries = entries.select(F.count(F.lit(1))).scalar()
    terms = reqs.filter((F.col("status") == "ok") & F.col("term").isNotNull()).select("term").distinct()
    totals = search_totals(entries, terms)
    joined = reqs.join(totals, "term", "left")
    total = F.when(F.col("status") == "ok", F.when(F.col("term").isNull(), n_entries).otherwise(F.col("total")))
    returned = F.greatest(
        F.lit(0), F.least(F.col("limit").cast("bigint"), F.col("total") - (F.col("page") - 1).cast("bigint") * F.col("limit"))
    )
    return joined.withColumn("total", total.cast("bigint")).select(
        "request_id",
        "requested_at",
        "status",
        F.col("page").cast("int").alias("page"),
        F.col("limit").cast("int").alias("limit"),
        "total",
        F.when(F.col("status") == "ok", returned).cast("int").alias("returned"),
    )


def answer_logged_detail_requests(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Whether each logged detail or history request finds its operator, and its history size."""
    reqs = (
        distinct_requests(requests.filter(F.col("path").rlike(DETAIL_PATH)))
        .withColumn("cnpj", F.regexp_extract("path", DETAIL_PATH, 1))
        .withColumn("kind", F.when(F.regexp_extract("path", DETAIL_PATH, 2) != "", "history").otherwise("detail"))
    )
    # One row per tax id; adaptive execution broadcasts it when its measured size is small.
    facts = operator_facts_by_cnpj(validated).withColumnRenamed("CNPJ", "cnpj")
    joined = reqs.join(facts, "cnpj", "left")
    found = F.col("history_lines").isNotNull()
    return joined.select(
        "request_id",
        "kind",
        "cnpj",
        found.alias("found"),
        "RazaoSocial",
        "UF",
        F.when(F.col("kind") == "history", F.coalesce("history_lines", F.lit(0))).cast("bigint").alias("history_lines"),
    )
