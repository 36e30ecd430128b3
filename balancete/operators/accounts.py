"""The chart of accounts: hierarchy walk, balance roll-up, keyword audit, nature model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_amount
from balancete.functions.keywords import is_expense_description
from balancete.functions.text import fold_accents, strip_ws
from balancete.operators.joins import bounded_broadcast
from balancete.operators.ledger import with_file_period

EXPENSE_NATURE = "despesa"


def account_hierarchy_paths(chart: DataFrame) -> DataFrame:
    """Every account's root, depth and root-to-account path, following parent links.

    One join per level: each step moves every unfinished walk one parent up,
    so the number of jobs is the depth of the chart. A parent that names no
    account, or an account met twice (a cycle), ends the walk as broken.
    Lineage is cut with a reliable checkpoint after each step.
    """
    spark = chart.sparkSession
    from balancete.session import checkpoint_dir

    checkpoint_dir(spark)
    links = chart.select(F.col("account_code").alias("_code"), F.col("parent_code").alias("_parent"))
    codes = chart.select(F.col("account_code").alias("_known"), F.lit(True).alias("_exists"))
    walks = chart.select(
        "account_code",
        F.col("account_code").alias("_cur"),
        F.array("account_code").alias("_walk"),
        F.lit(False).alias("_done"),
        F.lit(False).alias("broken"),
    )
    while not (active := walks.filter(~F.col("_done"))).isEmpty():
        finished = walks.filter(F.col("_done"))
        step = (
            active.join(links, active["_cur"] == links["_code"], "left")
            .join(codes, F.col("_parent") == F.col("_known"), "left")
        )
        no_parent = F.col("_parent").isNull()
        missing = ~no_parent & F.col("_exists").isNull()
        cycle = ~no_parent & ~missing & F.array_contains("_walk", F.col("_parent"))
        stop = no_parent | missing | cycle
        moved = step.select(
            "account_code",
            F.when(stop, F.col("_cur")).otherwise(F.col("_parent")).alias("_cur"),
            F.when(stop, F.col("_walk")).otherwise(F.concat("_walk", F.array("_parent"))).alias("_walk"),
            stop.alias("_done"),
            (missing | cycle).alias("broken"),
        )
        walks = finished.unionByName(moved).checkpoint()
    natures = chart.select(F.col("account_code").alias("_acc"), "nature")
    return walks.join(natures, walks["account_code"] == natures["_acc"]).select(
        "account_code",
        F.col("_cur").alias("root_code"),
        (F.size("_walk") - 1).alias("depth"),
        F.array_join(F.reverse("_walk"), ">").alias("path"),
        "nature",
        "broken",
    )


def account_ancestors(paths: DataFrame) -> DataFrame:
    """(account_code, ancestor) pairs, the account itself included."""
    return paths.select("account_code", F.explode(F.split("path", ">")).alias("ancestor")).distinct()


def chart_lines(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Lines of read files whose stripped account code is in the chart."""
    accounts = bounded_broadcast(chart.select("account_code", "nature", "level"))
    read = with_file_period(lines).filter(F.col("in_extraido") & F.col("readable"))
    read = read.withColumn("_code", strip_ws("CD_CONTA_CONTABIL"))
    return read.join(accounts, read["_code"] == accounts["account_code"])


def account_balance_rollup(latest_lines: DataFrame, chart: DataFrame, paths: DataFrame) -> DataFrame:
    """Closing balances per quarter summed up to every ancestor account.

    Lines are summed per (quarter, account) first; only those small partial
    sums are fanned out to the ancestors and summed again.
    """
    per_account = (
        chart_lines(latest_lines, chart)
        .filter(F.col("Ano").isNotNull() & F.col("Trimestre").isNotNull())
        .withColumn("_amount", parse_amount("VL_SALDO_FINAL"))
        .filter(F.col("_amount").isNotNull())
        .groupBy("Ano", "Trimestre", "account_code")
        .agg(F.sum("_amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    ancestors = bounded_broadcast(account_ancestors(paths))
    levels = bounded_broadcast(chart.select(F.col("account_code").alias("ancestor"), "level"))
    return (
        per_account.join(ancestors, "account_code")
        .groupBy("Ano", "Trimestre", "ancestor")
        .agg(F.sum("_sum").cast("decimal(38,2)").alias("saldo_final"), F.sum("_n").alias("lines"))
        .join(levels, "ancestor")
        .select("Ano", "Trimestre", F.col("ancestor").alias("account_code"), "level", "saldo_final", "lines")
    )


def keyword_rule_disagreements(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Per account: lines the keyword rule keeps though not an expense, and expense lines it misses."""
    kept = is_expense_description("DESCRICAO")
    expense = F.col("nature") == EXPENSE_NATURE
    return (
        chart_lines(lines, chart)
        .groupBy("account_code", "nature")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(kept & ~expense).alias("false_keeps"),
            F.count_if(expense & ~kept).alias("misses"),
        )
        .filter((F.col("false_keeps") + F.col("misses")) > 0)
    )


def normalized_tokens(text: Column) -> Column:
    """Lower-cased, accent-folded words of a description, plus its two-word prefix.

    The prefix names the account family ('bens imoveis', 'despesas com'),
    which carries most of the nature.
    """
    clean = F.trim(F.regexp_replace(F.lower(fold_accents(text)), "[^a-z0-9]+", " "))
    words = F.filter(F.split(clean, " "), lambda w: w != "")
    prefix = F.concat(F.lit("^"), F.array_join(F.slice(words, 1, 2), "_"))
    bigrams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.concat(F.try_element_at(words, i), F.lit("_"), F.coalesce(F.try_element_at(words, i + 1), F.lit(""))),
    )
    return F.concat(words, bigrams, F.array(prefix))


def train_nature_model(chart: DataFrame):
    """Fit a text classifier of account nature on the chart descriptions only."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer

    train = chart.select(normalized_tokens(F.col("description")).alias("tokens"), "nature")
    indexer = StringIndexer(inputCol="nature", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        indexer,
        CountVectorizer(inputCol="tokens", outputCol="features", binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=0.01, maxIter=200),
        IndexToString(inputCol="prediction", outputCol="nature_pred", labels=indexer.labels),
    ])
    return pipeline.fit(train)


def account_nature_classifier(chart: DataFrame, lines: DataFrame) -> DataFrame:
    """Predicted nature and confidence for every distinct non-empty ledger description."""
    from pyspark.ml.functions import vector_to_array

    model = train_nature_model(chart)
    descriptions = (
        lines.select("DESCRICAO").filter(F.col("DESCRICAO").isNotNull() & (F.col("DESCRICAO") != "")).distinct()
        .withColumn("tokens", normalized_tokens(F.col("DESCRICAO")))
        .withColumn("nature", F.lit(None).cast("string"))
    )
    scored = model.transform(descriptions)
    return scored.select(
        "DESCRICAO",
        "nature_pred",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
