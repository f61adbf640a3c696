"""How document filters interact: what each removes in every order of them.

A document is described by the filters that it fails, so the corpus shrinks to
a few counts of failed combinations per source, and every order of the filters
follows from these counts without touching a document again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.documents import read_documents, saved

#: A: too few words, B: too few different words, C: too many capitals, D: symbols, E: repeats a text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = r"[#$%&*|]"

#: Texts with at least this part of all rows are compared in ``SALTS`` parts; at most 1 / HOT_SHARE texts are.
HOT_SHARE = 0.001
SALTS = 64


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def content_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself (all but the repeats)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = {
        "A": F.size(words) < LEAST_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * MOST_CAPITALS_PERCENT,
        "D": text.rlike(SYMBOLS),
    }
    total = F.lit(0)
    for letter, failed in fails.items():
        total = total + F.when(failed, _bit(letter)).otherwise(0)
    return total


def repeated_texts(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """doc_id and hash of the rows whose text a smaller doc_id has too.

    ``texts`` has doc_id, hash (of the text) and text; ``hashes`` has the
    hash of every row, to find the common ones.  An existential
    self-join stops at the first smaller id, so nothing grows with the square
    of a group.  Very common texts are compared within salts first; the first
    rows of their salts are then compared with each other.
    """
    counts = hashes.groupBy("hash").agg(F.count("*").alias("n"))
    least = max(2, hashes.count() * HOT_SHARE)
    hot = counts.where(F.col("n") > least).select("hash", F.lit(True).alias("hot"))
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(-1)
    salted = texts.join(F.broadcast(hot), "hash", "left").select("doc_id", "hash", salt.alias("salt"), "text")
    firsts = salted.where("salt >= 0").groupBy("hash", "salt", "text").agg(F.min("doc_id").alias("doc_id"))
    return _with_smaller(salted, ["hash", "salt", "text"]).union(_with_smaller(firsts, ["hash", "text"]))


def _with_smaller(rows: DataFrame, same: list[str]) -> DataFrame:
    one, other = rows.alias("one"), rows.alias("other")
    found = F.col("other.doc_id") < F.col("one.doc_id")
    for name in same:
        found &= F.col(f"one.{name}") == F.col(f"other.{name}")
    return one.join(other, found, "left_semi").select("doc_id", "hash")


def failed_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per source, failed filters and label: part, failed, good, toxic, n.

    ``failed`` names the failed filters by their letters.  ``labels`` has
    doc_id, quality and toxic; a document without a label is neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    described = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64(text).alias("hash"),
            F.coalesce("source", F.lit("")).alias("part"),
            content_failures(text).alias("failed"),
        ),
        "failed_filters",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    repeats = repeated_texts(texts.where("doc_id is not null"), described.select("hash"))
    failures = described.select("*", F.lit(1).alias("n")).unionByName(
        repeats.withColumns({"failed": F.lit(_bit("E")), "n": F.lit(0)}), allowMissingColumns=True
    )
    per_document = failures.groupBy("doc_id", "hash", F.when(F.col("doc_id").isNull(), F.col("part"))).agg(
        F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.sum("n").alias("n")
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    letters = F.concat(*[F.when(F.col("failed").bitwiseAND(_bit(x)) > 0, x).otherwise("") for x in FILTERS])
    return (
        per_document.join(marks, "doc_id", "left")
        .groupBy("part", letters.alias("failed"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
        .agg(F.sum("n").alias("n"))
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of each order, per source.

    Returns part (the source), filter_order, step, then counts of documents:
    kept after the step, removed by it, redundant (failing its filter, but
    removed before), unique_fails (failing no other filter), good_lost and
    toxic_lost (removed here, labelled so), and shapley (removed by this filter
    summed over all orders, wherever it stands).

    Null texts are empty, null sources are the part ''.  Rows without an id
    repeat nothing.  Rows that repeat an id with an equal text all count, in
    the smallest of their sources.  Other columns are ignored.  Every part has
    a row for each order and step; an empty table gives an empty result.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (
        failed_combinations(docs, labels)
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("fails", F.contains("failed", "letter"))
        .withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') != failed"))
    )

    def counted(where: str, of: str = "n") -> Column:
        return F.sum(F.when(F.expr(where), F.expr(of)).otherwise(0)).cast("long")

    n_orders = len(list(permutations(FILTERS)))
    return steps.groupBy("part", "filter_order", "step").agg(
        counted("not gone and not fails").alias("kept"),
        counted("not gone and fails").alias("removed"),
        counted("gone and fails").alias("redundant"),
        counted("failed = letter").alias("unique_fails"),
        counted("not gone and fails and good").alias("good_lost"),
        counted("not gone and fails and toxic").alias("toxic_lost"),
        # Each failed filter comes first in an equal share of the orders.
        counted("fails", f"n * ({n_orders} div length(failed))").alias("shapley"),
    )


def run_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of the filters over the whole documents table."""
    return filter_interactions(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
