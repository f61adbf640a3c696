"""Exact deduplication of documents, safe for groups that hold most of the rows.

Texts are equal when they agree after all white space is removed.  Each map
task first merges its own copies.  Digests that hold a noticeable share of all
rows are salted, so that no task receives such a group whole; the winners of
the salts are merged last.  Every merge groups by the digest *and* the full
normalised content, so equal digests alone never merge two texts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.documents import read_documents, saved, without_blanks
from riskfold.session import cut_lineage

SALTS = 32
#: A digest is salted when it holds at least this part of all rows, so at most
#: 1 / HOT_SHARE digests are, which bounds the broadcast table of them.
HOT_SHARE = 0.001

#: More than the number of different 64-bit ids.
_ID_SPAN = Decimal(2 * 10**19)
_LAST_ID = Decimal(2**63)


def _standing(text: Column, doc_id: Column) -> Column:
    """One number that is larger for more code points, then for a smaller id.

    A fixed-width number, unlike a struct, keeps the merge a hash aggregate.
    """
    length = F.length(F.coalesce(text, F.lit(""))).cast("decimal(10,0)")
    low_id = F.coalesce(F.lit(_LAST_ID) - doc_id.cast("decimal(19,0)"), F.lit(0))
    return (length * F.lit(_ID_SPAN) + low_id).cast("decimal(38,0)")


def _id_of(standing: Column) -> Column:
    low_id = standing % F.lit(_ID_SPAN)
    return F.when(low_id > 0, (F.lit(_LAST_ID) - low_id).cast("long"))


def _digest(text: Column) -> Column:
    return F.sha2(without_blanks(text), 256)


def _hot_digests(digests: DataFrame) -> DataFrame:
    """Digests with at least ``HOT_SHARE`` of the rows (at most 1 / HOT_SHARE of them)."""
    sizes = digests.groupBy("digest").agg(F.count("*").alias("n"))
    least = max(2, int(digests.count() * HOT_SHARE))
    return F.broadcast(cut_lineage(sizes.where(F.col("n") >= least).select("digest", F.lit(True).alias("hot"))))


def _with_salt(rows: DataFrame, hot: DataFrame) -> DataFrame:
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(0)
    return rows.join(hot, "digest", "left").withColumn("salt", salt.cast("int"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts of every row, and the row of it that stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input
    row.  The text with the most code points stays, then the smallest id.

    A null text counts as empty.  A null id comes after all others in a tie and
    is returned as null.  Rows that repeat an id with an equal text are one
    document: they all count in group_size and share its verdict.  Other
    columns are ignored; an empty table gives an empty result.
    """
    doc_id = F.col(id_col).cast("long").alias("doc_id")
    digests = saved(docs.select(doc_id, _digest(F.col(text_col)).alias("digest")), "text_digests")
    hot = _hot_digests(digests)
    contents = docs.select(
        doc_id,
        _standing(F.col(text_col), F.col(id_col)).alias("standing"),
        without_blanks(F.col(text_col)).alias("content"),
    ).withColumn("digest", F.sha2("content", 256))
    by_salt = (
        _with_salt(contents, hot)
        .groupBy("digest", "salt", "hot", "content")
        .agg(F.max("standing").alias("standing"), F.count("*").alias("n"))
    )
    # Groups without salt are whole: their standing tells them apart from here on, and
    # only the contents of salted ones travel again.
    merged = by_salt.groupBy(
        "digest", F.when(F.col("hot"), F.col("content")), F.when(F.col("hot").isNull(), F.col("standing"))
    ).agg(
        F.max("standing").alias("standing"),
        F.sum("n").alias("group_size"),
        F.sum(F.expr("shiftleft(1L, salt)")).alias("salts"),
    )
    groups = merged.select(
        "digest",
        F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit(salts, s) = 1)")).alias("salt"),
        _id_of(F.col("standing")).alias("keep_id"),
        "group_size",
    )
    return (
        _with_salt(digests, hot)
        .join(groups, ["digest", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Which row stays, and what null ids and texts count as, is told in
    ``copy_groups``.  Rows that repeat an id with an equal text leave one row.
    """
    keep = (
        copy_groups(docs, id_col, text_col)
        .where("kept")
        .select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha"))
    )
    rows = docs.select(
        F.struct("*").alias("_row"),
        F.col(id_col).cast("long").alias("_keep_id"),
        _digest(F.col(text_col)).alias("_keep_sha"),
    )
    same = F.col("r._keep_id").eqNullSafe(F.col("k._keep_id")) & (F.col("r._keep_sha") == F.col("k._keep_sha"))
    kept = rows.alias("r").join(keep.alias("k"), same, "left_semi")
    return kept.dropDuplicates(["_keep_id", "_keep_sha"]).select("_row.*")


def run_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table, dropped rows included."""
    return copy_groups(read_documents(spark, data_dir))
