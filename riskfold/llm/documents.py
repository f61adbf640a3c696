"""Reading the documents table and text measures shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import output_path

#: The white space that separates words: the blank and the controls U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def without_blanks(text: Column, keep: str = "") -> Column:
    """``text`` without white space other than ``keep``; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS.replace(keep, "") if keep else BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def carried(docs: DataFrame, **beside: Column) -> DataFrame:
    """The rows of ``docs`` as one column ``row``, so that no name can clash with those ``beside`` it."""
    return docs.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in beside.items()])


def restored(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that ``carried`` packed, some of them changed."""
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in columns])


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    What uses it several times then neither computes it again nor depends on
    the executors that did.
    """
    path = output_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
