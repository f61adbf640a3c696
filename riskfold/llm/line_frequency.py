"""Quality rules for documents: text measures and cross-document line frequency.

A line found in many documents of one host is boilerplate: navigation, notices,
templates.  Such lines are removed, and a document left with too little of its
own is rejected.  Everything is built-in functions; verdicts shuffle only
hashes and lengths of lines, and texts move only where lines are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.documents import carried, read_documents, restored, saved, without_blanks

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Highest part of the words, in percent, that may lie in repeated windows.
MAX_REPEAT_PERCENT = 50
#: A line is boilerplate in more than this part of its host's documents ...
MAX_LINE_SHARE = 0.02
#: ... and in more than this number of them.
MIN_LINE_DOCUMENTS = 10
#: A document is depleted when less than this part of its characters remains.
MIN_REMAINING = 0.5


def _sorted_windows(words: Column) -> Column:
    """Hash and position of every 3-word window; equal windows are neighbours."""
    windows = F.transform(
        words,
        lambda word, i: F.struct(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")
        ),
    )
    return F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))


def _repeated_words(windows: Column) -> Column:
    """Number of words that lie in a window found at least twice."""
    following = F.slice(windows, F.lit(2), F.greatest(F.size(windows) - 1, F.lit(0)))
    pairs = F.zip_with(
        windows,
        following,
        lambda one, other: F.when(one["hash"] == other["hash"], F.struct(one["at"].alias("a"), other["at"].alias("b"))),
    )
    words = F.transform(
        F.filter(pairs, lambda pair: pair.isNotNull()),
        lambda pair: F.array(*[pair[end] + step for end in "ab" for step in range(3)]),
    )
    return F.size(F.array_distinct(F.flatten(words)))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every text: one row per input row.

    Returns doc_id, text_key (a hash of the text), n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words.  A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(F.col(text_col)).alias("text_key"),
        F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("words"),
        F.length(without_blanks(text)).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    rows = rows.withColumn("windows", _sorted_windows(F.col("words")))
    return rows.select(
        "doc_id",
        "text_key",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    )


def _clean_lines(text: Column) -> Column:
    """The lines of a text as they are compared: in lower case without white space."""
    return F.split(F.lower(without_blanks(text, keep="\n")), "\n")


def document_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """One row per line with a word: doc_id, text_key, host, line, chars.

    ``line`` hashes the line in lower case without white space.
    """
    lines = F.transform(
        _clean_lines(F.col(text_col)),
        lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars")),
    )
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(F.col(text_col)).alias("text_key"),
        F.col(host_col).cast("string").alias("host"),
        F.filter(lines, lambda line: line["chars"] > 0).alias("lines"),
    )
    return rows.select("doc_id", "text_key", "host", F.explode("lines").alias("one")).select(
        "doc_id", "text_key", "host", "one.*"
    )


def frequent_lines(
    lines: DataFrame, max_share: float = MAX_LINE_SHARE, min_documents: int = MIN_LINE_DOCUMENTS
) -> DataFrame:
    """Boilerplate lines of each host: host, line, documents.

    Documents are told apart by their whole text, so exact copies of one count
    once and do not turn its lines into boilerplate.
    """
    hosts = lines.groupBy("host").agg(F.count_distinct("text_key").alias("host_documents"))
    counted = lines.groupBy("host", "line").agg(F.count_distinct("text_key").alias("documents"))
    limit = F.greatest(F.col("host_documents") * max_share, F.lit(min_documents))
    often = counted.where(F.col("documents") > min_documents)
    return often.alias("o").join(hosts.alias("h"), F.col("o.host").eqNullSafe(F.col("h.host"))).where(
        F.col("documents") > limit
    ).select("o.host", "line", "documents")


def _verdicts(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """``quality_rules`` with text_key and ``boilerplate``, the hashes of the lines to remove."""
    lines = saved(document_lines(docs, id_col, text_col, host_col), "document_lines")
    frequent = frequent_lines(lines).select(
        F.col("host").alias("f_host"), F.col("line").alias("f_line"), F.lit(True).alias("frequent")
    )
    same_line = F.col("host").eqNullSafe(F.col("f_host")) & (F.col("line") == F.col("f_line"))
    shares = (
        lines.join(frequent, same_line, "left")
        .groupBy(F.col("doc_id").alias("s_id"), F.col("text_key").alias("s_key"))
        .agg(
            (F.sum(F.when(F.col("frequent"), F.col("chars")).otherwise(0)) / F.sum("chars")).alias("share"),
            F.collect_set(F.when(F.col("frequent"), F.col("line"))).alias("boilerplate"),
        )
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("s_id")) & (F.col("text_key") == F.col("s_key"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )
    removed = F.coalesce("share", F.lit(0.0))
    return (
        text_measures(docs, id_col, text_col)
        .join(shares, same_text, "left")
        .select(
            "doc_id",
            "text_key",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (removed <= 1 - MIN_REMAINING)).alias("kept"),
            removed.alias("boilerplate_share"),
            "boilerplate",
        )
    )


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Returns doc_id, the measures of ``text_measures``, base_failed, kept and
    boilerplate_share.  ``base_failed`` holds for texts with fewer than 50 words
    or with more than half of their words in repeated windows; ``kept`` also
    asks that half of the characters remain without boilerplate lines.

    A null or blank text fails; the null host is a host of its own.  Repeated
    rows get equal verdicts.  An empty table gives an empty result.
    """
    return _verdicts(docs, id_col, text_col, host_col).drop("text_key", "boilerplate")


def remove_frequent_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """The documents that ``quality_rules`` keeps, without their boilerplate lines.

    Blank lines and all other columns stay as they are.  Rows without an id are
    judged by their text like any other, repeated rows all stay or go together,
    and an empty table gives an empty result.
    """
    kept = _verdicts(docs, id_col, text_col, host_col).where("kept").select("doc_id", "text_key", "boilerplate")
    rows = carried(docs, own_id=F.col(id_col), own_key=F.xxhash64(F.col(text_col)))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key"))
    text = F.col("row").getField(text_col)
    own = F.zip_with(
        F.split(text, "\n"),
        _clean_lines(text),
        lambda line, clean: F.when(~F.array_contains("boilerplate", F.xxhash64(clean)), line),
    )
    found = rows.join(kept.dropDuplicates(["doc_id", "text_key"]), same)
    return restored(found, docs.columns, **{text_col: F.array_join(own, "\n")})


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of the whole documents table."""
    return quality_rules(read_documents(spark, data_dir))
