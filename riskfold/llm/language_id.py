"""Language identification: known words first, then shorter and shorter n-grams.

The model holds the log frequency of frequent words and character n-grams per
language.  A word of a text that no language knows is scored by its longest
n-grams that some language does know.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.documents import carried, read_documents, restored

#: The model learns from about this many documents of each language.
DOCUMENTS_PER_LANGUAGE = 4000
#: Words, and n-grams of each length, count as frequent from this share of all
#: in their language on, so at most 1 / FREQUENT of each are kept.
FREQUENT = 1 / 20_000
LONGEST_NGRAM = 5
#: Log frequency of a word or n-gram in a language that doesn't know it.
UNKNOWN = float(np.log(FREQUENT / 20))
#: Unseen words that a worker remembers with their scores.
CACHED_WORDS = 300_000
UNDETERMINED = "und"

WORD = re.compile(r"[^\W\d_]+")


def ngrams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words (size 0) and n-grams of labelled texts with their counts, per batch."""
    for batch in batches:
        rows = []
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter()
            for text in texts:
                words.update(WORD.findall(text.lower()))
            grams = Counter()
            for word, n in words.items():
                for size in range(1, LONGEST_NGRAM + 1):
                    for gram in ngrams(word, size):
                        grams[gram] += n
            rows += [(lang, 0, word, n) for word, n in words.items()]
            rows += [(lang, len(gram), gram, n) for gram, n in grams.items()]
        yield pd.DataFrame(rows, columns=["lang", "size", "token", "n"])


@dataclass
class LanguageModel:
    """Log frequencies by language: ``tables[size][token]`` is a row of ``scores``."""

    languages: list[str]
    tables: list[dict[str, int]]
    scores: np.ndarray


def learn_languages(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on ``labelled`` rows of doc_id, text and lang.

    About ``documents_per_language`` rows of each language are used, chosen by
    a hash of their id.  Rows without text or lang are ignored; without any
    rows the model knows no language.
    """
    rows = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).dropna(subset=["text", "lang"])
    sizes = rows.groupBy("lang").agg(F.count("*").alias("documents"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # One row per language: the model itself holds far more for each of them.
    sample = rows.join(F.broadcast(sizes), "lang").where(part * F.col("documents") < documents_per_language)
    counts = (
        sample.select("lang", "text")
        .mapInPandas(_count_tokens, "lang string, size int, token string, n long")
        .groupBy("lang", "size", "token")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    frequent = counts.join(totals, ["lang", "size"]).where(share >= FREQUENT).select("lang", "size", "token", F.log(share))
    entries = sorted(map(tuple, frequent.collect()))
    languages = sorted({lang for lang, *_ in entries})
    tables: list[dict[str, int]] = [{} for _ in range(LONGEST_NGRAM + 1)]
    place = {}
    for _, size, token, _ in entries:
        tables[size].setdefault(token, place.setdefault((size, token), len(place)))
    scores = np.full((len(place), len(languages)), UNKNOWN, dtype=np.float32)
    for lang, size, token, score in entries:
        scores[place[size, token], languages.index(lang)] = score
    return LanguageModel(languages, tables, scores)


class WordScores(dict):
    """Row number of each word in ``rows``; unseen words get theirs on first use."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.tables[0])
        self.model = model
        self.known = len(model.scores)
        self.rows = np.concatenate([model.scores, np.empty((CACHED_WORDS, len(model.languages)), np.float32)])
        self.used = self.known

    def __missing__(self, word: str) -> int:
        self.rows[self.used] = self.back_off(word)
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def back_off(self, word: str) -> np.ndarray:
        """Mean score of the word's longest known n-grams; 0 for all if none is known."""
        for size in range(LONGEST_NGRAM, 0, -1):
            table = self.model.tables[size]
            found = [table[gram] for gram in ngrams(word, size) if gram in table]
            if found:
                return self.model.scores[found].mean(axis=0)
        return np.zeros(len(self.model.languages), np.float32)

    def of_text(self, text: str) -> np.ndarray:
        """Sum of the scores of all words, in blocks that the cache can hold."""
        words = WORD.findall(text.lower())
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), CACHED_WORDS):
            block = words[start : start + CACHED_WORDS]
            if self.used + len(block) > len(self.rows):
                self.clear()
                self.update(self.model.tables[0])
                self.used = self.known
            total += self.rows[[self[word] for word in block]].sum(axis=0, dtype=np.float64)
        return total


def best_language(scores: WordScores, text: str | None) -> tuple[str, float]:
    """The most probable language of a text and its probability among the known ones."""
    languages = scores.model.languages
    if not languages or text is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    total = scores.of_text(text)
    odds = np.exp(total - total.max())
    return languages[int(odds.argmax())], float(odds.max() / odds.sum())


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of lang_pred and score for a text column.

    Whole texts are read.  Null texts and texts without a letter are ``und``
    with score 0; equal scores go to the first language in order of name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for texts in batches:
            yield pd.DataFrame([best_language(scores, text) for text in texts], columns=["lang_pred", "score"])

    # The optimizer copies a deterministic function into each filter on its result, and texts would be read twice.
    return predict.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that no model learns from; a null id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every row: doc_id, held_out, lang_pred, score.

    The model is learned from the rows of ``docs`` that have a lang and are not
    held out.  Repeated rows get equal predictions; an empty table gives an
    empty result.  Other columns are ignored.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        language_of(F.col("text"), model, docs.sparkSession).alias("found"),
    ).select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``docs`` without rows whose language can't be told, columns unchanged.

    Rows that are ``und`` or score below ``min_score`` go; a missing lang is
    filled with the prediction.  Rows without an id and repeated rows are judged
    by their text alone; an empty table gives an empty result.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = carried(docs, found=language_of(F.col("text"), model, docs.sparkSession))
    kept = found.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= min_score))
    return restored(kept, docs.columns, lang=F.coalesce("row.lang", "found.lang_pred"))


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled part of the table."""
    return identify_languages(read_documents(spark, data_dir))
