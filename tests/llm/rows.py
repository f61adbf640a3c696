"""Documents made up for the tests, odd rows included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark: SparkSession, texts, schema: str = SCHEMA, source: str = "web") -> DataFrame:
    """A documents table of ``texts`` with ids from 0."""
    rows = [(i, text, "en", source, len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words in random order, with some line breaks and repeated words."""
    draw = random.Random(seed)
    out = []
    for _ in range(words):
        n = int(vocabulary * draw.random() ** 2)
        out.append("".join("bdfgklmnprst"[(n * p + p) % 12] + "aeiou"[(n // p) % 5] for p in (1, 5, 7)))
    return "".join(w + (".\n" if draw.random() < 0.08 else " ") for w in out)


ODD_TEXTS = [None, "", " \n\t ", "one", "a b\x0bc", "ab c", "x" * 70_000, "é ü 日本語 😀 é", " ", "a|b # $ 5%"]
