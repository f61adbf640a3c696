import random

import pytest
from pyspark.sql import functions as F

from riskfold.llm.documents import read_documents
from riskfold.llm.language_id import identify_languages, keep_identified, learn_languages
from tests.llm.rows import ODD_TEXTS, SCHEMA, frame

SYLLABLES = {"aa": ["ka", "to", "ri", "mo"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ña", "ció", "que", "los"]}


def invented(lang, seed, words=30):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_accuracy_on_unseen_words(spark):
    rows = [(i, invented(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs).join(docs, "doc_id").where("held_out")
    assert found.count() > 20
    assert found.where("lang_pred != lang").count() == 0


def test_held_out_accuracy_on_the_documents_table(spark, tiny_dir):
    docs = read_documents(spark, tiny_dir)
    found = identify_languages(docs).join(docs, "doc_id").where("held_out and lang_pred != 'und'")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_texts_without_letters_and_null_columns(spark):
    docs = frame(spark, [*ODD_TEXTS, "12 + 3 = 15", "½ ² _"])
    undetermined = {r["doc_id"] for r in identify_languages(docs).where("lang_pred = 'und'").collect()}
    assert undetermined == {0, 1, 2, 8, 10, 11}
    kept = keep_identified(docs.withColumn("lang", F.when(F.col("doc_id") != 3, F.col("lang"))))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == dict.fromkeys({3, 4, 5, 6, 7, 9}, "en")


def test_nothing_to_learn_from(spark):
    docs = frame(spark, ["some text"]).withColumn("lang", F.lit(None).cast("string"))
    assert learn_languages(docs).languages == []
    assert [tuple(r)[2:] for r in identify_languages(docs).collect()] == [("und", 0.0)]
    assert identify_languages(frame(spark, [])).count() == 0


@pytest.mark.parametrize("texts", [["Ka to", "Ka to"]])
def test_repeated_rows_get_equal_predictions(spark, texts):
    assert len({tuple(r)[2:] for r in identify_languages(frame(spark, texts)).collect()}) == 1
