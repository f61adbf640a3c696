import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskfold.llm.mixing import mix_sources, poisson_copies, poisson_inverse, source_rates
from tests.llm.rows import ODD_TEXTS, frame


def inverse(draw, rate):
    k, term = 0, math.exp(-rate)
    total = term
    while total <= draw:
        k += 1
        term *= rate / k
        total += term
    return k


def test_inverse_matches_a_direct_sum(spark):
    rows = [(d / 50, r) for d in range(50) for r in (0.01, 0.4, 1.0, 3.3, 40.0)]
    got = spark.createDataFrame(rows, "draw double, rate double").select(
        "*", poisson_inverse(F.col("draw"), F.col("rate")).alias("k")
    )
    assert [r["k"] for r in got.collect()] == [inverse(*row) for row in rows]


def test_high_rates_are_drawn_in_parts(spark):
    counts = spark.range(400).select(poisson_copies(F.xxhash64("id"), F.lit(2500.0)).alias("k"))
    mean, deviation = counts.agg(F.mean("k"), F.stddev("k")).first()
    assert mean == pytest.approx(2500, abs=10)
    assert deviation == pytest.approx(50, rel=0.15)


def documents(spark):
    rows = [(i, "word " * (1 + i % 7), "big" if i % 4 else "small") for i in range(8000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_reaches_the_target_weights(spark):
    mixed = mix_sources(documents(spark), {"big": 1.0, "small": 3.0}, epochs=2.0)
    sizes = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(F.length("text"))).collect()}
    total = documents(spark).agg(F.sum(F.length("text"))).first()[0]
    assert sizes["big"] == pytest.approx(total * 0.5, rel=0.05)
    assert sizes["small"] == pytest.approx(total * 1.5, rel=0.05)


def test_copies_are_numbered_and_repeatable(spark):
    first = [tuple(r) for r in mix_sources(documents(spark), epochs=3.0).select("doc_id", "copy").collect()]
    again = mix_sources(documents(spark).repartition(5), epochs=3.0).select("doc_id", "copy").collect()
    assert sorted(first) == sorted(map(tuple, again))
    assert first != sorted(first)
    copies = Counter(doc_id for doc_id, _ in first)
    assert all(n <= copies[doc_id] for doc_id, n in first)


def test_left_out_sources_and_odd_rows(spark):
    docs = frame(spark, ODD_TEXTS * 30).withColumn("copy", F.lit("clash"))
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, F.lit("even")))
    mixed = mix_sources(docs, {None: 1.0}, epochs=1.0)
    assert {r["source"] for r in mixed.collect()} == {None}
    assert dict(mixed.dtypes)["copy"] == "int"
    assert mix_sources(frame(spark, [])).count() == 0


def test_source_without_text_is_kept_at_rate_one(spark):
    rates = source_rates(frame(spark, [None, ""]))
    assert [tuple(r) for r in rates.collect()] == [("web", 1.0)]
