import random
import re

import numpy as np
from pyspark.sql import functions as F
from riskfold.llm.shingle_join import _places_apart, keep_one_of_each, near_duplicates, parity_sketch, prefix_length
from tests.llm.rows import frame, prose


def shingle_set(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def edited(text, seed, edits):
    """``text`` with some words replaced by made-up ones."""
    draw = random.Random(seed)
    words = text.split(" ")
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def groups_of(docs):
    return {r[0]: tuple(r)[1:] for r in near_duplicates(docs).collect()}


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 80), prose(2, 80), edited(prose(1, 80), 5, 1), None, "", None]
    kept = keep_one_of_each(frame(spark, texts))
    assert kept.columns == frame(spark, []).columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 3, 4, 5}


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d e"), (9, "A b C")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 1, None)] * 2 + [(4, 1, 4)] * 2 + [(9, 1, 4)], key=str)
    assert near_duplicates(frame(spark, [])).count() == 0


def test_prefixes_are_long_enough():
    for n in range(1, 200):
        least = next(k for k in range(n + 1) if 100 * k >= 75 * n)
        assert prefix_length(n) == n - least + 1


def test_sketches_differ_less_than_their_sets(spark):
    draw = np.random.default_rng(3)
    rows = []
    for n, m, shared in [(60, 66, 60), (64, 80, 60), (200, 260, 200), (250, 262, 240), (300, 300, 0)]:
        both = draw.integers(0, 1 << 64, n + m - shared, np.uint64)
        sketches = [parity_sketch(found).tolist() for found in (both[:n], both[n - shared :])]
        rows.append((*sketches, n + m - 2 * shared))
    found = spark.createDataFrame(rows, "one array<long>, other array<long>, apart int")
    places = found.select(_places_apart(F.col("one"), F.col("other")), _places_apart(F.col("other"), F.col("one")), "apart")
    for one, other, apart in places.collect():
        assert one == other <= apart
    # Sets of 300 without a common shingle: similar ones differ in 85 at most.
    assert one > 85


def test_sketches_tell_small_sets_below_the_limit_apart():
    draw = np.random.default_rng(4)
    close = 0
    for _ in range(200):
        # 120 of 172 shingles are shared: 70 %.  Similar sets of 146 differ in 40 at most.
        both = draw.integers(0, 1 << 64, 172, np.uint64)
        one, other = (parity_sketch(found) for found in (both[:146], both[26:]))
        close += int(np.bitwise_count(one ^ other).sum()) <= 40
    assert close < 10
