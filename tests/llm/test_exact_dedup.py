import hashlib
import re
from collections import defaultdict

from riskfold.llm.exact_dedup import copy_groups, drop_copies
from tests.llm.rows import ODD_TEXTS, SCHEMA, frame, prose


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = {}
    for content, members in groups.items():
        digest = hashlib.sha256(content.encode()).hexdigest()
        for _, doc_id in members:
            keep = min(members)[1]
            out[doc_id] = (keep, len(members), doc_id == keep, digest)
    return out


def groups_of(docs):
    return {r[0]: tuple(r[1:]) for r in copy_groups(docs).collect()}


def test_groups_match_brute_force(spark):
    base = [prose(i, 60) for i in range(12)]
    texts = ODD_TEXTS + base + base[:6] + [t + "  " for t in base[3:9]] + [base[0]] * 40
    assert groups_of(frame(spark, texts)) == expected_groups(list(enumerate(texts)))


def test_most_code_points_stay_then_smallest_id(spark):
    rows = [(7, "a b", 0), (3, "ab", 0), (-5, "a b", 0), (9, "a  b", 0), (8, "a\t b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, salt int")
    assert {k: v[0] for k, v in groups_of(docs).items()} == dict.fromkeys([7, 3, -5, 9, 8], 8)


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "t"), (2, "t"), (2, "t"), (None, "u")], "doc_id long, text string")
    got = sorted(map(tuple, copy_groups(docs).drop("text_sha256").collect()), key=str)
    assert got == sorted([(None, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (None, None, 1, True)], key=str)
    assert sorted((r[0], r[1]) for r in drop_copies(docs).collect() if r[0]) == [(2, "t")]
    assert drop_copies(docs).count() == 2


def test_drop_copies_returns_the_rows_that_stay(spark):
    texts = ["same text", "same  text", None, "", "other"]
    kept = drop_copies(frame(spark, texts))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4]


def test_empty_table(spark):
    assert copy_groups(frame(spark, [])).count() == 0
