import re
from collections import Counter
from itertools import permutations

import pytest

from riskfold.llm import filter_audit
from riskfold.llm.filter_audit import filter_interactions
from tests.llm.rows import ODD_TEXTS, prose

DOCS = "doc_id long, text string, source string, failed int"
LABELS = "doc_id long, quality int, toxic int"


def failures(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = sum("A" <= c <= "Z" for c in text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in earlier,
    }


def expected(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    described, first = [], {}
    for doc_id, text, source, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source, _ in docs:
        earlier = {text or ""} if doc_id is not None and first[text or ""] < doc_id else set()
        failed = {k for k, v in failures(text or "", earlier).items() if v}
        described.append((source or "", failed, *marks.get(doc_id, (False, False))))
    out, removals = {}, Counter()
    for part in {d[0] for d in described}:
        for order in permutations("ABCDE"):
            left = [d for d in described if d[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                alone = sum(d[0] == part and d[1] == {letter} for d in described)
                before = sum(letter in d[1] for d in gone)
                out[part, "".join(order), step] = [
                    len(left), len(removed), before, alone, sum(d[2] for d in removed), sum(d[3] for d in removed)
                ]
                removals[part, letter] += len(removed)
                gone += removed
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def result(spark, docs, labels):
    found = filter_interactions(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    return {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}


@pytest.mark.parametrize("hot_share", [0.001, 0.2])
def test_counts_match_filters_applied_one_by_one(spark, monkeypatch, hot_share):
    monkeypatch.setattr(filter_audit, "HOT_SHARE", hot_share)
    texts = [*ODD_TEXTS, *[prose(i, 150 + 20 * i, 90 * i + 40) for i in range(8)]]
    texts += [texts[12].upper(), texts[13] + " 5%", *[texts[14]] * 30, *texts[3:9], None]
    docs = [((i * 37) % 101, text, ["web", "books", None][i % 3], 7) for i, text in enumerate(texts)]
    docs += [(None, texts[14], "web", 7), (None, None, "books", 7)]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 101, 2)] + [(1, None, 1), (500, 1, 1)]
    labels = [(i, q, int(t) if t is not None else None) for i, q, t in labels]
    assert result(spark, docs, labels) == expected(docs, labels)


def test_repeated_rows_count_and_an_empty_table_has_no_parts(spark):
    got = result(spark, [(1, "a", "web", 0), (1, "a", "web", 0), (2, "a", "web", 0)], [])
    assert got["web", "EABCD", 1][:2] == (2, 1)
    assert result(spark, [], []) == {}
