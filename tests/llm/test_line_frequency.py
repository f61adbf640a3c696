import re
from collections import Counter

from riskfold.llm.line_frequency import (
    document_lines,
    frequent_lines,
    quality_rules,
    remove_frequent_lines,
    text_measures,
)
from tests.llm.rows import ODD_TEXTS, frame, prose


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_match_brute_force(spark):
    texts = ODD_TEXTS + [prose(i, n, v) for i, (n, v) in enumerate([(2, 9), (3, 9), (80, 5), (400, 12), (900, 400)])]
    texts += ["a b c a b c", "a a a a", "x y\nx y\n\nx y \n" * 30]
    got = {r[0]: tuple(r)[2:] for r in text_measures(frame(spark, texts)).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_documents_of_boilerplate_are_rejected(spark):
    menu = prose(99, 110).replace("\n", " ")
    own = [prose(i, 120).replace("\n", " ") for i in range(60)]
    texts = [f"{text}\n{menu}" for text in own[:30]] + [f"{text[:300]}\n{menu}" for text in own[30:]]
    verdicts = quality_rules(frame(spark, texts), host_col="source").collect()
    kept = {r["doc_id"] for r in verdicts if r["kept"]}
    assert kept == set(range(30))
    assert all(not r["base_failed"] for r in verdicts)


def test_copies_of_a_document_do_not_reject_it(spark):
    texts = [prose(1, 200)] * 80 + [prose(i, 200) for i in range(2, 30)]
    assert all(r["kept"] for r in quality_rules(frame(spark, texts)).collect())


def test_lines_count_once_for_every_different_text(spark):
    menu = [f"entry {i} of the menu" for i in range(40)]
    texts = ["\n".join([f"page {i}", *menu]) for i in range(50)] * 2
    found = frequent_lines(document_lines(frame(spark, texts))).collect()
    assert [r["documents"] for r in found] == [50] * 40


def test_kept_documents_lose_their_frequent_lines(spark):
    own = [prose(i, 120).replace("\n", " ") for i in range(30)]
    texts = [f"Home | About\n\n{text}\nhome |  about" for text in own] + ["Home | About\ntoo short", None]
    rows = remove_frequent_lines(frame(spark, texts + texts[:1])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == [*((i, f"\n{text}") for i, text in enumerate(own)), (32, f"\n{own[0]}")]


def test_odd_rows_and_empty_table(spark):
    rows = [(None, prose(1, 99), None), (1, None, "h"), (1, None, "h"), (2, prose(2, 99), None), (2, prose(2, 99), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted([r["doc_id"] or 0, r["n_words"], r["kept"]] for r in quality_rules(docs).collect())
    assert got == [[0, 99, True], [1, 0, False], [1, 0, False], [2, 99, True], [2, 99, True]]
    assert quality_rules(frame(spark, [])).count() == 0
