import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from riskfold.llm.sentence_pieces import MODEL, encode_documents
from tests.llm.rows import ODD_TEXTS, frame, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def noise(seed):
    """Made-up text of word parts, blanks, marks and many alphabets."""
    draw = random.Random(seed)
    pool = ["a", "b", "th", "ing", " ", "  ", "\n", "\t", "é", "日本", "ж", "😀", "aaaa", "ll", "23", "!!", "==", "\0"]
    return "".join(draw.choices(pool, k=draw.randint(0, 70)))


def test_ids_equal_the_library_and_read_back(spark, path):
    texts = [*ODD_TEXTS, *map(noise, range(400)), *(prose(i, 200) for i in range(20)), *(" " * n for n in range(2, 40))]
    library = SentencePieceProcessor(model_file=path)
    rows = encode_documents(frame(spark, texts), path).collect()
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["decoded"] == text
        assert r["piece_ids"] == (None if text is None else library.encode(text))
        assert r["n_pieces"] == (None if text is None else len(r["piece_ids"]))
    assert len(rows) == len(texts)


def test_space_mark_reads_back_as_space(spark, path):
    assert encode_documents(frame(spark, ["a▁b"]), path).first()["decoded"] == "a b"


def test_empty_table_and_repeated_rows(spark, path):
    assert encode_documents(frame(spark, []), path).count() == 0
    docs = spark.createDataFrame([(None, "same"), (None, "same")], "doc_id long, text string")
    one, other = encode_documents(docs, path).collect()
    assert one == other
