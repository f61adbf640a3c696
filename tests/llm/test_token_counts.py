import os
import random

import pytest
from tokenizers import Tokenizer

from riskfold.llm import token_counts
from riskfold.llm.token_counts import PreTokenLengths, count_tokens
from tests.llm.rows import ODD_TEXTS, frame, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)


def noise(seed):
    """Made-up text of random characters from many alphabets, blanks and marks."""
    draw = random.Random(seed)
    pool = "  \n\t\r 　'sabЖжא日本٣½²_-—…́​😀\U0001f9d1͸\U000e0fff" + "don't we'll 42"
    return "".join(draw.choices(pool, k=draw.randint(0, 80)))


def test_counts_equal_the_library(spark, path):
    texts = [*ODD_TEXTS, *map(noise, range(300)), *(prose(i, 200) for i in range(20))]
    texts += ["a<|endoftext|>b <|endoftext|>", "<|endoftext", "word " * 30_000]
    library = Tokenizer.from_file(path)
    expected = {
        i: (len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 512)
        for i, t in enumerate(texts)
    }
    assert {r[0]: tuple(r)[1:] for r in count_tokens(frame(spark, texts), path).collect()} == expected


def test_full_caches_do_not_change_counts(path, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED", 3)
    with open(path, encoding="utf-8") as file:
        lengths = PreTokenLengths(file.read(), {" the": 1})
    text = prose(5, 300) + " the end"
    assert lengths.of_text(text) == lengths.encoded_length(text)
    assert len(lengths) <= 4


def test_empty_table_and_null_ids(spark, path):
    assert count_tokens(frame(spark, []), path).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in count_tokens(docs, path).collect()] == [(None, 3, 2, False)] * 2
