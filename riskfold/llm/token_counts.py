"""Token counts of whole texts by a two-tier lookup of pre-token lengths.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with its
leading blank, a number, a run of marks) and then encodes each on its own, so a
text's token count is the sum over its pre-tokens.  Lengths of frequent
pre-tokens are broadcast; others are encoded once and remembered by the worker.
No table of pre-tokens is ever shuffled, only short summaries of frequent ones.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfold.llm.documents import read_documents, saved

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Pre-tokens with at least this share of all are frequent: at most 1 / FREQUENT.
FREQUENT = 1 / 20_000
#: Pre-tokens that a worker remembers, and the longest that it remembers.
CACHED, LONGEST_CACHED = 1_000_000, 48

#: The split pattern of byte-level BPE tokenizers.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@cache
def unassigned() -> regex.Pattern:
    """Characters without a meaning in Python's Unicode tables.

    Newer or older tables may call them letters, so only the tokenizer itself
    can split a text that has one.
    """
    codes = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]
    starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if c != after - 1]
    return regex.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends)) + "]")


class PreTokenLengths(dict):
    """Number of tokens of each pre-token; those not yet known are encoded."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unassigned = unassigned()

    def __missing__(self, piece: str) -> float:
        if self.unassigned.search(piece):
            return float("nan")
        length = self.encoded_length(piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = length
        return length

    def encoded_length(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of_text(self, text: str) -> int:
        """Tokens of a whole text; the tokenizer takes the texts that the split can't."""
        if not any(token in text for token in self.special):
            total = sum(map(self.__getitem__, PRE_TOKEN.findall(text)))
            if total == total:
                return total
        return self.encoded_length(text)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frequent pre-tokens of one task's texts, with their counts."""
    counts, seen = Counter(), 0
    for batch in batches:
        for text in batch["text"]:
            pieces = PRE_TOKEN.findall(text)
            counts.update(pieces)
            seen += len(pieces)
        if len(counts) > CACHED:
            counts = Counter({p: n for p, n in counts.items() if n >= seen * FREQUENT / 10})
    frequent = [(p, n) for p, n in counts.items() if n >= seen * FREQUENT and len(p) <= LONGEST_CACHED]
    yield pd.DataFrame([*frequent, ("", seen)], columns=["piece", "n"])


def frequent_lengths(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> dict[str, int]:
    """Token counts of the pre-tokens that are frequent in ``docs``.

    Each task sums up its own texts, and only these summaries are merged.
    """
    texts = docs.select(F.col(text_col).alias("text")).dropna()
    summaries = texts.mapInPandas(_summaries, "piece string, n long")
    merged = saved(summaries.groupBy("piece").agg(F.sum("n").alias("n")), "pre_tokens")
    total = merged.where("piece = ''").select(F.col("n").alias("total"))
    rows = merged.join(F.broadcast(total), F.col("n") >= F.col("total") * FREQUENT).where("piece != ''").collect()
    lengths = PreTokenLengths(tokenizer_json, {})
    return {r["piece"]: lengths[r["piece"]] for r in rows if lengths[r["piece"]] == lengths[r["piece"]]}


_WORKER: dict[str, PreTokenLengths] = {}


def _worker_lengths(run: str, tokenizer_json: Broadcast, frequent: Broadcast) -> PreTokenLengths:
    """The lengths that this worker process has learned so far."""
    if run not in _WORKER:
        _WORKER.clear()
        _WORKER[run] = PreTokenLengths(tokenizer_json.value, frequent.value)
    return _WORKER[run]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every row's whole text: doc_id, n_bytes, n_tokens, over_limit.

    Counts equal those of the ``tokenizers`` library without added special
    tokens; special strings inside a text are single tokens, as it has them.
    A null text counts as empty: no bytes and no tokens.  Repeated rows and
    null ids are counted like others; an empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    shared_json = context.broadcast(tokenizer_json)
    shared_lengths = context.broadcast(frequent_lengths(docs, tokenizer_json, text_col))
    run = uuid.uuid4().hex

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = _worker_lengths(run, shared_json, shared_lengths)
        for texts in batches:
            yield pd.Series([lengths.of_text(text) for text in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE token counts of the documents table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, data_dir), os.path.join(folder, TOKENIZER))
