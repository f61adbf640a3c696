"""Licence scan: find known licence notices inside documents.

Texts are cut into overlapping windows of words.  Windows that share a MinHash
value with a piece of a notice retrieve that notice; exact containment of the
notice's shingles in the text around the window then decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.documents import read_documents
from riskfold.llm.license_notices import NOTICES

SHINGLE_WORDS = 3
#: Windows are two neighbouring blocks of this many shingles, so every run of
#: BLOCK + 1 shingles, the longest piece of a notice, lies within one window.
BLOCK = 4
#: One-value bands.  Even a piece of one shingle, an eighth of a window, is met
#: with probability 1 - (7/8)^BANDS = 0.99998.
BANDS = 80
MIN_CONTAINMENT = 0.8
#: Notices with fewer shingles name a licence and end in its version, so their end must be there.
PASSAGE_SHINGLES = 10
#: Words between a reservation of rights and the licence that it introduces, at most.
HEADER_WORDS = 20
#: Shingles handled at once, which bounds memory for very long texts.
CHUNK = 40_000

WORD = re.compile(r"[^\W_]+")


def shingles(text: str) -> np.ndarray:
    """Hash of the three words at every place of a text, in lower case without marks."""
    words = WORD.findall(text.lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - SHINGLE_WORDS + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def short(found: np.ndarray) -> np.ndarray:
    """The upper half of every hash: enough to retrieve notices, at half the cost."""
    return (found >> np.uint64(32)).astype(np.uint32)


def window_minima(found: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Smallest shingle hash of every window under every order: windows x orders.

    An order multiplies the hashes by an odd number of its own, which keeps
    them distinct and makes each shingle the smallest equally often.
    """
    blocks = np.minimum.reduceat(short(found)[:, None] * orders, np.arange(0, len(found), BLOCK), axis=0)
    return np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks


class NoticeIndex:
    """MinHash values of the pieces of all notices."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.shingles = [np.unique(shingles(text)) for _, text in notices]
        self.lengths = [len(shingles(text)) for _, text in notices]
        self.ends = [shingles(text)[-1] for _, text in notices]
        self.orders = np.random.default_rng(7).integers(0, 1 << 32, BANDS, dtype=np.uint32) | np.uint32(1)
        self.notices: dict[tuple[int, int], set[int]] = {}
        self.seen = np.zeros((BANDS, 1 << 16), bool)
        for number, (_, text) in enumerate(notices):
            found = shingles(text)
            minima = short(found)[:, None] * self.orders
            for start in range(0, max(len(found) - BLOCK, 1)):
                for band, value in enumerate(minima[start : start + BLOCK + 1].min(axis=0).tolist()):
                    self.notices.setdefault((band, value), set()).add(number)
                    self.seen[band, value & 0xFFFF] = True
        self.values = np.unique(np.array([value for _, value in self.notices], np.uint32))

    def candidates(self, found: np.ndarray) -> set[int]:
        """Notices that share a band with some window."""
        out: set[int] = set()
        for start in range(0, len(found), CHUNK):
            minima = window_minima(found[start : start + CHUNK + BLOCK], self.orders)
            window, band = np.nonzero(self.seen[np.arange(BANDS), minima & np.uint32(0xFFFF)])
            values = minima[window, band]
            known = self.values[np.searchsorted(self.values, values).clip(max=len(self.values) - 1)] == values
            for key in set(zip(band[known].tolist(), values[known].tolist())):
                out |= self.notices.get(key, set())
        return out

    def matches(self, text: str | None) -> list[tuple[str, int, float]]:
        """Licence, place of its first word and containment of every notice in a text.

        Where notices overlap, the one with most shingles in the text counts, then the
        one that is contained best: licences often repeat the passages of others.
        Reserved rights right before a licence belong to its copyright line and are
        no notice of their own.
        """
        found = shingles(text or "")
        hits = []
        for number in self.candidates(found):
            places = np.flatnonzero(np.isin(found, self.shingles[number]))
            ends = np.searchsorted(places, places + self.lengths[number])
            for first, (start, end) in enumerate(zip(places.tolist(), ends.tolist())):
                own = np.unique(found[places[first:end]])
                part = len(own) / len(self.shingles[number])
                ended = self.lengths[number] >= PASSAGE_SHINGLES or self.ends[number] in own
                if part >= MIN_CONTAINMENT and ended:
                    hits.append((-len(own), -part, start, number))
        taken: list[tuple[int, int, str, float]] = []
        for _, part, start, number in sorted(hits):
            end = start + self.lengths[number]
            if all(end <= begin or start >= stop for begin, stop, *_ in taken):
                taken.append((start, end, self.names[number], -part))
        taken.sort()
        following = [start for start, *_ in taken[1:]] + [len(found) + HEADER_WORDS + 1]
        return [
            (name, start, part)
            for (start, end, name, part), after in zip(taken, following)
            if name != "proprietary" or after - end > HEADER_WORDS
        ]


@cache
def notice_index() -> NoticeIndex:
    return NoticeIndex(NOTICES)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every row's whole text: doc_id and licenses.

    ``licenses`` lists license (SPDX identifier), first_word (from 0) and
    containment in the order of the text; it is empty for texts without a
    notice and for null texts.  Repeated rows are scanned alike; an empty table
    gives an empty result.
    """

    @F.pandas_udf("array<struct<license: string, first_word: int, containment: double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = notice_index()
        fields = ("license", "first_word", "containment")
        for texts in batches:
            yield pd.Series([[dict(zip(fields, match)) for match in index.matches(text)] for text in texts], dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("licenses"))


def run_scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the whole documents table."""
    return scan_licenses(read_documents(spark, data_dir))
