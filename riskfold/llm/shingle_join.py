"""Near-duplicate documents: an exact Jaccard join on word n-grams.

A document is the set of its 5-word shingles.  If two sets are similar enough,
their rarest shingles overlap, so only a short rare-first prefix of each set is
joined.  Candidates then pass filters on their lengths, on the positions of the
shared shingle and on a sketch of their sets; the few pairs left are verified
once on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from riskfold.llm.components import linked_groups
from riskfold.llm.documents import carried, read_documents, restored, saved

SHINGLE_WORDS = 5
#: Two documents link from this percentage of shared shingles on.
SIMILAR_PERCENT = 75
#: Shingles are counted by this many hash buckets, which bounds the table of counts.
BUCKETS = 1 << 18
#: Bytes of text whose words are hashed at once.
BLOCK_BYTES = 1 << 18
#: Random keys of the 256 bytes, and the odd number whose powers tell their places apart.
BYTE_KEYS = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
BASE = 0xD6E8FEB86659FD93
#: Places that every sketch has at least.  In small sketches many differences fall on
#: one place and cancel out, so that sets below the limit look similar enough.
SKETCH_PLACES = 1 << 10
#: Sets compared with another at once.
COMPARED = 256
POSTING = ["shingle", "node", "n", "at"]
SHARED_POSTING = [*POSTING, *(f"{which}_{name}" for which in ("first", "last") for name in POSTING[1:])]
IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring word hashes."""
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


@lru_cache(maxsize=4)
def _powers(base: int, doublings: int) -> np.ndarray:
    return np.cumprod(np.full(1 << doublings, base, np.uint64))


def _block_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    # Bytes know no other letters than A-Z and no other white space than U+0009 to U+000D and the blank.
    symbols = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[symbols])) + 1
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is the sum of its bytes' keys, each times a power of BASE that grows with its place.
    doublings = len(symbols).bit_length()
    sums = np.cumsum(BYTE_KEYS[symbols] * _powers(BASE, doublings)[: len(symbols)])
    words = (sums[ends - 1] - sums[starts - 1]) * _powers(pow(BASE, -1, 1 << 64), doublings)[starts]
    runs = _mixed(words, SHINGLE_WORDS) if len(words) >= SHINGLE_WORDS else words[:0]
    borders = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])).tolist()
    for low, high in zip(borders, borders[1:]):
        if high - low >= SHINGLE_WORDS:
            found = np.sort(runs[low : high - SHINGLE_WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield _mixed(words[low:high], high - low) if high > low else words[:0]


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; of all its words if it has fewer."""
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode())
        size += len(block[-1])
        if size > BLOCK_BYTES:
            yield from _block_sets(block)
            block, size = [], 0
    yield from _block_sets(block)


def _count_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for found in shingle_sets(batch["text"]):
            np.add.at(total, (found % np.uint64(BUCKETS)).astype(np.int64), 1)
    found = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": found, "n": total[found]})


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """Documents per hash bucket of shingles, over all of ``docs``: ``BUCKETS`` numbers."""
    counts = docs.select("text").mapInPandas(_count_buckets, "bucket long, n long")
    merged = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(BUCKETS, np.int64)
    table[merged["bucket"]] = merged["n"]
    return table


def prefix_length(n: int) -> int:
    """Shingles of which two similar sets share at least one, in any common order."""
    return n - -(-n * SIMILAR_PERCENT // 100) + 1 if n else 0


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each place, 64 places in a number.

    There are ``SKETCH_PLACES`` or, in larger sets, as many places as shingles,
    rounded up to a power of two.  Each
    shingle that only one of two sets has turns one place, so sketches never
    differ in more places than the sets do in shingles.
    """
    places = max(SKETCH_PLACES, 1 << (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _describe(counts: Broadcast):
    """Per document: a key of its word sequence, its set's size, sketch and prefix."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = counts.value
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"], shingle_sets(batch["text"])):
                rare_first = np.lexsort((found, table[(found % np.uint64(BUCKETS)).astype(np.int64)]))
                prefix = found[rare_first[: prefix_length(len(found))]].view(np.int64)
                key = xxhash.xxh3_128_hexdigest(found.tobytes())
                rows.append((doc_id, key, len(found), parity_sketch(found), prefix))
            yield pd.DataFrame(rows, columns=["doc_id", "key", "n", "sketch", "prefix"])

    return describe


def _shared_postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Postings whose shingle another document has too, with the shingle's first and previous one.

    Postings come in order of their shingles.  The last one of a batch is held
    back until the next shows whether its shingle goes on.
    """
    held = first_held = previous_held = np.empty((0, len(POSTING)), np.int64)
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, batch[POSTING].to_numpy(np.int64)])
        if not len(rows):
            continue
        begins = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
        places = np.arange(len(rows))
        group = np.maximum.accumulate(np.where(begins, places, 0))
        first, previous = rows[group], rows[places - ~begins]
        if len(held):
            first[group == 0], previous[0] = first_held, previous_held
        done = len(rows) if batch is None else len(rows) - 1
        shared = (previous[:, 1] != rows[:, 1]) | np.append(~begins[1:], False)
        out = np.hstack([rows, first[:, 1:], previous[:, 1:]])[:done][shared[:done]]
        yield pd.DataFrame(out, columns=SHARED_POSTING)
        held, first_held, previous_held = rows[-1:], first[-1:], previous[-1:]


def _least_overlap(n: Column, m: Column) -> Column:
    """Shared shingles that sets of these sizes need in order to link."""
    return F.ceil((n + m) * SIMILAR_PERCENT / (100 + SIMILAR_PERCENT) - 1e-9)


def _may_link(a: str, b: str) -> Column:
    """Length and positional filter for two postings of one shingle."""
    n, m, i, j = (F.col(c) for c in (f"{a}n", f"{b}n", f"{a}at", f"{b}at"))
    lengths = F.least(n, m) * 100 >= F.greatest(n, m) * SIMILAR_PERCENT
    return lengths & (F.least(i, j) + F.least(n - i, m - j) >= _least_overlap(n, m))


@F.pandas_udf(BooleanType())
def similar(ones: pd.Series, others: pd.Series) -> pd.Series:
    """Whether the whole texts share enough of their shingles."""
    (one_of, ones), (other_of, others) = pd.factorize(ones), pd.factorize(others)
    sets = list(shingle_sets(others))
    linked = np.zeros(len(one_of), bool)
    in_order = np.argsort(one_of, kind="stable")
    borders = np.searchsorted(one_of[in_order], np.arange(len(ones) + 1)).tolist()
    for one, low, high in zip(shingle_sets(ones), borders, borders[1:]):
        for start in range(low, high, COMPARED):
            pairs = in_order[start : min(start + COMPARED, high)]
            compared = [sets[i] for i in other_of[pairs]]
            sizes = np.array([len(found) for found in compared])
            found = np.concatenate(compared)
            known = one[np.minimum(np.searchsorted(one, found), len(one) - 1)] == found
            shared = np.add.reduceat(known, np.cumsum(sizes) - sizes, dtype=np.int64)
            linked[pairs] = shared * 100 >= (len(one) + sizes - shared) * SIMILAR_PERCENT
    return pd.Series(linked)


def _folded(sketch: Column, size: Column) -> Column:
    """A sketch with half as many places, if it has more than ``size`` numbers."""
    half = F.shiftright(F.size(sketch), 1)
    low, high = F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half)
    return F.when(F.size(sketch) > size, F.zip_with(low, high, lambda x, y: x.bitwiseXOR(y))).otherwise(sketch)


def _places_apart(one: Column, other: Column) -> Column:
    """Places in which two sketches differ; one may have twice as many as the other."""
    ones, others = _folded(one, F.size(other)), _folded(other, F.size(one))
    turned = F.zip_with(ones, others, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(turned, F.lit(0), lambda total, x: total + x)


def _close(a: str, b: str) -> Column:
    """Whether two sets can share enough, by the places in which their sketches differ."""
    n, m = F.col(f"{a}n"), F.col(f"{b}n")
    return _places_apart(F.col(f"{a}sketch"), F.col(f"{b}sketch")) <= n + m - 2 * _least_overlap(n, m)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that link, after the sketch filter and on whole texts.

    Sets whose sketches differ in too many places can't share enough, so hardly
    a text is moved that has no similar one.
    """
    for end in "ab":
        side = nodes.select(*[F.col(c).alias(f"{end}_{c}") for c in ("node", "n", "sketch")])
        pairs = pairs.join(side, F.col(end) == F.col(f"{end}_node"))
    close = saved(pairs.where(_close("a_", "b_")).select("a", "b"), "pairs")
    ends = close.select(F.col("a").alias("node")).union(close.select("b")).distinct()
    texts = saved(docs.join(ends, F.col("doc_id") == F.col("node")).select("node", "text"), "pair_texts")
    return (
        close.join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
        .where(similar("a_text", "b_text"))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Similarity group of every row of ``docs``: doc_id, n_shingles, component_id.

    Two documents link when they share at least 75 % of their distinct 5-word
    shingles (words are cut at white space, A-Z in lower case).  component_id
    is the smallest doc_id reachable by links.

    Documents with equal sets are one node of the join, however many there are.
    Each is first compared with the one neighbour that shares the most prefix
    shingles, then with a few hubs of its shingles; after that, all pairs that
    share one and are not yet connected are compared, so a large group of near
    copies takes few comparisons and no link is lost.

    Documents without words have 0 shingles and link with nothing.  Rows
    without an id get a null component and link nothing else.  Rows that repeat
    an id are one document.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))
    described = saved(
        # Ids pass pandas as text: beside a null it would turn large numbers into rounded ones.
        docs.withColumn("doc_id", F.col("doc_id").cast("string"))
        .mapInPandas(_describe(counts), "doc_id string, key string, n int, sketch array<long>, prefix array<long>")
        .withColumn("doc_id", F.col("doc_id").cast("long")),
        "shingle_prefixes",
    )
    sets = described.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("node"))
    # Only the ids of copies are looked up, so that the prefixes need no shuffle of their own.
    copies = described.where("n > 0").select("doc_id", "key").join(sets, "key").where("doc_id != node").select("doc_id", "key")
    firsts = described.where("n > 0 and doc_id is not null").join(copies, ["doc_id", "key"], "left_anti")
    firsts = firsts.withColumnRenamed("doc_id", "node")
    nodes = saved(firsts.select("node", "n", "sketch").dropDuplicates(["node"]), "shingle_sketches")
    postings = firsts.select("node", "n", F.posexplode("prefix").alias("at", "shingle"))
    in_order = postings.repartition("shingle").sortWithinPartitions("shingle", "n", "node")
    shared = saved(
        in_order.mapInPandas(_shared_postings, ", ".join(f"{name} long" for name in SHARED_POSTING)), "shared_shingles"
    )
    candidates = (
        shared.where(_may_link("", "last_"))
        .select(F.col("last_node").alias("a"), F.col("node").alias("b"))
        .union(shared.where(_may_link("", "first_")).select("first_node", "node"))
        .where("a != b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    # Of equally close neighbours the smallest is taken: groups then link as stars, not as chains.
    closest = candidates.groupBy("b").agg(F.max(F.struct("shared", -F.col("a"), "a"))["a"].alias("a"))
    tried = saved(closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "tried_pairs")
    links = saved(_verified(tried, nodes, docs), "linked_pairs")
    members = shared.select(F.col("shingle").alias("key"), "node", "n", "at")
    components = linked_groups(
        members,
        tried,
        links,
        lambda pairs: _verified(pairs, nodes, docs),
        _may_link,
        details=nodes.select("node", "sketch"),
        close=_close,
    )
    member = described.select("doc_id", "key", F.col("n").cast("long").alias("n_shingles")).join(sets, "key", "left")
    return member.join(components, F.col("node") == F.col("id"), "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest doc_id of each similarity group, columns unchanged.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    away = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    rows = carried(docs, own_id=F.col("doc_id"))
    return restored(rows.join(away, F.col("own_id") == F.col("doc_id"), "left_anti"), docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity groups of the whole documents table."""
    return near_duplicates(read_documents(spark, data_dir))
