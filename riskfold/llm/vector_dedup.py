"""Near-duplicate vectors: balanced binary codes, Hamming tables, exact cosine.

Rotations learned by iterative quantisation turn every vector into a code whose
bits split the vectors evenly, so similar vectors differ in few bits.  Pieces
of the codes are the keys of several hash tables.  Vectors that share a bucket
and have close codes are compared with their original components.

Comparing happens a bucket at a time inside the tasks: what leaves them are
numbers of links and the edges of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.documents import saved

LEAST_COSINE = 0.9
#: Vectors that the rotations are learned from; all vectors are coded.
SAMPLE = 20_000
ROUNDS = 30
#: Two codes of 64 bits; each is cut into 6 keys of 10 bits.  Of the pairs at a cosine
#: of 0.9, 94 % share a key in at least one of the 12 tables; at 0.95 it is 99 %.
CODES = ["code_0", "code_1"]
KEY_BITS, KEYS = 10, 6
#: Bits in which the codes of a pair may differ: 18 on average at a cosine of 0.9, 64 for unrelated vectors.
FARTHEST = 30
#: Larger buckets are cut into chunks of about this many vectors, and the chunks compared in pairs.
CHUNK = 8192
#: Pairs compared at once.
TILE = 1 << 19
GROUP = ["bucket", "low", "high"]


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of rows that have both and can be compared."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("wide"), "embedding")
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("wide", lambda x: x != 0)).drop("wide")


def learn_planes(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """Planes whose sides give the bits of the codes.

    Every rotation starts at random and is then fitted to the codes it gives,
    which spreads the vectors evenly over the sides.  The planes go through the
    origin, not the vectors' centre: how many bits differ then depends on the
    angle between two vectors alone, even inside a group of many near copies.
    """
    draw = np.random.default_rng(seed)
    axes = np.linalg.svd(vectors, full_matrices=False)[2][:64].T
    placed = vectors @ axes
    planes: list[np.ndarray] = []
    while sum(p.shape[1] for p in planes) < 64 * len(CODES):
        turn = np.linalg.qr(draw.standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(placed.T @ np.where(placed @ turn > 0, 1.0, -1.0))
            turn = left @ right
        planes.append(axes @ turn)
    return np.hstack(planes)[:, : 64 * len(CODES)]


def _encoder(planes: np.ndarray) -> Callable:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bits = unit(batch["embedding"]) @ planes > 0
                codes = np.packbits(bits, axis=1, bitorder="little").view(np.int64)
                yield pd.DataFrame({"vec_id": batch["vec_id"], **{name: codes[:, i] for i, name in enumerate(CODES)}})

    return encode


def buckets() -> Column:
    """The bucket of a vector in every table: the table's number with its key."""
    keys = [
        F.shiftrightunsigned(name, KEY_BITS * i).bitwiseAND((1 << KEY_BITS) - 1) + ((c * KEYS + i) << KEY_BITS)
        for c, name in enumerate(CODES)
        for i in range(KEYS)
    ]
    return F.array(*[key.cast("int") for key in keys])


def bucket_groups(codes: DataFrame) -> DataFrame:
    """Every vector in each of its buckets; in one group for every pair of chunks of a large one."""
    members = codes.withColumn("bucket", F.explode(buckets()))
    # One row per bucket: a few thousand at most, however many vectors there are.
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    placed = members.join(F.broadcast(sizes), "bucket").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
    other = F.explode(F.expr("sequence(0, chunks - 1)"))
    return placed.select("vec_id", *CODES, "bucket", "chunk", other.alias("other")).select(
        "vec_id", *CODES, "bucket", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")
    )


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each group, put together where a batch ends inside it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[GROUP].to_numpy()
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        parts = [batch.iloc[a:b] for a, b in zip([0, *starts], [*starts, len(batch)])]
        if held and (held[0][GROUP].iloc[0].to_numpy() != keys[0]).any():
            yield pd.concat(held)
            held = []
        if len(parts) > 1:
            yield pd.concat([*held, parts[0]])
            yield from parts[1:-1]
            held = []
        held.append(parts[-1])
    if held:
        yield pd.concat(held)


def _close_pairs(group: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs whose codes are close, each pair in the first table that it shares only."""
    codes = group[CODES].to_numpy(np.uint64)
    shifts = np.arange(KEYS, dtype=np.uint64) * np.uint64(KEY_BITS)
    keys = ((codes[:, :, None] >> shifts) & np.uint64((1 << KEY_BITS) - 1)).astype(np.int16).reshape(len(codes), -1)
    table, apart = group["bucket"].iloc[0] >> KEY_BITS, group["low"].iloc[0] != group["high"].iloc[0]
    chunks = group["chunk"].to_numpy()
    rows = max(1, TILE // len(codes))
    for start in range(0, len(codes), rows):
        tile = codes[start : start + rows, None]
        near = np.bitwise_count(tile ^ codes[None, start:]).sum(axis=2, dtype=np.uint8) <= FARTHEST
        one, other = np.nonzero(np.triu(near, 1))
        one, other = one + start, other + start
        if apart:
            across = chunks[one] != chunks[other]
            one, other = one[across], other[across]
        first = (keys[one] == keys[other]).argmax(axis=1) == table
        if first.any():
            yield one[first], other[first]


def _with_close_code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that have a partner with a close code in their group."""
    for group in _groups(batches):
        found = np.zeros(len(group), bool)
        for one, other in _close_pairs(group):
            found[one] = found[other] = True
        if found.any():
            yield group[found]


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links by exact cosine: vec_id with its number of links, and edges that connect what is linked."""
    for group in _groups(batches):
        ids, vectors = group["vec_id"].to_numpy(), unit(group["embedding"])
        links, least = np.zeros(len(ids), np.int64), np.arange(len(ids))
        edges = []
        for one, other in _close_pairs(group):
            cosines = np.concatenate(
                [
                    np.einsum("ij,ij->i", vectors[one[i : i + 65536]], vectors[other[i : i + 65536]])
                    for i in range(0, len(one), 65536)
                ]
            )
            one, other = one[cosines >= LEAST_COSINE], other[cosines >= LEAST_COSINE]
            links += np.bincount(one, minlength=len(ids)) + np.bincount(other, minlength=len(ids))
            before = least.copy()
            while (least[one] != least[other]).any():
                lower = np.minimum(least[one], least[other])
                np.minimum.at(least, one, lower)
                np.minimum.at(least, other, lower)
            moved = np.flatnonzero(least != before)
            edges.append(pd.DataFrame({"vec_id": ids[moved], "links": 0, "linked_to": ids[least[moved]]}))
        counts = pd.DataFrame({"vec_id": ids, "links": links, "linked_to": pd.NA})
        yield pd.concat([counts, *edges]).astype({"linked_to": "Int64"})


def _in_groups(rows: DataFrame) -> DataFrame:
    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP, "vec_id")


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """Links of every row of ``embeddings`` to vectors at a cosine of 0.9 or more.

    Returns vec_id, n_links, component_id (the smallest vec_id reachable by
    links, itself included) and kept (whether it is that one).  No pair below
    0.9 links; a few pairs close to 0.9 can be missed (see ``CODES``).

    Vectors that are null, zero or hold null or non-finite components, or whose
    length isn't the usual one, link with nothing.  Neither do rows without a
    vec_id, whose component_id is null.  Of rows that repeat a vec_id the vector
    with the smallest components counts.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    vectors = usable_vectors(embeddings)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["embedding"]
    if not len(sample):
        return _described(ids.withColumns({"n_links": F.lit(0).cast("long"), "component": F.lit(None).cast("long")}))
    dimensions = int(sample.map(len).mode()[0])
    planes = learn_planes(unit(sample[sample.map(len) == dimensions]))
    vectors = vectors.where(F.size("embedding") == dimensions)
    coded = vectors.mapInPandas(_encoder(planes), f"vec_id long, {', '.join(f'{c} long' for c in CODES)}")
    code = F.min(F.struct(*CODES)).alias("code")
    groups = bucket_groups(saved(coded.groupBy("vec_id").agg(code).select("vec_id", "code.*"), "vector_codes"))
    close = saved(_in_groups(groups).mapInPandas(_with_close_code, groups.schema), "close_codes")
    compared = close.join(vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vec_id")
    found = saved(_in_groups(compared).mapInPandas(_linked, "vec_id long, links long, linked_to long"), "vector_links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.where("linked_to is not null").select("vec_id", "linked_to"))
    return _described(ids.join(links, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left"))


def _described(rows: DataFrame) -> DataFrame:
    component = F.coalesce("component", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def run_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates in the whole embeddings table."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
